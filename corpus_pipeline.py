"""Five-stage pipeline that turns raw documents into a training mix, materializing each stage.

Every stage takes a session, the previous stage's output and the data directory. All stages except
the last preserve the input columns.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagwright.llm.corpus import freeing_shuffles, read_table
from lagwright.llm.decontamination import drop_contaminated
from lagwright.llm.jobs import plan_source_mix
from lagwright.llm.language import fit_language_model
from lagwright.llm.line_chunks import remove_repeated_chunks
from lagwright.llm.mixing import repeat_documents
from lagwright.llm.simhash import drop_near_duplicates
from lagwright.sources.scratch import materialize

MIN_LANGUAGE_SCORE = 0.5


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents confidently classified as a labelled language and fill in null ``lang``.

    Drops texts that are null or contain no letters. Returns no rows if no document is labelled.
    """
    prediction = fit_language_model(docs).predict(F.col("text"))
    # Use a generator expression so that the filter does not classify each text a second time.
    scored_df = docs.select(F.struct("*").alias("row"), F.inline(F.array(prediction)))
    labelled_row = F.col("row").withField("lang", F.coalesce("row.lang", "lang"))
    accepted_df = scored_df.filter(F.col("score") >= MIN_LANGUAGE_SCORE)
    return accepted_df.select(labelled_row.alias("row")).select("row.*")


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove repeated line chunks, update ``n_chars`` and drop documents that become blank."""
    other_columns = F.struct("*").dropFields("text").alias("others")
    cleaned_df = remove_repeated_chunks(docs.select("doc_id", "text", other_columns))
    filtered_df = cleaned_df.filter(r"n_removed_lines = 0 OR text RLIKE r'\S'")
    updates = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = F.expr(
            "IF(n_removed_lines = 0, others.n_chars, length(text))"
        )
    columns = (
        updates.get(name, F.col("others")[name]).alias(name) for name in docs.columns
    )
    return filtered_df.select(*columns)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the document with the smallest id in each SimHash cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark").select("item_id", "text")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target, numbering the repeats in ``copy``."""
    return repeat_documents(docs, plan_source_mix(docs))


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", remove_repeated_lines),
    ("simhash_near_dedup", remove_near_copies),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("source_mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    with freeing_shuffles(spark):
        for _, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir))
    return docs
