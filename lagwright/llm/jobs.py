"""Jobs that run each operator on a directory of corpus tables with its production settings.

The tables are ``documents``, ``benchmark``, ``embeddings``, ``pages`` and ``conversations``.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagwright.llm.corpus import read_table
from lagwright.llm.decontamination import build_leak_report
from lagwright.llm.embedding_dedup import group_similar_embeddings
from lagwright.llm.expressions import normalize_whitespace
from lagwright.llm.language import fit_language_model
from lagwright.llm.licenses import scan_licenses
from lagwright.llm.line_chunks import remove_repeated_chunks
from lagwright.llm.mixing import (
    sample_copy_counts,
    measure_documents,
    assign_cyclic_weights,
    compute_source_targets,
)
from lagwright.llm.repeated_passages import remove_repeated_passages
from lagwright.llm.simhash import group_by_simhash
from lagwright.llm.tool_calls import link_tool_calls
from lagwright.llm.warc import read_warc, write_warc
from lagwright.sources.scratch import resolve_output_folder


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether benchmark items leaked into each document, with the strongest evidence."""
    benchmark_df = read_table(spark, data_dir, "benchmark").select("item_id", "text")
    return build_leak_report(read_table(spark, data_dir, "documents"), benchmark_df)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the multi-line chunks that occur earlier in the corpus."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_chunks(docs).selectExpr(
        "doc_id",
        "n_lines",
        "n_removed_lines",
        "size(removed_chunks) AS n_removed_chunks",
        "text",
    )


def embedding_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count (cosine >= 0.9), its component, and whether it is kept."""
    groups_df = group_similar_embeddings(read_table(spark, data_dir, "embeddings"))
    return groups_df.withColumn("kept", F.expr("vec_id <=> component_id"))


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in 50-word passages from earlier documents, and hash the rest."""
    deduped_df = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    digest = F.sha2(normalize_whitespace(F.col("text")), 256)
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def chat_formatting(
    spark: SparkSession, data_dir: str, tools: Mapping[str, Mapping]
) -> DataFrame:
    """Format conversations as canonical JSON items, linking, ordering and validating tool calls."""
    return link_tool_calls(read_table(spark, data_dir, "conversations"), tools)


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to a WARC archive, read it back, and return each record's metadata."""
    pages_df = read_table(spark, data_dir, "pages")
    warc_dir = write_warc(pages_df, f"{resolve_output_folder(spark, output_dir)}/warc")
    return read_warc(spark, warc_dir, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the base phrase positions and the licenses mentioned in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "bigint(array_min(base.first_word)) AS first_word",
        "bigint(array_max(base.first_word)) AS last_word",
        "array_join(sort_array(array_distinct(base.label)), ',') AS base_labels",
        "array_join(labels, ',') AS labels",
        "score",
    )


def simhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return group_by_simhash(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of every document, holding a quarter of them out of training."""
    docs = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id", "text", "lang", "crc32(binary(string(doc_id))) % 4 <=> 2 AS held_out"
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return docs.withColumn("found", model.predict(F.col("text"))).selectExpr(
        "doc_id", "held_out", "found.lang AS lang_pred", "found.score"
    )


def plan_source_mix(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    total_share: float = 1.5,
    max_repeats: float = 2,
) -> DataFrame:
    """Compute ``copies`` per document, assigning ``weights`` round-robin to the ordered sources."""
    doc_sizes = measure_documents(docs)
    source_weights = assign_cyclic_weights(doc_sizes, weights)
    return sample_copy_counts(
        doc_sizes,
        compute_source_targets(doc_sizes, source_weights, total_share, max_repeats),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each row, including duplicates, adds to a mix 150% the size of the corpus."""
    plan_df = plan_source_mix(read_table(spark, data_dir, "documents"))
    return plan_df.withColumn(
        "row", F.explode(F.sequence(F.lit(1), "n_rows"))
    ).selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )
