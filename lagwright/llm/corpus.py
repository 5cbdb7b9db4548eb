"""Corpus table readers, document keys and Spark settings for text workloads."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lagwright.session import set_default_configs

# The key includes a hash of the text so that results for one document are never joined to a
# different document with the same id.
DOCUMENT_KEY = ["doc_id", "row_hash"]

# A Python task holds one batch in memory at a time, and Spark's default allows 64 MB of text.
_TEXT_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a corpus table from Parquet without transforming it."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tune_for_text(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python, unless the session already sets it."""
    set_default_configs(spark, _TEXT_SETTINGS)


def select_keyed_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select the ``DOCUMENT_KEY`` columns, ``text`` and any ``extra_cols``."""
    tune_for_text(docs.sparkSession)
    doc_id = F.col("doc_id").cast("bigint")
    text = F.col("text").cast("string")
    return docs.select(
        doc_id.alias("doc_id"),
        F.xxhash64(doc_id, text).alias("row_hash"),
        text.alias("text"),
        *extra_cols,
    )


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete each action's shuffle files as soon as it completes within this context.

    They would otherwise remain until garbage collection. A job that materializes each step then
    needs disk space only for its largest step, not for all steps combined.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
