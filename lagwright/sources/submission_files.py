"""Forecasts as ``id,prediction`` CSV files."""

from pyspark.sql import DataFrame, SparkSession

from lagwright.schema import FORECAST_SCHEMA
from lagwright.sources.store import VersionedOutput

# Use standard CSV quoting without trimming: IDs are opaque and must round-trip unchanged.
CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_submission(
    forecasts_df: DataFrame, root: str, number: int | None = None
) -> DataFrame:
    """Overwrite the submission and read it back. Each task writes one CSV file with a header."""
    spark = forecasts_df.sparkSession
    writer = forecasts_df.select(*FORECAST_SCHEMA.names).write.options(**CSV_OPTIONS)
    return read_submission(
        spark, VersionedOutput(spark, root).publish(writer.csv, number)
    )


def read_submission(spark: SparkSession, folder: str) -> DataFrame:
    """Read forecasts from a folder of submission files written by this library."""
    reader = spark.read.schema(FORECAST_SCHEMA).options(**CSV_OPTIONS)
    # IDs are never null, so an empty field represents the empty string.
    return reader.csv(folder, multiLine=True, mode="FAILFAST").fillna({"id": ""})
