"""Read and write the training and test tables that feature jobs produce for the models."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from lagwright.schema import LOOKBACK, Lookback, SchemaError, check_schema
from lagwright.session import tune_for_wide_rows
from lagwright.sources.files import (
    compressed_parquet_writer,
    list_names,
    parquet_writer,
)
from lagwright.sources.store import VersionedOutput
from lagwright.sources.tables import create_small_dataframe

TRAIN_FOLDER = "is_test=0"
TEST_FOLDER = "is_test=1"


class FeatureTables(NamedTuple):
    """Complete training rows and all test rows, with a shared schema."""

    train: DataFrame
    test: DataFrame


def write_feature_tables(
    features_df: DataFrame, root: str, number: int | None = None
) -> None:
    """Atomically overwrite both feature tables in a single pass.

    The output is partitioned by ``is_test``, so that column is not stored in the data files.
    """
    spark = features_df.sparkSession
    schema = features_df.drop("is_test").schema

    def write_partitions(folder: str) -> None:
        compressed_parquet_writer(features_df).partitionBy("is_test").save(folder)
        for missing_partition in {TRAIN_FOLDER, TEST_FOLDER} - set(
            list_names(spark, folder)
        ):
            parquet_writer(create_small_dataframe(spark, [], schema)).save(
                f"{folder}/{missing_partition}"
            )

    VersionedOutput(spark, root).publish(write_partitions, number)


def read_feature_tables(
    spark: SparkSession, root: str, lookback: Lookback = LOOKBACK
) -> FeatureTables:
    """Read the latest training and test feature tables and validate their schemas."""
    tune_for_wide_rows(spark)
    folder = VersionedOutput(spark, root).latest()
    train_df = spark.read.parquet(f"{folder}/{TRAIN_FOLDER}")
    test_df = spark.read.parquet(f"{folder}/{TEST_FOLDER}")
    if train_df.dtypes != test_df.dtypes:
        differences = (
            sorted(set(train_df.dtypes) ^ set(test_df.dtypes))
            or "the order of their columns"
        )
        raise SchemaError(f"the feature tables under {folder} differ in {differences}")
    check_schema(train_df.schema, lookback.feature_schema, "feature tables")
    return FeatureTables(train_df, test_df)


def read_test_features(spark: SparkSession, root: str) -> DataFrame:
    """Read only the test table, for scoring without access to the training data."""
    tune_for_wide_rows(spark)
    return spark.read.parquet(f"{VersionedOutput(spark, root).latest()}/{TEST_FOLDER}")


def read_any_features(spark: SparkSession, path: str, partition: str) -> DataFrame:
    """Read a plain Parquet table, or the given partition of a feature job's latest output."""
    tune_for_wide_rows(spark)
    output = VersionedOutput(spark, path)
    return spark.read.parquet(
        f"{output.latest()}/{partition}" if output.committed() else path
    )
