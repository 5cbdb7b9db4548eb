"""Raw table readers that validate the declared schema and convert NaN and infinity to null."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructType

from lagwright.functions.values import finite_or_null
from lagwright.schema import (
    FEED_SCHEMA,
    FOLD_SCHEMA,
    LABEL_COLUMNS,
    RELEASE_SCHEMA,
    SUBMISSION_LINE_SCHEMA,
    SUBMISSION_SCHEMA,
    TEST_SCHEMA,
    TRAIN_SCHEMA,
    check_schema,
)
from lagwright.session import tune_for_wide_rows


def read_raw_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a raw table without validation or cleaning."""
    tune_for_wide_rows(spark)
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def conform_to_schema(df: DataFrame, schema: StructType, table_name: str) -> DataFrame:
    """Validate and select the schema's columns, converting NaN and infinity to null.

    Undeclared columns are dropped, so a stored row index cannot be mistaken for a feature.
    """
    check_schema(df.schema, schema, table_name)
    return df.selectExpr(
        *(
            (
                f"{finite_or_null(field.name)} AS {field.name}"
                if isinstance(field.dataType, DoubleType)
                else field.name
            )
            for field in schema
        )
    )


def _read(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    schema: StructType,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    if columns is not None:
        schema = StructType([field for field in schema if field.name in columns])
    return conform_to_schema(
        read_raw_table(spark, data_dir, table_name), schema, table_name
    )


def read_train(
    spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read the labelled training panel, optionally limited to ``columns``."""
    return _read(spark, data_dir, "panel_train", TRAIN_SCHEMA, columns)


def read_test(
    spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read the test panel without any stored labels, optionally limited to ``columns``."""
    return _read(spark, data_dir, "panel_test", TEST_SCHEMA, columns)


def read_panels(
    spark: SparkSession,
    data_dir: str,
    columns: Sequence[str] | None = None,
    test_labels: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Read the training and test panels. Set ``test_labels`` to keep any stored test labels."""
    test_fields = TEST_SCHEMA.fields
    if test_labels:
        stored_columns = read_raw_table(spark, data_dir, "panel_test").columns
        test_fields = test_fields + [
            TRAIN_SCHEMA[name] for name in LABEL_COLUMNS if name in stored_columns
        ]
    train_df = read_train(spark, data_dir, columns)
    return train_df, _read(
        spark, data_dir, "panel_test", StructType(test_fields), columns
    )


def read_feed(
    spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Read the training panel's change feed of late-arriving rows, corrections and deletes."""
    return _read(spark, data_dir, "panel_feed", FEED_SCHEMA, columns)


def read_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the published test labels, including revisions."""
    return _read(spark, data_dir, "target_releases", RELEASE_SCHEMA)


def read_submission_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw CSV lines of the submitted forecasts."""
    return _read(spark, data_dir, "submission_lines", SUBMISSION_LINE_SCHEMA)


def read_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the IDs of all submissions, including those with no lines."""
    return _read(spark, data_dir, "submissions", SUBMISSION_SCHEMA)


def read_fold_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the cutoffs and evaluation ranges of the walk-forward validation folds."""
    return _read(spark, data_dir, "cv_folds", FOLD_SCHEMA)


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: StructType | str
) -> DataFrame:
    """Create a DataFrame from local rows, such as settings or fitted parameters. NaN becomes null."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(schema)
    columns = list(zip(*rows)) or [()] * len(schema)
    arrays = [
        pa.array(column, field.type, from_pandas=True)
        for column, field in zip(columns, arrow_schema, strict=True)
    ]
    return spark.createDataFrame(pa.table(arrays, schema=arrow_schema), schema)


def read_folders(
    spark: SparkSession, folders: Sequence[str], schema: StructType
) -> DataFrame:
    """Read Parquet folders with a known schema, or return an empty DataFrame if none are given."""
    if not folders:
        return create_small_dataframe(spark, [], schema)
    tune_for_wide_rows(spark)
    return spark.read.schema(schema).parquet(*folders)
