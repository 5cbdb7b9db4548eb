"""Test helpers for comparing results and temporarily overriding Spark session config."""

import csv
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from lagwright.sources.store import VersionedOutput

Rows = DataFrame | pd.DataFrame | pa.Table


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with a view for each Parquet table in ``data_dir``."""
    # With multiple threads, DuckDB's window aggregates occasionally differ from run to run.
    with duckdb.connect(config={"threads": 1}) as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(statement))


def read_csv_files(spark: SparkSession, output_dir: Path) -> pd.DataFrame:
    """Read a job's latest submission with the ``csv`` module, checking each file's header."""
    rows = []
    for path in Path(VersionedOutput(spark, f"{output_dir}/submission").latest()).glob(
        "*.csv"
    ):
        with path.open(newline="", encoding="utf-8") as csv_file:
            header, *forecasts = csv.reader(csv_file)
        assert header == ["id", "prediction"]
        rows += [(row_id, float(value or "nan")) for row_id, value in forecasts]
    return pd.DataFrame(rows, columns=["id", "prediction"])


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _to_arrow(rows: Rows) -> pa.Table:
    if isinstance(rows, pd.DataFrame):
        return pa.Table.from_pandas(rows, preserve_index=False)
    return rows.toArrow() if isinstance(rows, DataFrame) else rows


def _is_inexact(data_type: pa.DataType) -> bool:
    return pa.types.is_floating(data_type) or pa.types.is_list(data_type)


def assert_same_rows(
    actual: Rows,
    expected: Rows,
    sort_keys: Sequence[str] | None = None,
    rtol: float = 1e-9,
) -> None:
    """Assert equal columns (in order) and rows (in any order), with a tolerance for floats."""
    actual, expected = _to_arrow(actual), _to_arrow(expected)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_keys = sort_keys or [
        field.name for field in actual.schema if not _is_inexact(field.type)
    ]
    if sort_keys:
        sort_order = [(name, "ascending") for name in sort_keys]
        actual, expected = actual.sort_by(sort_order), expected.sort_by(sort_order)
    for field in actual.schema:
        left = actual[field.name]
        right = expected[field.name].cast(field.type)
        if not _is_inexact(field.type):
            assert left.to_pylist() == right.to_pylist(), field.name
            continue
        if pa.types.is_list(field.type):
            left = pc.list_flatten(left)
            right = pc.list_flatten(right)
        assert left.is_null().equals(right.is_null()), f"nulls differ in {field.name}"
        np.testing.assert_allclose(
            left, right, rtol=rtol, atol=rtol / 100, err_msg=field.name
        )


def assert_matches_sql(df: DataFrame, statement: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same rows and column types as a DuckDB query result."""
    actual = df.toArrow()
    expected = run_sql(statement, data_dir)
    assert_same_rows(actual, expected)
    for left, right in zip(actual.schema, expected.schema, strict=True):
        assert (
            left.type.id == right.type.id
        ), f"{left.name} is {left.type}, not {right.type}"
