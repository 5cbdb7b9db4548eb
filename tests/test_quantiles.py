"""Tests for exact quantiles, whether a column is collected directly or narrowed down first."""

import numpy as np
import pandas as pd
import pytest

from lagwright.operators.quantiles import exact_quantiles
from lagwright.operators.scaling import fit_scaler
from lagwright.session import BLOCK_ROWS_SETTING
from tests.support import settings

PROBABILITIES = [0, 0.01, 0.25, 0.5, 0.75, 1]


def make_edge_case_columns(size: int) -> pd.DataFrame:
    rng = np.random.default_rng(0)
    return pd.DataFrame(
        {
            "normal": rng.normal(size=size),
            "all_magnitudes": rng.choice([-1, 1], size)
            * 10.0 ** rng.uniform(-300, 300, size),
            "neighbours": 1e9 + np.spacing(1e9) * rng.integers(500, size=size),
            "sparse": np.where(rng.random(size) < 0.9, 0.0, rng.exponential(size=size)),
            "zeros": rng.choice([-0.0, 0.0, 5e-324], size),
            "halves": np.arange(size) % 2 * 1.0,
            "holes": np.where(rng.random(size) < 0.7, np.nan, rng.normal(size=size)),
            "absent": np.nan,
        }
    )


@pytest.mark.parametrize("block_rows", [1, 50_000])
def test_quantiles_of_overlapping_subsets_match_pandas(spark, block_rows):
    pdf = make_edge_case_columns(30_000)
    df = spark.createDataFrame(pdf).replace(np.nan, None)
    predicates = ["normal < 99", "normal > 0.5", "holes > 0", "normal > 99"]
    with settings(spark, {BLOCK_ROWS_SETTING: str(block_rows)}):
        actual = exact_quantiles(df, df.columns, PROBABILITIES, predicates)
    expected = [
        pdf.query(predicate).quantile(PROBABILITIES) for predicate in predicates
    ]
    np.testing.assert_allclose(actual, expected, rtol=1e-11)
    np.testing.assert_array_equal(actual[:, 2:5, 2], np.array(expected)[:, 2:5, 2])


def test_scaler_interpolates_quantiles_and_preserves_sparse_inputs(spark):
    rows = [(1, 0.0), (2, 0.0), (3, 0.0), (10, 0.0), (None, 9.0)]
    train = spark.createDataFrame(rows, "a int, b double")
    scaler = fit_scaler(train, ["a", "b"])
    assert [tuple(row) for row in scaler.to_table(spark).collect()] == [
        ("a", 1, 1.75, 2.5, 4.75, 10, 3),
        ("b", 0, 0, 0, 0, 9, 1),
    ]
    test = spark.createDataFrame([(None, 5.0), (-5, None), (99, 99.0)], train.schema)

    def evaluate(exprs: list[str]) -> list[tuple]:
        return [tuple(row) for row in test.selectExpr(*exprs).collect()]

    assert evaluate(scaler.imputed()) == [(2.5, 5), (-5, 0), (99, 99)]
    assert evaluate(scaler.clamped()) == [(None, 5), (1, None), (10, 9)]
    assert evaluate(scaler.scaled()) == [(0, 5), (-0.5, 0), (2.5, 9)]
