"""Tests for sequential (recursive) forecasting across chunks, blocks and sweeps."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagwright.operators.ridge import RidgeModel
from lagwright.operators.scaling import Scaler
from lagwright.operators.sequential import MAX_SWEEPS, ridge_predictor, walk
from lagwright.schema import MODEL_INPUTS
from tests.support import assert_same_rows, physical_plan


def make_linear_model(
    intercept: float, limit: float = np.inf, **coefficients: float
) -> RidgeModel:
    """Build a linear model that leaves inputs unscaled and imputes nulls with 0."""
    zeros = np.zeros(len(MODEL_INPUTS))
    scaler = Scaler(MODEL_INPUTS, zeros - np.inf, zeros, zeros, zeros, zeros + np.inf)
    slopes = np.array([coefficients.get(name, 0.0) for name in MODEL_INPUTS])
    return RidgeModel(scaler, slopes, intercept, -limit, limit)


def make_series_steps(
    spark: SparkSession, n_steps: int, n_series: int = 1
) -> DataFrame:
    return spark.range(n_series * (n_steps + 1)).selectExpr(
        "string(id) AS id",
        f"id % {n_series} AS key",
        f"id DIV {n_series} AS ts_index",
        "10D AS y_target",
        f"array_repeat(0D, {len(MODEL_INPUTS)}) AS inputs",
    )


def run_sequential_forecast(
    spark: SparkSession, model: RidgeModel, n_steps: int, n_series: int = 1
) -> DataFrame:
    """Forecast each series sequentially from a single observed target of 10."""
    df = make_series_steps(spark, n_steps, n_series)
    history_df = df.where("ts_index = 0")
    future_df = df.where("ts_index > 0")
    forecast_df = walk(history_df, future_df, ridge_predictor(model), ["key"])
    return forecast_df.select("key", "step", "prediction")


@pytest.mark.parametrize(
    ("limit", "expected"), [(np.inf, [6, 4, 3]), (5, [5, 3.5, 2.75])]
)
def test_clipped_prediction_is_used_as_next_lag(spark, limit, expected):
    rows = (
        run_sequential_forecast(spark, make_linear_model(1, limit, lag_1=0.5), 3)
        .orderBy("step")
        .collect()
    )
    assert [row.prediction for row in rows] == expected


def test_series_state_is_preserved_across_chunks(spark):
    steps = np.arange(1, 25_001)
    expected = pd.DataFrame(
        {"key": 0, "step": steps, "prediction": 1.0 + (steps - 1) // 30}
    )
    expected.loc[steps % 30 == 0, "prediction"] += 10
    assert_same_rows(
        run_sequential_forecast(spark, make_linear_model(1, lag_30=1), len(steps)),
        expected,
    )


def test_blocks_converge_exactly_for_unit_root_model(spark, strained):
    steps = np.arange(1, 261)
    expected = pd.concat(
        pd.DataFrame({"key": key, "step": steps, "prediction": 10.0 + steps})
        for key in (0, 1)
    )
    assert_same_rows(
        run_sequential_forecast(spark, make_linear_model(1, lag_1=1), len(steps), 2),
        expected,
    )


@pytest.mark.parametrize(
    ("model", "walks_per_row"),
    [(make_linear_model(1, lag_1=1), MAX_SWEEPS + 1), (make_linear_model(1), 2)],
    ids=["never_forgets", "no_memory"],
)
def test_prediction_count_is_linear_in_block_count(
    spark, strained, model, walks_per_row
):
    n_predictions = spark.sparkContext.accumulator(0)

    def predict_and_count(inputs: np.ndarray, series: np.ndarray) -> np.ndarray:
        n_predictions.add(len(inputs))
        return model.predict_values(inputs)

    df = make_series_steps(spark, 2000)
    history_df = df.where("ts_index = 0")
    future_df = df.where("ts_index > 0")
    forecast_df = walk(
        history_df, future_df, lambda first_rows: predict_and_count, ["key"]
    )
    assert forecast_df.count() == 2000 <= n_predictions.value <= walks_per_row * 2000


def test_short_forecast_with_long_history_runs_in_single_pass(spark, strained):
    df = make_series_steps(spark, 5000).withColumn("y_target", F.col("ts_index") * 1.0)
    is_future = F.col("ts_index").isin(4000, 4001, 4030)
    model = make_linear_model(0, lag_1=1, lag_30=1)
    forecast_df = walk(
        df.where(~is_future), df.where(is_future), ridge_predictor(model), ["key"]
    )
    assert "_block" not in physical_plan(forecast_df)
    assert sorted(row.prediction for row in forecast_df.collect()) == [
        7969,
        7969 + 3971,
        4029 + 7969,
    ]
