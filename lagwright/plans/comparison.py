"""A job that evaluates the library's forecasting methods against the released targets."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagwright.functions.metrics import score_columns, weighted_bias
from lagwright.functions.values import double
from lagwright.operators.boosting import (
    POOLED_SETTINGS,
    SERIES_SETTINGS,
    fit_group_models,
)
from lagwright.operators.releases import usable_truths
from lagwright.operators.ridge import summarise
from lagwright.plans.boosting import boosted_forecasts
from lagwright.plans.features import store_features
from lagwright.plans.sequential import (
    forecast_recursive_ridge,
    forecast_recursive_trees,
)
from lagwright.schema import SERIES_KEYS
from lagwright.session import run_concurrently
from lagwright.sources.tables import read_panels, read_releases, read_test


def _build_forecasts_by_method(
    history: DataFrame, raw_test: DataFrame
) -> dict[str, DataFrame]:
    train, test = store_features(history, raw_test)
    (summary,), series_models, horizon_models = run_concurrently(
        train.sparkSession,
        lambda: summarise(train),
        lambda: fit_group_models(train, SERIES_KEYS, SERIES_SETTINGS),
        lambda: fit_group_models(train, ["horizon"], POOLED_SETTINGS),
    )
    ridge = summary.solve()
    return {
        "constant": test.selectExpr(
            "id", f"{double(summary.target_mean)} AS prediction"
        ),
        "ridge": ridge.predict(test, "id"),
        "ridge_sequential": forecast_recursive_ridge(ridge, history, test),
        "series_boosted": boosted_forecasts(series_models, ridge, test),
        "series_boosted_sequential": forecast_recursive_trees(
            series_models, ridge, history, test
        ),
        "horizon_boosted": boosted_forecasts(horizon_models, ridge, test),
    }


def forecast_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every forecasting method against the released targets, to choose the one to submit.

    Returns one row per method and horizon, plus an overall row per method with a null horizon.
    ``rmse_ratio`` is relative to a baseline that predicts the weighted mean training target. All
    methods share the same features, and none has access to the released targets.
    """
    forecasts_by_method = _build_forecasts_by_method(*read_panels(spark, data_dir))
    tagged_forecasts = (
        forecasts.select(F.lit(method).alias("method"), "id", "prediction")
        for method, forecasts in forecasts_by_method.items()
    )
    horizons = read_test(spark, data_dir, ["id", "horizon"])
    actuals = horizons.join(usable_truths(read_releases(spark, data_dir)), "id")
    scores = (
        reduce(DataFrame.union, tagged_forecasts)
        .join(actuals, "id")
        .groupingSets([["method", "horizon"], ["method"]], "method", "horizon")
        .agg(*score_columns(), weighted_bias().alias("bias"))
    )
    baseline_rmse = (
        "max(if(method = 'constant', weighted_rmse, NULL)) OVER (PARTITION BY horizon)"
    )
    return scores.selectExpr(
        "*", f"try_divide(weighted_rmse, {baseline_rmse}) AS rmse_ratio"
    )
