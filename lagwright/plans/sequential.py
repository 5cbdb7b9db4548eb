"""Recursive forecasting jobs that predict each series in time order, reusing predictions as lags.

Without this, lag features become null a few steps after the training data ends and are imputed
with medians.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lagwright.operators.boosting import SERIES_SETTINGS, GroupModels
from lagwright.operators.ridge import RidgeModel, fit_ridge
from lagwright.operators.sequential import (
    boosted_predictor,
    ridge_predictor,
    prepare_forecast_rows,
    walk,
)
from lagwright.plans.boosting import fit_with_fallback
from lagwright.plans.features import store_features
from lagwright.plans.ridge import MODEL_FOLDER, submit
from lagwright.schema import SERIES_KEYS, Lookback
from lagwright.sources.model_files import load_model_with_table, save_model_with_table
from lagwright.sources.scratch import resolve_output_folder
from lagwright.sources.tables import read_panels, create_small_dataframe


def forecast_recursive_ridge(
    model: RidgeModel, history: DataFrame, test: DataFrame
) -> DataFrame:
    """Recursively forecast the test feature rows, using the raw training panel as ``history``."""
    forecasts = walk(history, prepare_forecast_rows(test), ridge_predictor(model))
    return forecasts.select("id", "step", "prediction")


def forecast_recursive_trees(
    models: GroupModels, fallback: RidgeModel, history: DataFrame, test: DataFrame
) -> DataFrame:
    """Recursively forecast with per-series boosted trees, falling back to the ridge model.

    The ``model`` column records which was used.
    """
    fitted_models = models.table.filter("base IS NOT NULL")
    predictor = boosted_predictor(models.settings, fallback)
    forecasts = walk(
        history, prepare_forecast_rows(test), predictor, models=fitted_models
    )
    model_type_sql = "if(has_model, 'group', 'fallback') AS model"
    return forecasts.selectExpr("id", "step", model_type_sql, "prediction")


def sequential_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recursively forecast every series with the ridge model, and write the submission."""
    folder = resolve_output_folder(spark, output_dir)
    train, test = read_panels(spark, data_dir)
    tables = store_features(train, test, folder)
    return submit(
        forecast_recursive_ridge(fit_ridge(tables.train), train, tables.test), folder
    )


def boosted_sequential_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recursively forecast every series with its own boosted model, and write the submission.

    Series with fewer than 30 usable training rows fall back to the ridge model.
    """
    folder = resolve_output_folder(spark, output_dir)
    train, test = read_panels(spark, data_dir)
    tables = store_features(train, test, folder)
    models, fallback = fit_with_fallback(tables.train, SERIES_KEYS, SERIES_SETTINGS)
    return submit(
        forecast_recursive_trees(models, fallback, train, tables.test), folder
    )


def forecast_with_saved_model(
    model_root: str, history: DataFrame, test: DataFrame
) -> DataFrame:
    """Compute batch and recursive forecasts using the lags and windows saved with the model."""
    model, lookback_df = load_model_with_table(
        test.sparkSession, model_root, "lookback"
    )
    lookback = Lookback.of(*lookback_df.first())
    batch_predictions = model.predict(test, "*")
    forecast_inputs = prepare_forecast_rows(
        batch_predictions, "prediction AS batch_prediction", lookback=lookback
    )
    forecasts = walk(
        history, forecast_inputs, ridge_predictor(model), lookback=lookback
    )
    return forecasts.select("id", "step", "batch_prediction", "prediction")


def forecast_run_configured(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lags: Sequence[int] = (1, 5, 10, 20, 40),
    windows: Sequence[int] = (5, 10, 20, 40),
) -> DataFrame:
    """Run the full ridge pipeline with custom lags and windows, and write the submission.

    The lags and windows define the stored features and are saved with the model.
    ``batch_prediction`` uses no test targets; the submitted ``prediction`` is computed recursively
    from earlier predictions.
    """
    folder = resolve_output_folder(spark, output_dir)
    lookback = Lookback.of(lags, windows)
    train, test = read_panels(spark, data_dir)
    tables = store_features(train, test, folder, lookback=lookback)
    model = fit_ridge(tables.train, lookback.model_inputs)
    model_root = f"{folder}/{MODEL_FOLDER}"
    lookback_rows = [(lookback.lags, lookback.windows)]
    lookback_df = create_small_dataframe(
        spark, lookback_rows, "lags array<int>, windows array<int>"
    )
    save_model_with_table(model, model_root, "lookback", lookback_df)
    return submit(forecast_with_saved_model(model_root, train, tables.test), folder)
