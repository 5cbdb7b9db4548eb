"""Preprocessing, fitting, scoring and refitting jobs for the global ridge model."""

import logging
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from lagwright.functions.keys import split_name
from lagwright.functions.values import double, to_double_array
from lagwright.operators.bundling import bundle, unbundle
from lagwright.operators.feature_sets import with_features_as_coded
from lagwright.operators.profiling import column_ranges
from lagwright.operators.releases import with_truths
from lagwright.operators.ridge import ALPHA, RidgeModel, fit_ridge, predict_per_group
from lagwright.operators.scaling import fit_scaler
from lagwright.operators.stacking import stack_panels
from lagwright.operators.target_means import all_time_means, with_fitted_means
from lagwright.plans.features import FEATURES_FOLDER, store_features
from lagwright.schema import FORECAST_SCHEMA, LABEL_COLUMNS, MODEL_INPUTS
from lagwright.sources.feature_tables import FeatureTables, read_test_features
from lagwright.sources.keyed_tables import KeyedTable
from lagwright.sources.model_files import load_model, save_model
from lagwright.sources.scratch import resolve_output_folder, scratch_scope, materialize
from lagwright.sources.store import overwrite_table
from lagwright.sources.submission_files import write_submission
from lagwright.sources.tables import read_panels, read_releases, create_small_dataframe

MODEL_FOLDER = "model"
FORECAST_FOLDER = "forecast_details"
SUBMISSION_FOLDER = "submission"
RANGE_REPORT_FOLDER = "range_report"

# The "as coded" model includes code_mean twice, which halves its L2 penalty.
AS_CODED_INPUTS = (*MODEL_INPUTS, "code_mean", "sub_category_mean")

logger = logging.getLogger(__name__)


def submit(forecasts: DataFrame, folder: str) -> DataFrame:
    """Write the detailed forecasts and their CSV submission, and return the saved forecasts."""
    saved_forecasts = overwrite_table(forecasts, f"{folder}/{FORECAST_FOLDER}")
    write_submission(saved_forecasts, f"{folder}/{SUBMISSION_FOLDER}")
    return saved_forecasts


def summarize_prediction_range(model: RidgeModel, forecasts: DataFrame) -> DataFrame:
    """Return one row with the training target range and the prediction range."""
    return forecasts.selectExpr(
        f"{double(model.target_min)} AS target_min",
        f"{double(model.target_max)} AS target_max",
        "min(prediction) AS prediction_min",
        "max(prediction) AS prediction_max",
    )


def with_all_time_means(tables: FeatureTables) -> FeatureTables:
    """Add the "as coded" target means, computed over all retained training rows, to both tables."""
    means = all_time_means(tables.train)
    columns = [*tables.train.columns, "sub_category_mean"]
    train, test = (
        unbundle(with_fitted_means(bundle(df), means), columns) for df in tables
    )
    # Fitting scans the training data several times, so avoid repeating a shuffle on each scan.
    return FeatureTables(train if means.fits_broadcast else materialize(train), test)


def submit_ridge_forecast(
    tables: FeatureTables,
    folder: str,
    input_columns: Sequence[str] = MODEL_INPUTS,
    alpha: float = ALPHA,
    number: int | None = None,
) -> DataFrame:
    """Fit the model, write the submission and range report, and return the submission."""
    model = fit_ridge(tables.train, input_columns, alpha)
    forecasts = model.predict(tables.test, "id")
    submission = write_submission(forecasts, f"{folder}/{SUBMISSION_FOLDER}", number)
    report = overwrite_table(
        summarize_prediction_range(model, submission), f"{folder}/{RANGE_REPORT_FOLDER}"
    )
    if logger.isEnabledFor(logging.INFO):
        logger.info(
            "training targets span [%s, %s], predictions [%s, %s]", *report.first()
        )
    return submission


def ridge_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    alpha: float = ALPHA,
    test_labels: bool = True,
) -> DataFrame:
    """Forecast every test row with one weighted ridge model on the leakage-free features.

    Test inputs are imputed and clamped with training statistics, and predictions are clamped to
    the training target range. The result is read back from the CSV submission. If the test panel
    contains targets, this is a one-step-ahead forecast unless ``test_labels`` is False.
    """
    folder = resolve_output_folder(spark, output_dir)
    train, test = read_panels(spark, data_dir, test_labels=test_labels)
    return submit_ridge_forecast(
        store_features(train, test, folder), folder, alpha=alpha
    )


def ridge_forecast_as_coded(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    alpha: float = ALPHA,
    test_labels: bool = True,
) -> DataFrame:
    """Run the ridge forecast on the "as coded" features, including all-time target means."""
    folder = resolve_output_folder(spark, output_dir)
    train, test = read_panels(spark, data_dir, test_labels=test_labels)
    tables = store_features(train, test, folder, with_features_as_coded)
    return submit_ridge_forecast(
        with_all_time_means(tables), folder, AS_CODED_INPUTS, alpha
    )


def robust_scale_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute and save the exact bounds, quartiles, median and scale of every model input."""
    folder = resolve_output_folder(spark, output_dir)
    tables = store_features(*read_panels(spark, data_dir), folder)
    statistics = fit_scaler(tables.train, MODEL_INPUTS).to_table(spark)
    return overwrite_table(statistics.coalesce(1), f"{folder}/scaler")


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return input arrays for both splits, imputed, clamped and scaled with training statistics."""
    tables = store_features(*read_panels(spark, data_dir))
    scaler = fit_scaler(tables.train, MODEL_INPUTS)
    stacked_df = stack_panels(*tables).withColumn("split", split_name())
    return stacked_df.selectExpr(
        "split", "id", *LABEL_COLUMNS, f"{to_double_array(scaler.scaled())} AS inputs"
    )


def feature_clip_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many test values of each model input are imputed or outside the training range.

    A high ``altered_share`` means that few of the input's original values reach the model.
    """
    tables = store_features(*read_panels(spark, data_dir))
    train_ranges = {
        row.feature: row for row in column_ranges(tables.train, MODEL_INPUTS).collect()
    }
    train_min, train_max = (
        np.array([train_ranges[name][bound] for name in MODEL_INPUTS], dtype=float)
        for bound in ("min_value", "max_value")
    )
    bounds = create_small_dataframe(
        spark,
        zip(MODEL_INPUTS, train_min, train_max),
        "feature string, train_min double, train_max double",
    )
    return bounds.join(
        column_ranges(tables.test, MODEL_INPUTS, train_min, train_max), "feature"
    ).selectExpr(
        *bounds.columns,
        "min_value AS test_min",
        "max_value AS test_max",
        "n_null AS n_imputed",
        "n_below",
        "n_above",
        "try_divide(n_null + n_below + n_above, n_rows) AS altered_share",
    )


def ridge_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    alpha: float = ALPHA,
) -> DataFrame:
    """Fit and save the model, and return its coefficients for scaled and unscaled inputs."""
    folder = resolve_output_folder(spark, output_dir)
    tables = store_features(*read_panels(spark, data_dir), folder)
    model_df = save_model(
        spark, fit_ridge(tables.train, alpha=alpha), f"{folder}/{MODEL_FOLDER}"
    )
    return model_df.select("term", "coefficient", "raw_coefficient")


def score_with_saved_model(features: DataFrame, model_root: str) -> DataFrame:
    """Score feature rows with a saved model, counting the imputed and clamped inputs per row."""
    model = load_model(features.sparkSession, model_root)
    return model.predict(
        features,
        "id",
        f"{model.scaler.count_imputed()} AS n_imputed",
        f"{model.scaler.count_clamped()} AS n_clamped",
    )


def ridge_predict(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run ``ridge_fit``, then score the stored test features with the saved model."""
    folder = resolve_output_folder(spark, output_dir)
    ridge_fit(spark, data_dir, folder)
    features = read_test_features(spark, f"{folder}/{FEATURES_FOLDER}")
    return score_with_saved_model(features, f"{folder}/{MODEL_FOLDER}")


def ridge_per_group(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = ("code", "horizon")
) -> DataFrame:
    """Forecast with one ridge model per ``keys`` group; small groups use the global model."""
    tables = store_features(*read_panels(spark, data_dir))
    return predict_per_group(*tables, keys, fit_ridge(tables.train))


def get_forecast_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the forecast table, which is keyed by test id and updated by each refit."""
    return KeyedTable(spark, f"{output_dir}/forecasts", FORECAST_SCHEMA)


def ridge_refit_with_releases(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain with the released test targets, and update the forecasts of unlabelled rows.

    Features, preprocessing and coefficients are all refitted. The new model replaces the saved one,
    and its forecasts are upserted into the forecast table. Labelled rows keep their old forecasts.
    """
    folder = resolve_output_folder(spark, output_dir)
    train, test = read_panels(spark, data_dir)
    forecast_table = get_forecast_table(spark, folder)

    def fit_and_predict(
        train: DataFrame, test: DataFrame, number: int | None = None
    ) -> DataFrame:
        tables = store_features(train, test)
        model = fit_ridge(tables.train)
        save_model(spark, model, f"{folder}/{MODEL_FOLDER}", number=number)
        return model.predict(tables.test, "id")

    # Run the fits sequentially so that only one pair of feature tables is on disk at a time.
    with scratch_scope(spark):
        forecast_table.create(fit_and_predict(train, test, number=0))
    with scratch_scope(spark):
        test_with_labels = materialize(
            with_truths(test, read_releases(spark, data_dir))
        )
        extended_train = train.unionByName(
            test_with_labels.filter("y_target IS NOT NULL")
        )
        unlabelled_test = test_with_labels.filter("y_target IS NULL").drop(
            *LABEL_COLUMNS
        )
        merged_forecasts = forecast_table.merge(
            fit_and_predict(extended_train, unlabelled_test)
        )
    previous_forecasts = forecast_table.read(before=1).withColumnRenamed(
        "prediction", "previous_prediction"
    )
    return merged_forecasts.join(previous_forecasts, "id", "left")
