"""Standalone steps of the profiling, feature and model jobs.

Each step exposes an intermediate result, which helps when debugging unexpected output.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagwright.functions.keys import group_id, split_name, trend
from lagwright.operators.bundling import bundle, is_complete, unbundle
from lagwright.operators.history import with_history
from lagwright.operators.labels import build_vocabulary, encode_labels
from lagwright.operators.profiling import (
    column_ranges,
    describe_columns,
    describe_keys,
    list_columns,
)
from lagwright.operators.ridge import RidgeModel, fit_ridge
from lagwright.operators.running_means import by_group_id, with_running_means
from lagwright.operators.scaling import Scaler, fit_scaler
from lagwright.operators.skew import Lookup
from lagwright.operators.stacking import stack_panels, unstack_panels
from lagwright.operators.target_means import all_time_means, attach_by_label
from lagwright.plans.exploration import select_first_series
from lagwright.plans.features import store_features
from lagwright.plans.ingestion import get_first_rows
from lagwright.plans.ridge import SUBMISSION_FOLDER, summarize_prediction_range
from lagwright.schema import (
    HISTORY_COLUMNS,
    LABEL_COLUMNS,
    LAG_COLUMNS,
    MEAN_COLUMNS,
    MODEL_INPUTS,
    OBSERVATION_COLUMNS,
    ROLLING_MEAN_COLUMNS,
    ROLLING_STD_COLUMNS,
    SERIES_KEYS,
    TEXT_KEYS,
    TRAIN_SCHEMA,
)
from lagwright.sources.scratch import resolve_output_folder
from lagwright.sources.submission_files import write_submission
from lagwright.sources.tables import read_panels, read_train, read_raw_table


def _read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return stack_panels(*read_panels(spark, data_dir, OBSERVATION_COLUMNS))


def panel_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the training panel with its declared schema, replacing NaN and infinity with null."""
    return read_train(spark, data_dir)


def panel_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five training rows, ordered by series and time."""
    return get_first_rows(read_train(spark, data_dir))


def first_series(spark: SparkSession, data_dir: str, n_series: int = 10) -> DataFrame:
    """Return the first ``n_series`` training series in key order."""
    return select_first_series(read_train(spark, data_dir, SERIES_KEYS), n_series)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw training panel's shape, column names and data types."""
    raw_df = read_raw_table(spark, data_dir, "panel_train")
    return list_columns(raw_df).selectExpr(
        "*", f"{raw_df.count()}L AS n_rows", f"{len(raw_df.columns)} AS n_columns"
    )


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each training column."""
    return describe_columns(read_raw_table(spark, data_dir, "panel_train")).select(
        "column_name", "n_missing"
    )


def key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exact distinct count of each series key in the training panel."""
    counts = describe_keys(read_train(spark, data_dir, OBSERVATION_COLUMNS))
    return counts.unpivot([], list(SERIES_KEYS), "key_column", "n_distinct")


def series_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the training series, excluding those with a null key."""
    return describe_keys(read_train(spark, data_dir, OBSERVATION_COLUMNS)).select(
        "n_series"
    )


def time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum ``ts_index`` of the training panel."""
    time_steps = read_train(spark, data_dir, ["ts_index"])
    return time_steps.agg(
        F.min("ts_index").alias("ts_min"), F.max("ts_index").alias("ts_max")
    )


def series_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the group id of every row."""
    return _read_observations(spark, data_dir).select(
        split_name(), "id", group_id().alias("group_id")
    )


def origin_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every id with its ``is_test`` flag."""
    return _read_observations(spark, data_dir).select("id", "is_test")


def stack_train_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both panels, with an ``is_test`` flag and null labels on the test rows."""
    return stack_panels(*read_panels(spark, data_dir))


def _select_history_features(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    return with_history(_read_observations(spark, data_dir)).select(
        split_name(), "id", *columns
    )


def lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute target lags over the stacked panels, so test rows use the last training targets."""
    return _select_history_features(spark, data_dir, LAG_COLUMNS)


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing means over the stacked panels."""
    return _select_history_features(spark, data_dir, ROLLING_MEAN_COLUMNS)


def rolling_std(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing sample standard deviations over the stacked panels."""
    return _select_history_features(spark, data_dir, ROLLING_STD_COLUMNS)


def trend_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute linear and quadratic time trend features for every row."""
    observations = _read_observations(spark, data_dir).select(
        split_name(), "id", "ts_index"
    )
    return observations.withColumns(trend()).drop("ts_index")


def target_mean_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the all-time mean training target for each code and category."""
    return all_time_means(read_train(spark, data_dir, OBSERVATION_COLUMNS)).table


def group_mean_attach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each training row to the all-time target means of its category and code."""
    train = read_train(spark, data_dir, OBSERVATION_COLUMNS)
    return attach_by_label(train, all_time_means(train)).select("id", *MEAN_COLUMNS)


def expanding_mean_global(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the "as coded" expanding target means over the globally sorted stacked panels."""
    series = by_group_id(_read_observations(spark, data_dir))
    return with_running_means(series).select(split_name(), "id", *MEAN_COLUMNS)


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode the string keys with a vocabulary shared by both splits."""
    observations = _read_observations(spark, data_dir)
    encoded_df = encode_labels(observations, Lookup.of(build_vocabulary(observations)))
    return encoded_df.select(split_name(), "id", *TEXT_KEYS)


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the test split with history features computed over the stacked panels."""
    _, test = unstack_panels(with_history(_read_observations(spark, data_dir)))
    return test


def drop_helper_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training split with history features and without the ``is_test`` flag."""
    train, _ = unstack_panels(with_history(_read_observations(spark, data_dir)))
    return train


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop training rows with a missing raw value or history feature."""
    bundled_df = with_history(bundle(read_train(spark, data_dir)))
    return unbundle(
        bundled_df.filter(is_complete(bundled_df.columns)),
        [*TRAIN_SCHEMA.names, *HISTORY_COLUMNS],
    )


def feature_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the feature tables, and return the training table with its 111 flattened columns."""
    return store_features(*read_panels(spark, data_dir), output_dir).train


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unscaled model inputs, target and weight of the retained training rows."""
    return feature_sink(spark, data_dir).selectExpr("id", *MODEL_INPUTS, *LABEL_COLUMNS)


def feature_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact training median of each model input."""
    scaler = fit_scaler(feature_sink(spark, data_dir), MODEL_INPUTS)
    return scaler.to_table(spark).select("feature", "median")


def feature_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the training minimum and maximum of each model input."""
    ranges = column_ranges(feature_sink(spark, data_dir), MODEL_INPUTS)
    return ranges.select("feature", "min_value", "max_value")


def _transform_test_inputs(
    spark: SparkSession, data_dir: str, transform_fn: Callable[[Scaler], list[str]]
) -> DataFrame:
    tables = store_features(*read_panels(spark, data_dir))
    expressions = transform_fn(fit_scaler(tables.train, MODEL_INPUTS))
    return tables.test.selectExpr(
        "id", *map("{} AS {}".format, expressions, MODEL_INPUTS)
    )


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute null test inputs with the training medians."""
    return _transform_test_inputs(spark, data_dir, Scaler.imputed)


def clip_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clamp the test inputs to their training range, preserving nulls."""
    return _transform_test_inputs(spark, data_dir, Scaler.clamped)


def robust_scale_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute, clamp, centre and scale the test inputs with training statistics."""
    return _transform_test_inputs(spark, data_dir, Scaler.scaled)


def _ridge_predictions(
    spark: SparkSession, data_dir: str
) -> tuple[RidgeModel, DataFrame]:
    tables = store_features(*read_panels(spark, data_dir))
    model = fit_ridge(tables.train)
    return model, model.predict(tables.test, "id")


def clip_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ridge prediction before and after clamping to the training target range."""
    _, predictions = _ridge_predictions(spark, data_dir)
    return predictions.withColumn("is_clipped", F.expr("prediction != raw_prediction"))


def range_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training target range and the ridge prediction range."""
    return summarize_prediction_range(*_ridge_predictions(spark, data_dir))


def prediction_sink(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the ridge predictions as CSV, then read them back and return them."""
    _, predictions = _ridge_predictions(spark, data_dir)
    return write_submission(
        predictions, f"{resolve_output_folder(spark, output_dir)}/{SUBMISSION_FOLDER}"
    )
