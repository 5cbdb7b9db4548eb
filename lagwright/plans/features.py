"""Feature engineering jobs."""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagwright.functions.keys import group_id, split_name, trend
from lagwright.functions.values import to_double_array
from lagwright.operators.bundling import (
    bundle,
    bundle_if_complete,
    is_complete,
    unbundle,
)
from lagwright.operators.feature_sets import with_features, with_features_as_coded
from lagwright.operators.history import horizon_safe_history, with_history
from lagwright.operators.labels import build_vocabulary, encode_labels
from lagwright.operators.releases import latest_releases
from lagwright.operators.skew import Lookup
from lagwright.operators.stacking import stack_panels
from lagwright.operators.target_means import (
    all_time_means,
    attach_by_label,
    with_fitted_means,
    with_out_of_fold_means,
    with_point_in_time_means,
)
from lagwright.schema import (
    FEATURE_SCHEMA,
    HISTORY_COLUMNS,
    LABEL_COLUMNS,
    LAG_COLUMNS,
    LOOKBACK,
    MEAN_COLUMNS,
    OBSERVATION_COLUMNS,
    RAW_FEATURES,
    ROLLING_MEAN_COLUMNS,
    ROLLING_STD_COLUMNS,
    SERIES_KEYS,
    TEST_SCHEMA,
    TEXT_KEYS,
    TREND_COLUMNS,
    Lookback,
)
from lagwright.session import run_concurrently
from lagwright.sources.feature_tables import (
    FeatureTables,
    read_feature_tables,
    write_feature_tables,
)
from lagwright.sources.scratch import resolve_output_folder, materialize
from lagwright.sources.store import overwrite_table
from lagwright.sources.tables import read_panels, read_releases, read_train

FEATURES_FOLDER = "features"


def store_features(
    train: DataFrame,
    test: DataFrame,
    output_dir: str | None = None,
    feature_fn: Callable[[DataFrame, Lookback], DataFrame] = with_features,
    version: int | None = None,
    lookback: Lookback = LOOKBACK,
) -> FeatureTables:
    """Compute features across both panels, then write and return the train and test tables."""
    spark = train.sparkSession
    root = f"{resolve_output_folder(spark, output_dir)}/{FEATURES_FOLDER}"
    features = feature_fn(
        stack_panels(bundle_if_complete(train), bundle(test)), lookback
    )
    filtered_df = features.filter(f"is_test = 1 OR {is_complete(features.columns)}")
    flat_df = unbundle(filtered_df, [*lookback.feature_schema.names, "is_test"])
    # Keep training rows in series order for model fitting. Sort test rows by time step, which
    # compresses best when they are later shuffled by model.
    sorted_df = flat_df.sortWithinPartitions(
        "is_test", F.expr("if(is_test = 1, ts_index, 0)")
    )
    write_feature_tables(sorted_df, root, version)
    return read_feature_tables(spark, root, lookback)


def _pack_feature_tables(train: DataFrame, test: DataFrame) -> DataFrame:
    """Union the train and test feature tables and pack each feature group into an array column."""
    stacked_df = stack_panels(train, test).withColumn("split", split_name())
    return stacked_df.selectExpr(
        "split",
        "id",
        *SERIES_KEYS,
        "ts_index",
        f"{to_double_array(RAW_FEATURES)} AS raw_features",
        *LABEL_COLUMNS,
        "group_id",
        f"{to_double_array(LAG_COLUMNS)} AS lags",
        f"{to_double_array(ROLLING_MEAN_COLUMNS)} AS rolling_means",
        f"{to_double_array(ROLLING_STD_COLUMNS)} AS rolling_stds",
        *TREND_COLUMNS,
        *MEAN_COLUMNS,
    )


def features_combined(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_labels: bool = True,
) -> DataFrame:
    """Build and write the leakage-free feature tables used for training and prediction.

    Lags and rolling statistics span the train/test boundary, and category means use earlier time
    steps only. Incomplete training rows are dropped; all test rows are kept. Labels in the test
    panel are treated like training labels unless ``test_labels`` is False.
    """
    train, test = read_panels(spark, data_dir, test_labels=test_labels)
    return _pack_feature_tables(*store_features(train, test, output_dir))


def features_combined_as_coded(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    test_labels: bool = True,
) -> DataFrame:
    """Build and write the feature tables with expanding target means over the whole sorted table.

    These means leak future targets, as ``leakage_audit`` shows. This job exists to reproduce
    forecasts that were made with them; use ``features_combined`` for new work.
    """
    train, test = read_panels(spark, data_dir, test_labels=test_labels)
    return _pack_feature_tables(
        *store_features(train, test, output_dir, with_features_as_coded)
    )


def build_basic_feature_tables(train: DataFrame, test: DataFrame) -> FeatureTables:
    """Build the train and test feature tables that ``features_basic`` writes."""
    train, test = (
        bundle(panel).withColumn("group_id", group_id()) for panel in (train, test)
    )
    vocabulary, means, lagged_df = run_concurrently(
        train.sparkSession,
        lambda: Lookup.of(build_vocabulary(stack_panels(train, test))),
        lambda: all_time_means(train),
        lambda: with_history(train).withColumns(trend()),
    )
    if vocabulary.fits_broadcast and means.fits_broadcast:
        train = encode_labels(attach_by_label(lagged_df, means), vocabulary)
        test = encode_labels(test, vocabulary)
    else:
        train, test = _encode_by_series(lagged_df, test, vocabulary, means)
    return FeatureTables(
        unbundle(train.filter(is_complete(train.columns)), FEATURE_SCHEMA.names),
        unbundle(test, [*TEST_SCHEMA.names, "group_id"]),
    )


def _encode_by_series(
    train: DataFrame, test: DataFrame, vocabulary: Lookup, means: Lookup
) -> Iterator[DataFrame]:
    """Look up label indices and target means per series, so the wide rows are joined only once."""
    series = materialize(stack_panels(train, test).select(*SERIES_KEYS).distinct())
    series = series.withColumn("id", F.struct(*SERIES_KEYS))
    encoded = encode_labels(attach_by_label(series, means), vocabulary)
    lookup = Lookup.of(
        encoded.select("id.*", F.struct(*TEXT_KEYS).alias("number"), *MEAN_COLUMNS)
    )
    label_indices = {key: F.col("number")[key] for key in TEXT_KEYS}
    return (
        lookup.attach(df, SERIES_KEYS).withColumns(label_indices)
        for df in (train, test)
    )


def features_basic(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write label-encoded tables, adding history, trend and all-time means to the training table.

    The test table gets only the group id and encoded keys. The means include each row's own
    target, which is fine for exploration but makes validation scores optimistic.
    """
    folder = resolve_output_folder(spark, output_dir)
    train_table, test_table = build_basic_feature_tables(*read_panels(spark, data_dir))
    stored_tables = run_concurrently(
        spark,
        lambda: overwrite_table(train_table, f"{folder}/basic_train_features"),
        lambda: overwrite_table(test_table, f"{folder}/basic_test_features"),
    )
    return _pack_feature_tables(*stored_tables)


def features_labelled_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute one-step-ahead test features using the released targets of earlier test rows."""
    train, test = read_panels(spark, data_dir, OBSERVATION_COLUMNS)
    targets = latest_releases(read_releases(spark, data_dir)).select("id", "y_target")
    features = with_features(stack_panels(train, test.join(targets, "id", "left")))
    return features.filter("is_test = 1").select(
        "id", "y_target", *HISTORY_COLUMNS, *MEAN_COLUMNS
    )


def lag_rolling_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute target lags, rolling means and rolling standard deviations for each training row."""
    train = read_train(spark, data_dir, OBSERVATION_COLUMNS)
    return with_history(train).select("id", *HISTORY_COLUMNS)


def horizon_safe_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lags and rolling statistics for targets that are available ``horizon`` steps later.

    ``known_ts`` is the latest time step in the series whose target is available to the row.
    """
    return horizon_safe_history(read_train(spark, data_dir, OBSERVATION_COLUMNS))


def expanding_mean_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each training row's target count and mean by category and code over earlier steps."""
    train = read_train(spark, data_dir, OBSERVATION_COLUMNS)
    encoded = with_point_in_time_means(train)
    return encoded.select(
        "id", "category_count", "category_mean", "code_count", "code_mean"
    )


def out_of_fold_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute out-of-fold target means by category and code; test rows use all five folds."""
    encoded = with_out_of_fold_means(
        stack_panels(*read_panels(spark, data_dir, OBSERVATION_COLUMNS))
    )
    return encoded.select(split_name(), "id", "fold", *MEAN_COLUMNS)


def target_mean_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit all-time target means on train and apply them to both panels; unseen keys get 0."""
    train, test = read_panels(spark, data_dir, OBSERVATION_COLUMNS)
    encoded = with_fitted_means(stack_panels(train, test), all_time_means(train))
    return encoded.select(split_name(), "id", "code_mean", "sub_category_mean")


def label_vocabulary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write the label vocabulary of the text keys, flagging labels unseen in training."""
    vocabulary = build_vocabulary(
        stack_panels(*read_panels(spark, data_dir, SERIES_KEYS))
    )
    return overwrite_table(
        vocabulary, f"{resolve_output_folder(spark, output_dir)}/vocabulary"
    )
