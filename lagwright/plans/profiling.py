"""Jobs that profile the raw panels: columns, keys, coverage and missing values."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lagwright.functions.keys import group_id
from lagwright.operators.bundling import is_complete
from lagwright.operators.feature_sets import with_features
from lagwright.operators.history import group_by_series, with_history
from lagwright.operators.ordering import OrderedGroups
from lagwright.operators.profiling import (
    describe_columns,
    describe_keys,
    map_positions_to_features,
)
from lagwright.operators.sketches import approximate_quantiles
from lagwright.operators.stacking import stack_panels
from lagwright.schema import (
    HISTORY_COLUMNS,
    HISTORY_ROWS,
    LABEL_COLUMNS,
    MEAN_COLUMNS,
    OBSERVATION_COLUMNS,
    RAW_FEATURES,
    SERIES_KEYS,
    TEXT_KEYS,
)
from lagwright.sources.scratch import materialize
from lagwright.sources.tables import read_panels, read_train, read_raw_table

STEPS_PER_PERIOD = 30

# HyperLogLog sketches with 2^14 registers have a standard error of 0.8%.
SKETCH_BITS = 14

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def panel_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each column of both raw panels: type, missing count and, for keys, distinct count.

    Each output row also includes its table's row count, time range and series count.
    """
    cases = " ".join(f"WHEN '{key}' THEN {key}" for key in SERIES_KEYS)

    def profile_table(table_name: str) -> DataFrame:
        df = read_raw_table(spark, data_dir, table_name)
        column_position = F.explode(F.sequence(F.lit(1), F.lit(len(df.columns))))
        key_stats = describe_keys(df).withColumn("position", column_position)
        return (
            describe_columns(df)
            .join(key_stats, "position")
            .selectExpr(
                f"'{table_name}' AS table_name",
                "column_name",
                "position",
                "data_type",
                "n_missing",
                f"CASE column_name {cases} END AS n_distinct",
                "n_rows",
                "ts_min",
                "ts_max",
                "n_series",
            )
        )

    return profile_table("panel_train").union(profile_table("panel_test"))


def top_null_columns(spark: SparkSession, data_dir: str, top: int = 10) -> DataFrame:
    """Return the columns with the most nulls in the stacked panels, including history features."""
    stacked = stack_panels(*read_panels(spark, data_dir))
    history = with_history(stacked.select(*OBSERVATION_COLUMNS, "is_test")).select(
        *HISTORY_COLUMNS
    )
    column_stats = describe_columns(stacked.drop("is_test")).union(
        describe_columns(history)
    )
    sort_order = F.desc("n_missing"), "column_name"
    return (
        column_stats.orderBy(*sort_order)
        .limit(top)
        .select(
            "column_name",
            F.row_number().over(Window.orderBy(*sort_order)).alias("place"),
            "n_missing",
            F.try_divide("n_missing", F.lit(stacked.count())).alias("missing_share"),
        )
    )


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each series' length, gaps, duplicate steps and status (cold start, ended, continuing).

    ``is_ambiguous`` flags series whose concatenated group id collides with that of another series.
    """
    stacked = stack_panels(
        *read_panels(spark, data_dir, ["id", *SERIES_KEYS, "ts_index"])
    )
    step_deltas = group_by_series(stacked).look_back(
        1,
        [],
        lambda window: {"advance": F.col("ts_index") - F.lag("ts_index").over(window)},
    )
    series_stats = step_deltas.groupBy(*SERIES_KEYS).agg(
        group_id().alias("group_id"),
        F.expr("count_if(is_test = 0) AS n_train"),
        F.expr("count_if(is_test = 1) AS n_test"),
        F.min("ts_index").alias("first_ts"),
        F.max("ts_index").alias("last_ts"),
        F.expr("count_if(advance = 0) AS n_repeats"),
        F.expr("sum(greatest(advance - 1, 0)) AS n_absent_steps"),
        F.expr("max(greatest(advance - 1, 0)) AS longest_gap"),
    )
    return series_stats.selectExpr(
        "*",
        """CASE WHEN n_train = 0 THEN 'cold_start'
                WHEN n_test = 0 THEN 'ended'
                ELSE 'continuing' END AS status""",
        "count(*) OVER (PARTITION BY group_id) > 1 AS is_ambiguous",
    )


def incomplete_row_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the training rows and weight the feature jobs keep or drop, by horizon and reason."""
    train = read_train(spark, data_dir).selectExpr(
        *OBSERVATION_COLUMNS, "weight", f"{is_complete(RAW_FEATURES)} AS has_features"
    )
    reason = f"""CASE WHEN NOT ({is_complete(TEXT_KEYS)}) THEN 'null_key'
                      WHEN lag_{HISTORY_ROWS}_step IS NULL THEN 'warm_up'
                      WHEN NOT ({is_complete(LABEL_COLUMNS)}) THEN 'null_label'
                      WHEN NOT ({is_complete(HISTORY_COLUMNS + MEAN_COLUMNS)}) THEN 'null_history'
                      WHEN NOT has_features THEN 'null_feature'
                      ELSE 'kept' END"""
    return (
        with_features(train, lag_steps=True)
        .groupBy("horizon", F.expr(reason).alias("reason"))
        .agg(
            F.count("*").alias("n_rows"),
            F.expr("sum(greatest(weight, 0D)) AS weight_sum"),
        )
        .selectExpr(
            "horizon",
            "reason",
            "n_rows",
            "n_rows / sum(n_rows) OVER (PARTITION BY horizon) AS row_share",
            "weight_sum",
        )
    )


def key_cardinality_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct codes, sub-codes and series per period, and the cumulative series count.

    HyperLogLog sketches are mergeable, so the cumulative count does not need a second scan.
    """

    def build_sketch(*keys: str) -> Column:
        keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
        return F.hll_sketch_agg(
            F.when(F.expr(keys_not_null), F.xxhash64(*keys)), SKETCH_BITS
        )

    stacked = stack_panels(*read_panels(spark, data_dir, [*SERIES_KEYS, "ts_index"]))
    period = f"(ts_index - 1 - pmod(ts_index - 1, {STEPS_PER_PERIOD})) DIV {STEPS_PER_PERIOD}"
    period_stats = stacked.groupBy(F.expr(period).alias("period")).agg(
        F.count("*").alias("n_rows"),
        F.hll_sketch_estimate(build_sketch("code")).alias("n_codes"),
        F.hll_sketch_estimate(build_sketch("sub_code")).alias("n_sub_codes"),
        F.hll_sketch_estimate(build_sketch(*SERIES_KEYS)).alias("n_series"),
        build_sketch(*SERIES_KEYS).alias("seen"),
    )
    ordered_periods = OrderedGroups.by_step(materialize(period_stats), [], "period")
    cumulative = ordered_periods.accumulate({"seen": F.hll_union_agg})
    return cumulative.selectExpr(
        "* EXCEPT (seen)", "hll_sketch_estimate(seen) AS n_series_so_far"
    )


def robust_scale_fit_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each raw feature's approximate quartiles and scale and exact min/max in one scan."""
    features = read_train(spark, data_dir, RAW_FEATURES)
    statistics = approximate_quantiles(features, RAW_FEATURES, QUARTILES)
    return map_positions_to_features(statistics, RAW_FEATURES).selectExpr(
        "feature",
        "coalesce(n_values, 0) AS n_values",
        "min_value",
        *QUARTILES,
        "max_value",
        "if(q3 = q1, 1D, q3 - q1) AS scale",
    )
