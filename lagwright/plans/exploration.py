"""Exploratory analysis jobs: target distribution, trend, autocorrelation and likely predictors."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lagwright.functions.keys import group_id
from lagwright.functions.metrics import is_scorable
from lagwright.functions.values import clamp
from lagwright.operators.correlation import weighted_correlations
from lagwright.operators.history import group_by_series
from lagwright.operators.ordering import nulls_last
from lagwright.operators.redundancy import pairwise_correlations
from lagwright.operators.sketches import approximate_quantiles
from lagwright.operators.skew import join_on_keys
from lagwright.schema import LAGS, OBSERVATION_COLUMNS, RAW_FEATURES, SERIES_KEYS
from lagwright.sources.tables import read_train

TARGET_QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def target_histogram(spark: SparkSession, data_dir: str, bins: int = 100) -> DataFrame:
    """Count training targets in equal-width bins, including empty bins.

    The last bin includes the maximum, and a constant target is given a range of width 1.
    """
    targets = read_train(spark, data_dir, ["y_target"]).dropna()
    n_targets, low, high = targets.selectExpr(
        "count(*)", "coalesce(min(y_target), 0)", "coalesce(max(y_target), 0)"
    ).first()
    if low == high:
        low, high = low - 0.5, high + 0.5
    bin_idx = F.floor(bins * (F.col("y_target") - low) / (high - low))
    counts = targets.groupBy(F.least(bin_idx, F.lit(bins - 1)).alias("id")).count()
    lower, upper = (
        low + (F.col("id") + offset) * (high - low) / bins for offset in (0, 1)
    )
    return (
        spark.range(bins if n_targets else 0)
        .join(counts, "id", "left")
        .select(
            F.col("id").cast("int").alias("bin"),
            lower.alias("lower_edge"),
            F.when(F.col("id") == bins - 1, high).otherwise(upper).alias("upper_edge"),
            F.coalesce("count", F.lit(0)).alias("n_rows"),
        )
    )


def first_entity_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the targets of all series for the first code and sub-code in sort order."""
    train = read_train(spark, data_dir, OBSERVATION_COLUMNS)
    entities = train.select("code", "sub_code").dropna()
    code, sub_code = entities.orderBy("code", "sub_code").first() or (None, None)
    return train.filter((F.col("code") == code) & (F.col("sub_code") == sub_code))


def select_first_series(train: DataFrame, n_series: int) -> DataFrame:
    """Return keys, ``series_no`` and ``group_id`` for the first ``n_series`` series in key order."""
    order = nulls_last(SERIES_KEYS)
    first_series = train.select(*SERIES_KEYS).distinct().orderBy(*order).limit(n_series)
    return first_series.withColumns(
        {
            "series_no": F.row_number().over(Window.orderBy(*order)),
            "group_id": group_id(),
        }
    )


def series_extract(spark: SparkSession, data_dir: str, n_series: int = 10) -> DataFrame:
    """Return the full target history of the first ``n_series`` series for plotting."""
    train = read_train(spark, data_dir, OBSERVATION_COLUMNS)
    selected = join_on_keys(
        train, select_first_series(train, n_series), SERIES_KEYS, "inner"
    )
    return selected.select("id", "series_no", "group_id", "ts_index", "y_target")


def series_trend_noise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' mean, least-squares slope, and target and residual standard deviations."""
    stats = (
        read_train(spark, data_dir, OBSERVATION_COLUMNS)
        .withColumn("step", F.expr("if(y_target IS NULL, NULL, ts_index)"))
        .groupBy(*SERIES_KEYS)
        .agg(
            F.count("y_target").alias("n_targets"),
            F.avg("y_target").alias("target_mean"),
            # Guard against constant columns, where merging partial sums leaves rounding error.
            F.expr("if(min(step) < max(step), regr_sxx(y_target, step), NULL) AS sxx"),
            F.expr(
                "if(min(y_target) < max(y_target), regr_sxy(y_target, step), 0) AS sxy"
            ),
            F.expr(
                "if(min(y_target) < max(y_target), regr_syy(y_target, step), 0) AS syy"
            ),
        )
    )
    residual_ss = "if(sxx IS NULL, NULL, greatest(syy - sxy * sxy / sxx, 0))"
    return stats.selectExpr(
        "* EXCEPT (sxx, sxy, syy)",
        "if(n_targets > 1, sqrt(syy / (n_targets - 1)), NULL) AS target_std",
        "sxy / sxx AS slope",
        f"if(n_targets > 2, sqrt({residual_ss} / (n_targets - 2)), NULL) AS residual_std",
    )


def series_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-series target autocorrelation at ``LAGS`` to detect persistence or seasonality."""
    lagged = group_by_series(
        read_train(spark, data_dir, OBSERVATION_COLUMNS)
    ).look_back(
        max(LAGS),
        ["y_target"],
        lambda window: {
            f"lag_{lag}": F.lag("y_target", lag).over(window) for lag in LAGS
        },
    )
    stack_args = ", ".join(f"{lag}, lag_{lag}" for lag in LAGS)
    pairs = lagged.selectExpr(
        *SERIES_KEYS,
        "y_target",
        f"stack({len(LAGS)}, {stack_args}) AS (lag_rows, earlier)",
    ).selectExpr(
        "*", "nvl2(earlier, y_target, NULL) AS y", "nvl2(y_target, earlier, NULL) AS x"
    )
    correlation = """CASE WHEN count(x) > 2 AND min(x) < max(x) AND min(y) < max(y)
        THEN try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y)) END"""
    return (
        pairs.groupBy(*SERIES_KEYS, "lag_rows")
        .agg(
            F.count("x").alias("n_pairs"), F.expr(correlation).alias("autocorrelation")
        )
        .withColumn("autocorrelation", F.expr(clamp("autocorrelation", -1, 1)))
    )


def feature_target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each raw feature's weighted correlation with the target, per horizon."""
    return weighted_correlations(read_train(spark, data_dir), RAW_FEATURES)


def feature_redundancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations between raw features to identify redundant ones."""
    return pairwise_correlations(
        read_train(spark, data_dir, RAW_FEATURES), RAW_FEATURES
    )


def weighted_target_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weighted target quantiles over scorable rows, per category and horizon."""
    group_keys = ["sub_category", "horizon"]
    rows = read_train(spark, data_dir, [*group_keys, "y_target", "weight"]).filter(
        is_scorable()
    )
    quantiles = approximate_quantiles(
        rows, ["y_target"], TARGET_QUANTILES, group_keys, "weight"
    )
    return quantiles.selectExpr(
        *group_keys, "n_values AS n_rows", "weight_sum", *TARGET_QUANTILES
    )
