"""Jobs that ingest, validate and score submitted forecasts against the released targets."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lagwright.functions.metrics import score_columns, squared_error, weighted_bias
from lagwright.operators.bootstrap import rmse_interval
from lagwright.operators.ordering import nulls_last
from lagwright.operators.releases import usable_truths
from lagwright.operators.skew import Lookup
from lagwright.operators.submissions import (
    FORECAST_KEYS,
    REJECTED,
    accepted_forecasts,
    parse_lines,
    with_line_status,
)
from lagwright.schema import SERIES_KEYS
from lagwright.session import run_concurrently
from lagwright.sources.scratch import resolve_output_folder, materialize
from lagwright.sources.store import overwrite_table
from lagwright.sources.tables import (
    read_releases,
    read_submission_lines,
    read_submissions,
    read_test,
    read_train,
)

SCORE_DIMENSIONS = ("horizon", "code", "sub_category", "ts_index")

# Bootstrap intervals are unreliable with fewer series than this.
MIN_SERIES_FOR_INTERVAL = 30


def _read_parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_lines(read_submission_lines(spark, data_dir))


def _read_ground_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    test = read_test(spark, data_dir, ["id", *SERIES_KEYS, "ts_index"])
    return test.join(usable_truths(read_releases(spark, data_dir)), "id")


def _read_scored_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return accepted_forecasts(
        _read_parsed_lines(spark, data_dir), _read_ground_truth(spark, data_dir)
    )


def _aggregate_errors_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(
        _read_scored_forecasts(spark, data_dir)
        .groupBy("submission_id", *SERIES_KEYS)
        .agg(
            F.count("*").alias("n_scored"),
            F.sum("weight").alias("weight_sum"),
            squared_error().alias("squared_error"),
        )
    )


def submission_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each submitted line a status, write accepted forecasts and quarantine rejected lines.

    Forecasts are deduplicated by id within each submission, keeping the last valid line.
    """
    folder = resolve_output_folder(spark, output_dir)
    parsed_lines = materialize(_read_parsed_lines(spark, data_dir))
    forecasts = accepted_forecasts(parsed_lines, read_test(spark, data_dir, ["id"]))
    accepted_lookup = Lookup.of(
        forecasts.select(*FORECAST_KEYS, "prediction", "line_id")
    )
    lines = with_line_status(parsed_lines, accepted_lookup)
    rejected_lines = lines.filter(F.col("status").isin(*REJECTED)).drop(
        "id", "prediction"
    )
    run_concurrently(
        spark,
        lambda: overwrite_table(accepted_lookup.table, f"{folder}/accepted_forecasts"),
        lambda: overwrite_table(rejected_lines, f"{folder}/line_quarantine"),
    )
    return lines.select("line_id", "submission_id", "status", "id", "prediction")


def submission_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each submission has one forecast per test id, within the training target range."""
    test = read_test(spark, data_dir, ["id"])
    targets = read_train(spark, data_dir, ["y_target"])
    target_range = targets.selectExpr("min(y_target)", "max(y_target)").first()
    target_min, target_max = (F.lit(bound).cast("double") for bound in target_range)
    parsed_lines = _read_parsed_lines(spark, data_dir)
    attempt_counts = parsed_lines.groupBy("submission_id").agg(
        F.expr(
            "count_if(fault IS NULL OR fault NOT IN ('blank', 'header')) AS n_attempts"
        )
    )
    forecast_stats = (
        accepted_forecasts(parsed_lines, test)
        .groupBy("submission_id")
        .agg(
            F.count("*").alias("n_accepted"),
            F.expr("sum(n_lines - 1) AS n_superseded"),
            F.count_if(~F.col("prediction").between(target_min, target_max)).alias(
                "n_out_of_range"
            ),
            F.min("prediction").alias("prediction_min"),
            F.max("prediction").alias("prediction_max"),
        )
    )
    return (
        read_submissions(spark, data_dir)
        .join(attempt_counts, "submission_id", "left")
        .join(forecast_stats, "submission_id", "left")
        .fillna(0, ["n_attempts", "n_accepted", "n_superseded", "n_out_of_range"])
        .select(
            "submission_id",
            "n_accepted",
            "n_superseded",
            F.expr("n_attempts - n_accepted - n_superseded AS n_rejected"),
            (test.count() - F.col("n_accepted")).alias("n_missing"),
            "n_out_of_range",
            target_min.alias("target_min"),
            target_max.alias("target_max"),
            "prediction_min",
            "prediction_max",
        )
        .selectExpr(
            "*",
            "n_superseded + n_rejected + n_missing + n_out_of_range = 0 AS is_valid",
        )
    )


def weighted_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every submission against the released targets, and rank those with full coverage."""
    ground_truth = materialize(
        _read_ground_truth(spark, data_dir).select("id", "y_target", "weight")
    )
    scored_forecasts = accepted_forecasts(
        _read_parsed_lines(spark, data_dir), ground_truth
    )
    scores = (
        read_submissions(spark, data_dir)
        .join(
            scored_forecasts.groupBy("submission_id").agg(*score_columns()),
            "submission_id",
            "left",
        )
        .fillna(0, ["n_scored", "weight_sum"])
        .withColumn("n_unanswered", ground_truth.count() - F.col("n_scored"))
    )
    # Round so that identical forecasts tie regardless of floating-point summation order.
    rounded_rmse_sql = "CAST(format_string('%.11e', weighted_rmse) AS DOUBLE)"
    sort_key_sql = f"if(n_unanswered = 0 AND n_scored > 0, {rounded_rmse_sql}, NULL)"
    return scores.withColumn("ranked", F.expr(sort_key_sql)).selectExpr(
        "submission_id",
        "n_scored",
        "n_unanswered",
        "weight_sum",
        "weighted_rmse",
        # An unpartitioned window is safe here because there is only one row per submission.
        "if(ranked IS NULL, NULL, rank() OVER (ORDER BY ranked NULLS LAST)) AS place",
    )


def weighted_rmse_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each submission's score and bias by horizon, code, category and time step."""
    dimension_columns = {name: F.col(name).cast("string") for name in SCORE_DIMENSIONS}
    passthrough_columns = ["submission_id", "y_target", "weight", "prediction"]
    return (
        _read_scored_forecasts(spark, data_dir)
        .withColumns(dimension_columns)
        .unpivot(passthrough_columns, list(SCORE_DIMENSIONS), "dimension", "member")
        .groupBy("submission_id", "dimension", "member")
        .agg(*score_columns(), weighted_bias().alias("bias"))
    )


def worst_series_by_error(
    spark: SparkSession, data_dir: str, top: int = 20
) -> DataFrame:
    """Return each submission's top series by weighted squared error, with their error shares."""
    errors = _aggregate_errors_by_series(spark, data_dir)
    totals = errors.groupBy("submission_id").agg(F.sum("squared_error").alias("total"))
    rank_window = Window.partitionBy("submission_id").orderBy(
        F.desc("squared_error"), *nulls_last(SERIES_KEYS)
    )
    return (
        errors.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= top)
        .join(totals, "submission_id")
        .select(
            "submission_id",
            "place",
            *SERIES_KEYS,
            "n_scored",
            "squared_error",
            F.try_divide("squared_error", "total").alias("error_share"),
        )
    )


def score_confidence_interval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for each submission's score.

    Errors within a series are correlated and weights are concentrated, so whole series are
    resampled. Resampling individual rows would make the interval far too narrow.
    """
    errors = _aggregate_errors_by_series(spark, data_dir)
    scores = errors.groupBy("submission_id").agg(
        F.count("*").alias("n_series"),
        F.expr("sqrt(sum(squared_error) / sum(weight_sum)) AS weighted_rmse"),
    )
    has_enough_series = F.col("n_series") >= MIN_SERIES_FOR_INTERVAL
    intervals = rmse_interval(errors, "submission_id", SERIES_KEYS)
    return scores.join(intervals, "submission_id", "left").withColumns(
        {
            bound: F.when(has_enough_series, F.col(bound))
            for bound in ("rmse_low", "rmse_high")
        }
    )
