"""Jobs that forecast with boosted trees, per series or per horizon."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lagwright.functions.metrics import weighted_rmse
from lagwright.functions.values import clamp, to_double_array
from lagwright.operators.boosting import (
    POOLED_SETTINGS,
    SERIES_SETTINGS,
    GroupModels,
    fit_group_models,
)
from lagwright.operators.ridge import RidgeModel, fit_ridge
from lagwright.operators.trees import TreeSettings
from lagwright.plans.features import store_features
from lagwright.plans.ridge import submit
from lagwright.schema import LABEL_COLUMNS, MODEL_INPUTS, SERIES_KEYS, get_column_role
from lagwright.session import run_concurrently
from lagwright.sources.scratch import resolve_output_folder
from lagwright.sources.tables import read_panels, create_small_dataframe

_INPUTS_SQL = f"{to_double_array(MODEL_INPUTS)} AS inputs"


def fit_with_fallback(
    train: DataFrame, keys: Sequence[str], settings: TreeSettings
) -> tuple[GroupModels, RidgeModel]:
    """Fit a boosted model per group and a ridge fallback for groups with too few rows."""
    models, fallback = run_concurrently(
        train.sparkSession,
        lambda: fit_group_models(train, keys, settings),
        lambda: fit_ridge(train),
    )
    return models, fallback


def boosted_forecasts(
    models: GroupModels,
    fallback: RidgeModel,
    test: DataFrame,
    model_name: str = "group",
) -> DataFrame:
    """Return clipped predictions with keys, ``n_train`` and ``model`` (``model_name`` or "fallback")."""
    keys = models.keys
    predictions = models.predict(
        fallback.predict(test, "id", *keys, _INPUTS_SQL).drop("raw_prediction")
    )
    clipped_expr = clamp("boosted", fallback.target_min, fallback.target_max)
    return predictions.selectExpr(
        "id",
        *keys,
        f"if(boosted IS NULL, 'fallback', '{model_name}') AS model",
        "n_train",
        f"coalesce({clipped_expr}, prediction) AS prediction",
    )


def group_boosted_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast with one boosted model per series, and write the submission.

    A series with fewer than 30 usable training rows falls back to the global ridge model.
    """
    folder = resolve_output_folder(spark, output_dir)
    tables = store_features(*read_panels(spark, data_dir), folder)
    models, fallback = fit_with_fallback(tables.train, SERIES_KEYS, SERIES_SETTINGS)
    return submit(
        boosted_forecasts(models, fallback, tables.test).drop(*SERIES_KEYS), folder
    )


def horizon_boosted_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast with one boosted model per horizon, and write the submission.

    Pooling all series gives the trees enough rows to learn interactions, and covers unseen series.
    """
    folder = resolve_output_folder(spark, output_dir)
    tables = store_features(*read_panels(spark, data_dir), folder)
    models, fallback = fit_with_fallback(tables.train, ["horizon"], POOLED_SETTINGS)
    return submit(boosted_forecasts(models, fallback, tables.test, "horizon"), folder)


def boosted_round_selection(
    spark: SparkSession, data_dir: str, last_fit_step: int = 210
) -> DataFrame:
    """Compute per-horizon learning curves and flag the round with the lowest validation RMSE.

    Steps up to and including ``last_fit_step`` are used for training, later ones for validation.
    """
    train = store_features(*read_panels(spark, data_dir)).train
    rows = train.filter("weight > 0").withColumn(
        "is_fit", F.col("ts_index") <= last_fit_step
    )
    models = fit_group_models(
        rows.filter("is_fit"), ["horizon"], POOLED_SETTINGS, min_rows=1
    )
    assembled = rows.selectExpr("id", "horizon", "is_fit", *LABEL_COLUMNS, _INPUTS_SQL)
    errors = (
        models.predict(assembled, by_round=True)
        .selectExpr("*", "posexplode(boosted) AS (n_rounds, prediction)")
        .groupBy("horizon", "n_rounds", "is_fit")
        .agg(F.count("*").alias("n"), weighted_rmse().alias("rmse"))
    )
    curves = errors.groupBy("horizon", "n_rounds").agg(
        F.expr("max(n) FILTER (WHERE is_fit) AS n_fit"),
        F.expr("max(n) FILTER (WHERE NOT is_fit) AS n_valid"),
        F.expr("max(rmse) FILTER (WHERE is_fit) AS fit_rmse"),
        F.expr("max(rmse) FILTER (WHERE NOT is_fit) AS valid_rmse"),
    )
    rank_window = Window.partitionBy("horizon").orderBy("valid_rmse", "n_rounds")
    return curves.dropna().withColumn("is_best", F.row_number().over(rank_window) == 1)


def boosted_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the model inputs by gain-based importance across the per-series boosted models.

    Split gains are normalised within each model. ``importance`` is their average, weighted by each
    model's training row count, and sums to 1. ``n_models`` counts the models that split on the
    input at least once.
    """
    train = store_features(*read_panels(spark, data_dir)).train
    models = fit_group_models(train, SERIES_KEYS, SERIES_SETTINGS).table
    weighted_gains = (
        models.selectExpr(
            "n_train", "gains", "aggregate(gains, 0D, (a, b) -> a + b) AS total"
        )
        .selectExpr("n_train", "total", "posexplode(gains) AS (input, gain)")
        .filter("gain > 0")
        .groupBy("input")
        .agg(
            F.count("*").alias("n_models"),
            F.expr("sum(n_train * gain / total) AS reliance"),
        )
    )
    inputs = create_small_dataframe(
        spark,
        [
            (index, name, get_column_role(name))
            for index, name in enumerate(MODEL_INPUTS)
        ],
        "input int, feature string, role string",
    )
    feature_gains = inputs.join(weighted_gains, "input", "left").fillna(0)
    # Unpartitioned windows are safe here: there is only one row per model input.
    return feature_gains.selectExpr(
        "feature",
        "role",
        "n_models",
        "try_divide(reliance, sum(reliance) OVER ()) AS importance",
        "row_number() OVER (ORDER BY reliance DESC, feature) AS place",
    )
