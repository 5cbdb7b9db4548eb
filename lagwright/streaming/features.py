"""Streaming jobs that incrementally update features as observations arrive, in any order."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructType

from lagwright.functions.history import build_history_expressions
from lagwright.operators.history import group_by_series, past_targets, get_series_tails
from lagwright.operators.ordering import get_last_rows
from lagwright.operators.skew import Lookup
from lagwright.operators.stacking import time_order
from lagwright.operators.target_means import (
    LABEL_KEYS,
    sum_totals,
    compute_target_totals,
    accumulate_prior_totals,
)
from lagwright.schema import (
    HISTORY_COLUMNS,
    HISTORY_ROWS,
    OBSERVATION_COLUMNS,
    SERIES_KEYS,
    STEP_TOTALS_SCHEMA,
    select_feature_fields,
    fields,
)
from lagwright.session import run_concurrently
from lagwright.sources.keyed_tables import KeyedTable
from lagwright.sources.scratch import materialize
from lagwright.streaming.base import StreamJob

RECENT_ROWS = 2 * HISTORY_ROWS


class HistoryFeatureStream(StreamJob):
    """Maintains lags and rolling statistics by ID, recomputing rows affected by late data.

    Each micro-batch reads and updates the stored tails of its series, which is enough for on-time
    and slightly late rows. Older rows also require reading their series' bucket of the full
    observation log.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        feature_schema = select_feature_fields(["id", "ts_index", *HISTORY_COLUMNS])
        observation_schema = select_feature_fields(OBSERVATION_COLUMNS)
        self.features = KeyedTable(spark, f"{output_dir}/features", feature_schema)
        self.log = KeyedTable(
            spark, f"{output_dir}/log", observation_schema, [], SERIES_KEYS
        )
        tail_schema = (
            StructType()
            .add("series", "string")
            .add("rows", ArrayType(observation_schema))
        )
        self.tails = KeyedTable(
            spark, f"{output_dir}/tails", tail_schema, ["series"], ["series"]
        )

    def prepare(self, df: DataFrame) -> DataFrame:
        return df.select(*OBSERVATION_COLUMNS)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        new_df = self.log.merge(batch_df, number=batch_id)
        series_key = F.to_json(F.struct(*SERIES_KEYS)).alias("series")
        start_steps_df = new_df.groupBy(*SERIES_KEYS).agg(
            F.min("ts_index").alias("start")
        )
        start_steps_df = start_steps_df.select(series_key, "*")
        affected_tails_df = self.tails.read(batch_id, near=start_steps_df).join(
            start_steps_df, "series"
        )
        recent_df = affected_tails_df.select(F.inline("rows")).union(new_df)
        updated_tails_df = (
            get_last_rows(recent_df, SERIES_KEYS, time_order(new_df), RECENT_ROWS)
            .groupBy(*SERIES_KEYS)
            .agg(F.collect_list(F.struct(*OBSERVATION_COLUMNS)).alias("rows"))
        )
        run_concurrently(
            self.spark,
            lambda: self._revise(
                new_df, self._neighbours(affected_tails_df, batch_id), batch_id
            ),
            lambda: self.tails.merge(
                updated_tails_df.select(series_key, "rows"), number=batch_id
            ),
        )

    def _neighbours(self, affected_tails_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the stored rows needed to recompute features from time step ``start`` onward."""
        n_earlier = F.size(
            F.filter("rows", lambda row: row["ts_index"] < F.col("start"))
        )
        is_tail_too_short = (F.size("rows") == RECENT_ROWS) & (n_earlier < HISTORY_ROWS)
        tail_rows_df = affected_tails_df.filter(~is_tail_too_short).select(
            F.inline("rows")
        )
        late_series = Lookup.of(
            affected_tails_df.filter(is_tail_too_short).select(*SERIES_KEYS, "start")
        )
        if late_series.table.isEmpty():
            return tail_rows_df
        log_df = late_series.attach(
            self.log.read(batch_id, near=late_series.table), SERIES_KEYS, "inner"
        )
        earlier_df = log_df.filter("ts_index < start")
        later_df = log_df.filter("ts_index >= start")
        return materialize(
            tail_rows_df.union(
                get_series_tails(earlier_df).union(later_df).drop("start")
            )
        )

    def _revise(self, new_df: DataFrame, history_df: DataFrame, batch_id: int) -> None:
        def build_window_columns(window: WindowSpec) -> dict[str, Column]:
            is_affected = F.max("is_new").over(window.rowsBetween(-HISTORY_ROWS, 0))
            return {"past": past_targets(window), "is_affected": is_affected}

        flagged_df = new_df.withColumn("is_new", F.lit(True))
        combined_df = flagged_df.unionByName(history_df, allowMissingColumns=True)
        windowed_df = group_by_series(combined_df).look_back(
            HISTORY_ROWS, ["y_target", "is_new"], build_window_columns
        )
        features_df = windowed_df.filter("is_affected").selectExpr(
            "id", "ts_index", *build_history_expressions()
        )
        self.features.merge(features_df, number=batch_id)

    def read(self) -> DataFrame:
        return self.features.read()


class CategoryMeansStream(StreamJob):
    """Maintains target means per code or category, at each time step and over all prior steps."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        prior_fields = fields(DoubleType(), "prior_sum") + fields(
            LongType(), "prior_count"
        )
        schema = StructType(STEP_TOTALS_SCHEMA.fields + prior_fields)
        keys = [*LABEL_KEYS, "ts_index"]
        self.totals = KeyedTable(spark, f"{output_dir}/means", schema, keys, LABEL_KEYS)

    def prepare(self, df: DataFrame) -> DataFrame:
        return df.select(*OBSERVATION_COLUMNS)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_totals_df = materialize(compute_target_totals(batch_df, "ts_index"))
        start_steps_df = batch_totals_df.groupBy(*LABEL_KEYS).agg(
            F.min("ts_index").alias("start")
        )
        stored_df = self.totals.read(batch_id, near=batch_totals_df).join(
            start_steps_df, list(LABEL_KEYS), "left_semi"
        )
        combined_df = sum_totals(
            batch_totals_df.union(stored_df.select(*batch_totals_df.columns)),
            "ts_index",
        )
        step_totals_df = combined_df.selectExpr(
            "*", "target_sum AS step_sum", "target_count AS step_count"
        )
        recomputed_df = accumulate_prior_totals(step_totals_df).selectExpr(
            *self.totals.keys,
            "step_sum AS target_sum",
            "step_count AS target_count",
            "target_sum AS prior_sum",
            "coalesce(target_count, 0) AS prior_count",
        )
        updates_df = recomputed_df.join(start_steps_df, list(LABEL_KEYS)).filter(
            "ts_index >= start"
        )
        self.totals.merge(updates_df, number=batch_id)

    def read(self) -> DataFrame:
        return self.totals.read().selectExpr(
            *self.totals.keys,
            "target_count AS step_count",
            "try_divide(target_sum, target_count) AS step_mean",
            "prior_count",
            "try_divide(prior_sum, prior_count) AS prior_mean",
        )
