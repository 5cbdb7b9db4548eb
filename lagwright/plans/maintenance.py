"""Maintenance jobs that catalog and incrementally update stored feature tables."""

from collections.abc import Sequence
from functools import partial
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lagwright.functions.keys import trend
from lagwright.operators.changes import (
    CHANGE_ORDER,
    compute_history_changes,
    get_latest_deliveries,
)
from lagwright.operators.history import get_series_tails, with_history
from lagwright.operators.profiling import describe_columns
from lagwright.operators.target_means import (
    sum_totals,
    attach_by_label,
    point_in_time_means,
    compute_target_totals,
)
from lagwright.plans.features import store_features
from lagwright.schema import (
    FEATURE_SCHEMA,
    HISTORY_COLUMNS,
    MEAN_COLUMNS,
    MODEL_INPUTS,
    OBSERVATION_COLUMNS,
    STEP_TOTALS_SCHEMA,
    TREND_COLUMNS,
    get_column_role,
    select_feature_fields,
)
from lagwright.session import run_concurrently
from lagwright.sources.files import parquet_writer
from lagwright.sources.keyed_tables import KeyedTable
from lagwright.sources.scratch import resolve_output_folder, scratch_scope, materialize
from lagwright.sources.store import VersionedOutput
from lagwright.sources.tables import (
    read_feed,
    read_folders,
    read_panels,
    read_train,
    create_small_dataframe,
)


class IncrementalFeatureTable:
    """An append-only feature table built from incremental loads in time order.

    Each load writes its features plus the state the next load needs: the last rows of every series
    and the target totals of every label. All three are committed atomically, so retrying or
    resuming a load writes no duplicates. An append reads only the previous load's state.
    """

    _SCHEMAS: dict[str, StructType] = {
        "features": StructType(
            select_feature_fields(["id", "ts_index"]).add("load_no", "integer").fields
            + select_feature_fields(
                [*HISTORY_COLUMNS, *TREND_COLUMNS, *MEAN_COLUMNS]
            ).fields
        ),
        "tails": select_feature_fields(OBSERVATION_COLUMNS),
        "totals": STEP_TOTALS_SCHEMA,
    }

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._loads = VersionedOutput(spark, root)

    def append(self, df: DataFrame, load_no: int) -> None:
        """Compute and write a load's features. Its time steps must be after all stored ones."""
        with scratch_scope(self.spark):
            self._loads.publish(partial(self._write_load, df, load_no), load_no)

    def read(self) -> DataFrame:
        """Read the features of all committed loads."""
        return self._read("features", list(self._loads.committed().values()))

    def _read(self, name: str, load_paths: Sequence[str]) -> DataFrame:
        return read_folders(
            self.spark, [f"{path}/{name}" for path in load_paths], self._SCHEMAS[name]
        )

    def _write_load(self, load_df: DataFrame, load_no: int, folder: str) -> None:
        committed_loads = self._loads.committed()
        if load_no < max(committed_loads, default=load_no):
            raise ValueError(f"load {load_no} comes after load {max(committed_loads)}")
        state_paths = list(committed_loads.values())[-1:]
        tails = self._read("tails", state_paths)
        totals = self._read("totals", state_paths)
        load_df = load_df.select(*OBSERVATION_COLUMNS, F.lit(load_no).alias("load_no"))
        combined_df = load_df.unionByName(tails, allowMissingColumns=True)
        min_new_ts, max_stored_ts, max_ts = combined_df.selectExpr(
            "min(ts_index) FILTER (WHERE load_no IS NOT NULL)",
            "max(ts_index) FILTER (WHERE load_no IS NULL)",
            "max(ts_index)",
        ).first()
        if None not in (min_new_ts, max_stored_ts) and min_new_ts <= max_stored_ts:
            raise ValueError(
                f"load {load_no} starts at step {min_new_ts}, not after {max_stored_ts}"
            )
        step_totals = totals.unionByName(compute_target_totals(load_df, "ts_index"))

        def build_features() -> DataFrame:
            new_rows = (
                with_history(combined_df)
                .filter("load_no IS NOT NULL")
                .withColumns(trend())
            )
            return attach_by_label(
                new_rows, point_in_time_means(step_totals), ["ts_index"]
            )

        def write_table(name: str, df: DataFrame) -> None:
            parquet_writer(df.selectExpr(*self._SCHEMAS[name].names)).save(
                f"{folder}/{name}"
            )

        as_of = F.lit(max_ts).cast("bigint")
        run_concurrently(
            self.spark,
            lambda: write_table("features", build_features()),
            lambda: write_table("tails", get_series_tails(combined_df)),
            lambda: write_table(
                "totals", sum_totals(step_totals).withColumn("ts_index", as_of)
            ),
        )


def features_incremental_append(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    load_ends: Sequence[int] = (210, 225),
) -> DataFrame:
    """Incrementally load the training panel into a feature table and return that table.

    ``load_ends`` gives the inclusive last time step of each load, and a final load covers the
    remaining rows. The feature values match a full build over the whole panel.
    """
    table = IncrementalFeatureTable(
        spark, f"{resolve_output_folder(spark, output_dir)}/feature_loads"
    )
    train = read_train(spark, data_dir, OBSERVATION_COLUMNS)
    for load_no, (prev_end, end) in enumerate(pairwise([None, *load_ends, None])):
        load_df = (
            train if prev_end is None else train.filter(F.col("ts_index") > prev_end)
        )
        table.append(
            load_df if end is None else load_df.filter(F.col("ts_index") <= end),
            load_no,
        )
    return table.read()


def get_history_table(spark: SparkSession, output_dir: str) -> KeyedTable:
    """Return the table of lags and rolling statistics, keyed by id, that the backfill updates."""
    return KeyedTable(
        spark, f"{output_dir}/history", select_feature_fields(["id", *HISTORY_COLUMNS])
    )


def features_backfill_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill only the lags and rolling statistics that the change feed invalidates.

    The result lists the applied changes. After the merge, the stored table matches a full rebuild
    on the corrected panel. The merge is idempotent.
    """
    table = get_history_table(spark, resolve_output_folder(spark, output_dir))
    train = read_train(spark, data_dir, OBSERVATION_COLUMNS)

    def compute_changes() -> DataFrame:
        feed = read_feed(
            spark, data_dir, [*CHANGE_ORDER, "change_kind", *train.columns, "weight"]
        )
        return materialize(
            compute_history_changes(train, materialize(get_latest_deliveries(feed)))
        )

    changes, _ = run_concurrently(
        spark, compute_changes, lambda: table.create(with_history(train))
    )
    table.merge(
        changes.filter("change != 'delete'"), changes.filter("change = 'delete'")
    )
    return changes


def feature_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Describe each column of the stored feature tables, and write the feature list as text."""
    folder = resolve_output_folder(spark, output_dir)
    tables = store_features(*read_panels(spark, data_dir), folder)
    column_names = create_small_dataframe(
        spark, zip(tables.train.columns), "column_name string"
    )
    VersionedOutput(spark, f"{folder}/feature_list").publish(
        column_names.coalesce(1).write.text
    )

    def count_non_nulls(df: DataFrame, output_col: str) -> DataFrame:
        return describe_columns(df).withColumn(
            output_col, df.count() - F.col("n_missing")
        )

    roles = create_small_dataframe(
        spark,
        [
            (name, get_column_role(name), name in MODEL_INPUTS)
            for name in FEATURE_SCHEMA.names
        ],
        "column_name string, role string, is_input boolean",
    )
    join_keys = ["column_name", "position", "data_type"]
    return (
        count_non_nulls(tables.train, "n_train_filled")
        .join(count_non_nulls(tables.test, "n_test_filled"), join_keys)
        .join(roles, "column_name")
        .select(*join_keys, "role", "is_input", "n_train_filled", "n_test_filled")
    )
