"""Streaming jobs that forecast raw test rows as they arrive, one time step at a time.

Test rows must arrive in ascending time step order. Each row is predicted before any later batch is
processed, and its prediction is never revised.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lagwright.functions.keys import trend
from lagwright.operators.history import get_series_tails, with_history
from lagwright.operators.releases import RELEASE_ORDER
from lagwright.operators.ridge import ALPHA, summarise
from lagwright.operators.sequential import (
    select_required_history,
    ridge_predictor,
    prepare_forecast_rows,
    walk,
)
from lagwright.operators.skew import Lookup
from lagwright.operators.stacking import with_test_flag
from lagwright.operators.target_means import (
    sum_totals,
    attach_by_label,
    point_in_time_means,
    compute_target_totals,
)
from lagwright.schema import (
    HISTORY_COLUMNS,
    HISTORY_ROWS,
    LABEL_COLUMNS,
    MODEL_INPUTS,
    RELEASE_SCHEMA,
    SERIES_KEYS,
    STEP_TOTALS_SCHEMA,
    TEST_SCHEMA,
    select_feature_fields,
)
from lagwright.session import run_concurrently
from lagwright.sources.keyed_tables import KeyedTable
from lagwright.sources.model_files import ModelCheckpointStore
from lagwright.sources.scratch import materialize
from lagwright.sources.store import VersionedTable
from lagwright.sources.tables import create_small_dataframe
from lagwright.streaming.base import StreamJob

_ROW_COLUMNS = ("id", *SERIES_KEYS, "ts_index")
_RELEASE_COLUMNS = (*RELEASE_ORDER, *LABEL_COLUMNS)


def _row_schema(extra_fields_ddl: str) -> StructType:
    return StructType(
        select_feature_fields(_ROW_COLUMNS).fields
        + StructType.fromDDL(extra_fields_ddl).fields
    )


class _LiveForecast(StreamJob):
    """Base class that stores the state derived from training: model, history and target totals."""

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.fits = ModelCheckpointStore(spark, output_dir)
        self.totals = VersionedTable(spark, f"{output_dir}/totals", STEP_TOTALS_SCHEMA)
        history_schema = _row_schema("y_target double, is_test int")
        self.history = VersionedTable(spark, f"{output_dir}/history", history_schema)

    def initialise(self, train_df: DataFrame, train_features_df: DataFrame) -> None:
        """Store the raw panel's history and totals and fit the initial model. Idempotent."""

        def fit_initial_model() -> None:
            if not self.fits.versions():
                self.fits.save(*summarise(train_features_df), ALPHA, 0)

        run_concurrently(
            self.spark,
            fit_initial_model,
            lambda: self.totals.write(compute_target_totals(train_df, "ts_index"), 0),
            lambda: self.history.write(with_test_flag(train_df, False), 0),
        )

    @staticmethod
    def _checked_last_step(test_df: DataFrame, history_df: DataFrame) -> int | None:
        """Return the last forecast step, including ``test_df``. Raise if a step is out of order."""
        min_step, max_step = test_df.agg(F.min("ts_index"), F.max("ts_index")).first()
        (last_forecast_step,) = (
            history_df.filter("is_test = 1").agg(F.max("ts_index")).first()
        )
        if (
            min_step is not None
            and last_forecast_step is not None
            and min_step <= last_forecast_step
        ):
            raise ValueError(
                f"step {min_step} arrived after step {last_forecast_step} was forecast"
            )
        return last_forecast_step if max_step is None else max_step

    def _carry(
        self,
        history_df: DataFrame,
        feedback_df: DataFrame,
        last_step: int | None,
        batch_id: int,
    ) -> None:
        """Write the history for later batches: the tail of each series and future training rows."""
        columns = self.history.schema.names
        combined_df = history_df.select(*columns).union(
            with_test_flag(feedback_df, True).select(*columns)
        )
        is_past = F.lit(False) if last_step is None else F.col("ts_index") <= last_step
        self.history.write(
            get_series_tails(combined_df.filter(is_past)).union(
                combined_df.filter(~is_past)
            ),
            batch_id,
        )

    def _with_inputs(self, test_df: DataFrame) -> DataFrame:
        """Add the model inputs that do not depend on earlier predictions to raw test rows."""
        unlabelled_df = test_df.withColumn("y_target", F.lit(None).cast("double"))
        new_steps_df = compute_target_totals(unlabelled_df, "ts_index")
        totals_df = sum_totals(self.totals.read().union(new_steps_df), "ts_index")
        target_means = point_in_time_means(totals_df, at=new_steps_df)
        return prepare_forecast_rows(
            attach_by_label(test_df, target_means, ["ts_index"]).withColumns(trend())
        )


class SequentialForecastStream(_LiveForecast):
    """Forecasts incoming steps recursively with a fixed ridge model, using predictions as history.

    The state between batches is limited to the last 30 rows and the forecast count of each series.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        counts_schema = select_feature_fields(SERIES_KEYS).add("n_forecast", "integer")
        forecasts_schema = _row_schema("step int, prediction double")
        self.counts = VersionedTable(spark, f"{output_dir}/counts", counts_schema)
        self.forecasts = VersionedTable(
            spark, f"{output_dir}/forecasts", forecasts_schema
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_df.isEmpty():
            return
        history_df = self.history.read(before=batch_id)
        counts_df = self.counts.read(before=batch_id)
        last_step, future_df, counts_lookup, model = run_concurrently(
            self.spark,
            lambda: self._checked_last_step(batch_df, history_df),
            lambda: self._with_inputs(batch_df),
            lambda: Lookup.of(counts_df),
            self.fits.model,
        )
        predictions_df = counts_lookup.attach(
            walk(history_df, future_df, ridge_predictor(model)), SERIES_KEYS
        )
        numbered_df = predictions_df.withColumn(
            "step", F.expr("step + coalesce(n_forecast, 0)")
        )
        forecasts_df = self.forecasts.write(numbered_df, batch_id)

        feedback_df = forecasts_df.withColumnRenamed("prediction", "y_target")
        steps_by_series = counts_df.union(
            forecasts_df.select(*SERIES_KEYS, "step")
        ).groupBy(*SERIES_KEYS)
        run_concurrently(
            self.spark,
            lambda: self._carry(history_df, feedback_df, last_step, batch_id),
            lambda: self.counts.write(
                steps_by_series.agg(F.max("n_forecast").alias("n_forecast")), batch_id
            ),
        )

    def read(self) -> DataFrame:
        """Return all forecasts, each with its position among the test rows of its series."""
        return self.forecasts.read_all().select("id", "step", "prediction")


def union_rows_and_releases(test_df: DataFrame, releases_df: DataFrame) -> DataFrame:
    """Union both streams for ``OnlineRefitStream`` so that they share one micro-batch order."""
    return test_df.unionByName(releases_df, allowMissingColumns=True)


class OnlineRefitStream(_LiveForecast):
    """Forecasts incoming steps and refits as the targets of earlier steps are released or revised.

    A released target replaces the row's prediction in the history of later steps. Without releases,
    the forecasts match those of ``SequentialForecastStream``. Once the valid labels of
    ``refit_after`` forecast rows have changed since the last fit, the model is refitted on the
    training rows and all released rows. Duplicate and stale releases are ignored, and a release for
    an unknown id is buffered until its row arrives.

    Earlier forecasts are read only during a refit, which uses the stored moments of the training
    rows. The scaling, bounds and target means stay fixed at their training values.
    """

    def __init__(self, spark: SparkSession, output_dir: str, refit_after: int = 100):
        super().__init__(spark, output_dir)
        self.refit_after = refit_after
        release_schema = StructType([RELEASE_SCHEMA[name] for name in _RELEASE_COLUMNS])
        ledger_schema = StructType.fromDDL("id string, prediction double").add(
            "release", release_schema
        )
        forecasts_schema = _row_schema(
            "given array<double>, model_version int, prediction double"
        )
        self.ledger = KeyedTable(
            spark,
            f"{output_dir}/ledger",
            ledger_schema.add("is_forecast", "boolean"),
            found_by=["id"],
        )
        self.forecasts = VersionedTable(
            spark, f"{output_dir}/forecasts", forecasts_schema
        )
        self.unlearnt = VersionedTable(
            spark, f"{output_dir}/unlearnt", StructType.fromDDL("n_ids bigint")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        test_df = batch_df.filter("release_id IS NULL").selectExpr(*TEST_SCHEMA.names)
        history_df = self.history.read(before=batch_id)
        last_step, future_df, entries_df = run_concurrently(
            self.spark,
            lambda: self._checked_last_step(test_df, history_df),
            lambda: self._with_inputs(test_df),
            lambda: materialize(self._ledger_entries(batch_df, batch_id)),
        )
        n_pending = self._refit_if_due(entries_df, batch_id)

        changed_df = entries_df.filter("is_forecast AND has_changed")
        updated_target = F.expr(
            "if(has_changed, coalesce(truth.y_target, prediction), y_target)"
        )
        history_df = history_df.join(
            with_test_flag(changed_df, True), ["id", "is_test"], "left"
        )
        history_df = history_df.withColumn("y_target", updated_target)
        model_version = F.lit(max(self.fits.versions()))
        future_df = future_df.withColumns(
            {"given": F.col("inputs"), "model_version": model_version}
        )
        predictions_df = walk(history_df, future_df, ridge_predictor(self.fits.model()))
        forecasts_df = self.forecasts.write(predictions_df, batch_id)

        feedback_df = forecasts_df.join(
            entries_df.select("id", "truth"), "id", "left"
        ).withColumn("y_target", F.coalesce("truth.y_target", "prediction"))
        ledger_updates_df = entries_df.join(
            forecasts_df.selectExpr("id", "prediction AS made"), "id", "left"
        )
        ledger_updates_df = ledger_updates_df.withColumns(
            {
                "prediction": F.coalesce("prediction", "made"),
                "is_forecast": F.expr("is_forecast OR has_arrived"),
            }
        )
        pending_count_df = create_small_dataframe(
            self.spark, [(n_pending,)], self.unlearnt.schema
        )
        run_concurrently(
            self.spark,
            lambda: self._carry(history_df, feedback_df, last_step, batch_id),
            lambda: self.ledger.merge(ledger_updates_df, number=batch_id),
            lambda: self.unlearnt.write(pending_count_df, batch_id),
        )

    def _ledger_entries(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the latest release, ``truth`` and ``has_changed`` flag for each id in the batch."""
        is_test_row = F.isnull("release_id")
        batch_summary_df = batch_df.groupBy("id").agg(
            F.max(F.when(~is_test_row, F.struct(*_RELEASE_COLUMNS))).alias("newest"),
            F.max(is_test_row).alias("has_arrived"),
        )
        latest_release = F.greatest("release", "newest")
        return batch_summary_df.join(
            self.ledger.read(batch_id, near=batch_df), "id", "left"
        ).select(
            "id",
            "prediction",
            "has_arrived",
            F.expr("is_forecast IS TRUE AS is_forecast"),
            latest_release.alias("release"),
            _valid_label_or_null(latest_release).alias("truth"),
            (
                ~_valid_label_or_null(latest_release).eqNullSafe(
                    _valid_label_or_null(F.col("release"))
                )
            ).alias("has_changed"),
        )

    def _refit_if_due(self, entries_df: DataFrame, batch_id: int) -> int:
        """Refit if enough labels have changed, and return the number pending for the next refit."""
        n_pending = sum(
            row.n_ids for row in self.unlearnt.read(before=batch_id).collect()
        )
        n_changed, n_released_early = entries_df.selectExpr(
            "count_if(is_forecast AND has_changed)",
            "count_if(has_arrived AND truth IS NOT NULL)",
        ).first()
        if n_pending + n_changed < self.refit_after:
            return n_pending + n_changed + n_released_early

        unchanged_df = self.ledger.read(before=batch_id).join(
            entries_df, "id", "left_anti"
        )
        labels_df = unchanged_df.select(
            "id", _valid_label_or_null(F.col("release")).alias("truth")
        )
        labels_df = labels_df.union(entries_df.select("id", "truth")).select(
            "id", "truth.*"
        )
        released_df = self._released_rows(labels_df, batch_id)
        self.fits.save(
            self.fits.load(before=1).including(released_df.dropna()), ALPHA, batch_id
        )
        return n_released_early

    def _released_rows(self, labels_df: DataFrame, batch_id: int) -> DataFrame:
        """Return the inputs and labels of rows forecast before ``batch_id`` that have a valid label.

        History features are rebuilt without the other inputs, which are shuffled only once when
        joined back. The join key is the file name and row index, since an id may have arrived twice.
        """
        forecasts_df = self.forecasts.read_all(before=batch_id)
        row_key_expr = (
            "struct(_metadata.row_index, _metadata.file_name)"
            if forecasts_df.inputFiles()
            else "0"
        )
        forecasts_df = forecasts_df.withColumn("_place", F.expr(row_key_expr))
        labelled_df = with_test_flag(forecasts_df.drop("given"), True).join(
            labels_df, "id", "left"
        )
        labelled_df = materialize(
            labelled_df.withColumn("y_target", F.coalesce("y_target", "prediction"))
        )
        train_history_df = select_required_history(
            self.history.read(before=1), labelled_df, SERIES_KEYS, HISTORY_ROWS
        )
        input_exprs = (
            name if name in HISTORY_COLUMNS else f"given[{index}] AS {name}"
            for index, name in enumerate(MODEL_INPUTS)
        )
        features_df = with_history(
            labelled_df.unionByName(train_history_df, allowMissingColumns=True)
        )
        released_df = features_df.filter("weight > 0").select(
            "_place", *HISTORY_COLUMNS, *LABEL_COLUMNS
        )
        joined_df = forecasts_df.select("_place", "given").join(released_df, "_place")
        return joined_df.selectExpr(*input_exprs, *LABEL_COLUMNS)

    def read(self) -> DataFrame:
        """Return all forecasts with the id of the batch that fitted their model (0 if initial)."""
        return self.forecasts.read_all().select(
            "id", "ts_index", "model_version", "prediction"
        )


def _valid_label_or_null(release: Column) -> Column:
    """Return a release's target and weight, or null unless it has a target and a positive weight."""
    is_valid = release["y_target"].isNotNull() & (release["weight"] > 0)
    return F.when(is_valid, release.dropFields(*RELEASE_ORDER))
