"""Recursive forecasting: predict each series in time order, feeding predictions back as targets.

Window functions cannot express this, since each row depends on the previous prediction. Series are
independent, though, so after one shuffle a task forecasts all of its series one step at a time.

Only history within the lookback is used. A series with too many future rows for one task is split
into blocks, which are forecast in parallel from an estimate of their preceding rows. Blocks whose
estimate changed are recomputed. The effect of a block's initial state usually decays quickly, so
two or three iterations are typical. If it never decays, the work cannot be parallelised, and blocks
that have not converged after ``MAX_SWEEPS`` are processed sequentially. In both cases the result is
exact and the cost is linear.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lagwright.functions.history import compute_history_features
from lagwright.functions.keys import get_entity_keys
from lagwright.functions.values import to_double_array
from lagwright.operators.batches import group_starts, iter_chunks, to_matrix, to_vector
from lagwright.operators.ordering import (
    BLOCK_COLUMN,
    OrderedGroups,
    repartition_for_sort,
    get_last_rows,
)
from lagwright.operators.ridge import RidgeModel
from lagwright.operators.skew import Lookup, join_on_keys
from lagwright.operators.stacking import with_test_flag, time_order
from lagwright.operators.trees import Forests, TreeSettings
from lagwright.schema import LOOKBACK, SERIES_KEYS, Lookback
from lagwright.sources.scratch import materialize

# Maps a matrix of model inputs and each row's series index to predictions.
Predict = Callable[[np.ndarray, np.ndarray], np.ndarray]

# Builds a ``Predict`` for the series in a task, given the first row of each.
Predictor = Callable[[pa.Table], Predict]

MAX_SWEEPS = 4

# A vectorised step costs about the same for many blocks as for one, so prefer many small blocks.
_MAX_CONCURRENT_BLOCKS = 50


def ridge_predictor(model: RidgeModel) -> Predictor:
    """Return a predictor that applies one ridge model to all series."""

    def build_predict_fn(first_rows: pa.Table) -> Predict:
        return lambda inputs, series_idx: model.predict_values(inputs)

    return build_predict_fn


def boosted_predictor(settings: TreeSettings, fallback: RidgeModel) -> Predictor:
    """Return a predictor that uses per-series trees, or ``fallback`` for series without any."""

    def build_predict_fn(first_rows: pa.Table) -> Predict:
        has_trees = to_vector(first_rows["base"].is_valid())
        forests = (
            Forests(first_rows.filter(has_trees), settings) if has_trees.any() else None
        )
        forest_idx = np.cumsum(has_trees) - 1

        def predict(inputs: np.ndarray, series_idx: np.ndarray) -> np.ndarray:
            predictions = fallback.predict_values(inputs)
            mask = has_trees[series_idx]
            if mask.any():
                boosted = forests.predict_by_round(
                    inputs[mask], forest_idx[series_idx[mask]]
                )
                predictions[mask] = fallback.bound(boosted[:, -1])
            return predictions

        return predict

    return build_predict_fn


def prepare_forecast_rows(
    features: DataFrame, *extra_columns: str, lookback: Lookback = LOOKBACK
) -> DataFrame:
    """Convert feature rows to the input format of ``walk``. Lag and rolling columns are not needed."""
    inputs = to_double_array(
        "NULL" if name in lookback.columns else name for name in lookback.model_inputs
    )
    return features.selectExpr(
        "id", *SERIES_KEYS, "ts_index", *extra_columns, f"{inputs} AS inputs"
    )


def select_required_history(
    history: DataFrame, future: DataFrame, keys: Sequence[str], lookback_rows: int
) -> DataFrame:
    """Select the history in each series' forecast range, plus ``lookback_rows`` rows before it."""
    ranges = future.groupBy(*keys).agg(
        F.min("ts_index").alias("_first"), F.max("ts_index").alias("_last")
    )
    rows = Lookup.of(ranges).attach(history, keys, "inner")
    preceding = get_last_rows(
        rows.where("ts_index < _first"), keys, time_order(rows), lookback_rows
    )
    return preceding.union(rows.where("ts_index BETWEEN _first AND _last")).drop(
        "_first", "_last"
    )


def walk(
    history: DataFrame,
    future: DataFrame,
    predictor: Predictor,
    keys: Sequence[str] = SERIES_KEYS,
    models: DataFrame | None = None,
    lookback: Lookback = LOOKBACK,
) -> DataFrame:
    """Forecast ``future`` recursively, replacing ``inputs`` with ``step`` and ``prediction``.

    ``history`` supplies the known targets and may interleave with ``future``. Its rows are treated
    as training rows unless it has an ``is_test`` flag. ``models`` has at most one row per series,
    passed to the predictor as that series' first row; ``has_model`` indicates whether it existed.
    """
    is_test_expr = "is_test" if "is_test" in history.columns else "0 AS is_test"
    observed = history.selectExpr(
        "id", *keys, "ts_index", is_test_expr, "y_target AS _target"
    )
    # Materialize so that counting and forecasting the series don't each scan the full history.
    observed = materialize(
        select_required_history(observed, future, keys, lookback.reach)
    )
    rows = observed.unionByName(with_test_flag(future, True), allowMissingColumns=True)
    series = OrderedGroups.of(rows, keys, time_order(rows), _MAX_CONCURRENT_BLOCKS)
    passthrough_columns = [name for name in future.columns if name != "inputs"]
    task = _ForecastTask(predictor, lookback, passthrough_columns, series.n_rows)
    if series.is_cut is None:
        return task.walk(rows, keys, models)
    short_forecasts = task.walk(rows.where(~series.is_cut), keys, models)
    block_task = replace(task, kept=[*task.kept, "is_test", BLOCK_COLUMN])
    long_forecasts = _forecast_blocks(
        replace(series, rows=materialize(series.blocks)), models, block_task
    )
    return short_forecasts.union(long_forecasts.select(*short_forecasts.columns))


@dataclass(frozen=True)
class _ForecastTask:
    """Settings for forecasting each partition. ``kept`` lists the pass-through columns."""

    predictor: Predictor
    lookback: Lookback
    kept: Sequence[str]
    n_rows: int

    def walk(
        self, rows: DataFrame, keys: Sequence[str], models: DataFrame | None
    ) -> DataFrame:
        """Forecast each group recursively in time order."""
        if models is not None:
            # Model rows have a null ts_index, so they sort first and act as an extra missing target.
            rows = rows.unionByName(models, allowMissingColumns=True)
        forecast_fields = StructType.fromDDL(
            "step int, prediction double, has_model boolean"
        ).fields
        schema = StructType(
            [rows.schema[name] for name in self.kept] + forecast_fields
        ).toNullable()

        def forecast_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            forecaster = _PartitionForecaster(keys, self.predictor, self.lookback)
            for chunk in iter_chunks(batches):
                columns = (
                    chunk.select(self.kept).filter(chunk["inputs"].is_valid()).columns
                )
                yield from pa.table(
                    columns + forecaster.advance(chunk), schema.names
                ).to_batches()

        repartitioned = repartition_for_sort(rows, get_entity_keys(keys), self.n_rows)
        return repartitioned.sortWithinPartitions(*keys, *time_order(rows)).mapInArrow(
            forecast_partition, schema
        )


def _forecast_blocks(
    series: OrderedGroups, models: DataFrame | None, task: _ForecastTask
) -> DataFrame:
    keys = series.piece_keys
    observed = series.blocks.where("inputs IS NULL")

    def build_lookback_context(rows: DataFrame) -> DataFrame:
        blocks = replace(series, rows=rows)
        return materialize(blocks.rows_before_blocks(task.lookback.reach, ["_target"]))

    stale = Lookup.of(series.blocks.select(*keys).distinct())
    context = build_lookback_context(series.blocks)
    forecasts = None
    for _ in range(MAX_SWEEPS):
        rows = series.blocks.unionByName(context, allowMissingColumns=True)
        block_models = (
            None
            if models is None
            else join_on_keys(stale.table, models, series.keys, "inner")
        )
        updated = task.walk(
            join_on_keys(rows, stale.hinted, keys, "left_semi"), keys, block_models
        )
        if forecasts is not None:
            updated = updated.union(
                join_on_keys(forecasts, stale.hinted, keys, "left_anti")
            )
        forecasts = materialize(updated)
        predicted = forecasts.withColumnRenamed("prediction", "_target")
        context, previous_context = (
            build_lookback_context(
                observed.unionByName(predicted, allowMissingColumns=True)
            ),
            context,
        )
        stale = Lookup.of(context.exceptAll(previous_context).select(*keys).distinct())
        if stale.table.isEmpty():
            break
    else:
        # All blocks before a series' first stale block have converged, so its context is exact.
        resume_points = Lookup.of(
            stale.table.groupBy(*series.keys).agg(F.min(BLOCK_COLUMN).alias("_resume"))
        )

        def filter_by_resume_point(operator: str, rows: DataFrame) -> DataFrame:
            condition = (
                f"{BLOCK_COLUMN} {operator} coalesce(_resume, {BLOCK_COLUMN} + 1)"
            )
            return (
                resume_points.attach(rows, series.keys).where(condition).drop("_resume")
            )

        remaining = filter_by_resume_point(">=", series.blocks)
        remaining = remaining.unionByName(
            filter_by_resume_point("=", context), allowMissingColumns=True
        )
        forecasts = materialize(
            filter_by_resume_point("<", forecasts).union(
                task.walk(remaining, series.keys, models)
            )
        )
    step_increments = forecasts.withColumn("step", F.lit(1))
    numbered = replace(series, rows=step_increments).accumulate({"step": F.sum})
    return numbered.withColumn("step", F.col("step").cast("int"))


class _PartitionForecaster:
    """Forecasts a sorted partition in chunks, carrying the last series' state to the next chunk."""

    def __init__(self, keys: Sequence[str], predictor: Predictor, lookback: Lookback):
        self.keys = keys
        self.predictor = predictor
        self.lookback = lookback
        self.distances = np.arange(1, lookback.reach + 1)
        self.slots = [lookback.model_inputs.index(name) for name in lookback.columns]
        self.carried: list[pa.Table] = []
        self.carried_steps = 0

    def advance(self, chunk: pa.Table) -> list[pa.Array]:
        """Return ``step``, ``prediction`` and ``has_model`` for rows with non-null ``inputs``."""
        rows = pa.concat_tables([*self.carried, chunk.drop_columns("inputs")])
        starts = group_starts(rows, self.keys)
        first_rows = rows.take(starts)
        targets = to_vector(rows["_target"]).copy()
        future_idx = (
            np.flatnonzero(to_vector(chunk["inputs"].is_valid()))
            + len(rows)
            - len(chunk)
        )
        series_idx = starts.searchsorted(future_idx, "right") - 1
        step_offsets = np.arange(len(series_idx)) - series_idx.searchsorted(series_idx)

        if len(future_idx):
            predict = self.predictor(first_rows)
            inputs = to_matrix(chunk["inputs"])
            # Vectorise across series: predict the first step of each, then the second, and so on.
            for batch_idx in np.split(
                np.argsort(step_offsets), np.cumsum(np.bincount(step_offsets))[:-1]
            ):
                lag_idx = future_idx[batch_idx, None] - self.distances
                in_series = lag_idx >= starts[series_idx[batch_idx], None]
                lagged_targets = np.where(
                    in_series, targets.take(lag_idx, mode="clip"), np.nan
                )
                batch_inputs = inputs[batch_idx]
                batch_inputs[:, self.slots] = compute_history_features(
                    lagged_targets, self.lookback
                )
                targets[future_idx[batch_idx]] = predict(
                    batch_inputs, series_idx[batch_idx]
                )

        prior_steps = np.zeros(len(starts), dtype=int)
        prior_steps[0] = self.carried_steps
        self.carried_steps = prior_steps[-1] + np.count_nonzero(
            series_idx == len(starts) - 1
        )
        tail = range(max(starts[-1] + 1, len(rows) - self.lookback.reach), len(rows))
        updated = rows.set_column(
            rows.column_names.index("_target"), "_target", pa.array(targets)
        )
        self.carried = [updated.take([starts[-1], *tail])]
        return [
            pa.array(prior_steps[series_idx] + step_offsets + 1, pa.int32()),
            pa.array(targets[future_idx], from_pandas=True),
            first_rows["ts_index"].is_null().take(series_idx),
        ]
