"""Lag and rolling features computed from each series' past targets.

History is row-based, not time-based: gaps are ignored, while duplicate time steps and missing
targets still count as rows. One window collects each row's past targets into an array, from which
all lags and rolling statistics are derived. This is about twice as fast as using a sliding window
frame per statistic.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from lagwright.functions.history import build_history_expressions
from lagwright.functions.keys import get_entity_keys
from lagwright.operators.ordering import OrderedGroups, get_last_rows
from lagwright.operators.stacking import time_order
from lagwright.schema import HISTORY_ROWS, LAGS, SERIES_KEYS, WINDOWS


def group_by_series(df: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> OrderedGroups:
    """Group a panel by series and order it by time for use with window functions."""
    return OrderedGroups.of(df, keys, time_order(df))


def get_series_tails(df: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Return the last ``HISTORY_ROWS`` rows of each series, which later rows need as history."""
    return get_last_rows(df, keys, time_order(df), HISTORY_ROWS)


def past_targets(
    window: WindowSpec, lookback_rows: int = HISTORY_ROWS, nearest: int = 1
) -> Column:
    """Collect up to ``lookback_rows`` targets, newest first, starting ``nearest`` rows back.

    Missing targets are represented as NaN.
    """
    frame = window.rowsBetween(1 - nearest - lookback_rows, -nearest)
    return F.reverse(
        F.expr("collect_list(coalesce(y_target, double('NaN')))").over(frame)
    )


def with_past_targets(df: DataFrame) -> DataFrame:
    """Add ``past``, the array of earlier targets used to compute lags and rolling statistics."""
    return group_by_series(df).look_back(
        HISTORY_ROWS, ["y_target"], lambda window: {"past": past_targets(window)}
    )


def with_history(
    df: DataFrame,
    keys: Sequence[str] = SERIES_KEYS,
    lags: Sequence[int] = LAGS,
    windows: Sequence[int] = WINDOWS,
    lag_steps: bool = False,
    lookup_fn: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Add ``lag_k``, ``rolling_mean_n`` and ``rolling_std_n``, with one shuffle and one sort.

    If ``lag_steps`` is set, ``lag_k_step`` records each lag's source time step. ``lookup_fn`` adds
    extra columns determined by a row's keys and time step. It receives only those columns and the
    id, so any shuffle it triggers does not move the full rows.
    """
    lookback_rows = max([*lags, *windows])

    def build_columns(window: WindowSpec) -> dict[str, Column]:
        step_cols = {
            f"lag_{k}_step": F.lag("ts_index", k).over(window)
            for k in lags
            if lag_steps
        }
        return {"past": past_targets(window, lookback_rows), **step_cols}

    series = group_by_series(df, keys)
    keys_df = series.rows.select(*series.piece_keys, "ts_index", "id")
    lookup_df = lookup_fn(keys_df).drop("id") if lookup_fn else None
    history_df = series.look_back(
        lookback_rows,
        ["y_target"],
        build_columns,
        dealt_by=get_entity_keys(keys),
        notes=lookup_df,
    )
    return history_df.selectExpr(
        "* EXCEPT (past)", *build_history_expressions("past", lags, windows)
    )


def horizon_safe_history(df: DataFrame) -> DataFrame:
    """Compute history features per id, with targets available only after ``horizon`` steps.

    This emulates an as-of join within each series without an actual join. Each row emits a write
    event with its history, including its own target, and a read event that picks up the latest
    history written at least ``horizon`` steps earlier.
    """
    history_df = group_by_series(df).look_back(
        HISTORY_ROWS,
        ["y_target"],
        lambda window: {"past": past_targets(window, nearest=0)},
    )
    events_df = history_df.selectExpr(
        "*", "explode(array(false, true)) AS is_reader"
    ).selectExpr(
        "id",
        *SERIES_KEYS,
        "is_reader",
        "if(is_reader, try_subtract(ts_index, greatest(horizon, 1)), ts_index) AS happens_at",
        "if(is_reader, NULL, struct(ts_index, id, past)) AS known",
    )
    ordered_events = OrderedGroups.of(
        events_df, SERIES_KEYS, ["happens_at", "is_reader", "id"]
    )
    read_events_df = ordered_events.accumulate({"known": F.max}).filter("is_reader")
    as_of_df = read_events_df.selectExpr(
        "id", "known.ts_index AS known_ts", "known.past"
    )
    return as_of_df.selectExpr("id", "known_ts", *build_history_expressions())
