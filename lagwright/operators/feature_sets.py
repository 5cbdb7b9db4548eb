"""Add complete sets of engineered features to a panel without dropping any rows."""

from functools import partial

from pyspark.sql import DataFrame

from lagwright.functions.history import build_history_expressions
from lagwright.functions.keys import group_id, trend
from lagwright.operators.history import past_targets, with_history
from lagwright.operators.running_means import by_group_id, with_running_means
from lagwright.operators.target_means import (
    attach_by_label,
    point_in_time_means,
    compute_target_totals,
)
from lagwright.schema import ENCODED_KEYS, LOOKBACK, MEAN_COLUMNS, SERIES_KEYS, Lookback


def with_features(
    panel: DataFrame, lookback: Lookback = LOOKBACK, lag_steps: bool = False
) -> DataFrame:
    """Add the leakage-free features: no value depends on a target from a later time step.

    The full rows are shuffled only once, even when the target means are too large to broadcast.
    """
    means = point_in_time_means(compute_target_totals(panel, "ts_index"))
    join_means = partial(attach_by_label, lookup=means, on=["ts_index"])
    non_broadcast_keys = [
        key for key in ENCODED_KEYS if not means.part(key, ["*"]).fits_broadcast
    ]
    lookup_fn = (
        partial(join_means, keys=non_broadcast_keys) if non_broadcast_keys else None
    )
    df = with_history(
        panel, SERIES_KEYS, lookback.lags, lookback.windows, lag_steps, lookup_fn
    )
    df = join_means(
        df, keys=[key for key in ENCODED_KEYS if key not in non_broadcast_keys]
    )
    df = df.select(*df.drop(*MEAN_COLUMNS).columns, *MEAN_COLUMNS)
    return df.withColumns({"group_id": group_id(), **trend()})


def with_features_as_coded(
    stacked: DataFrame, lookback: Lookback = LOOKBACK
) -> DataFrame:
    """Add the features of the "as coded" variant, kept for models that were trained on them.

    Series are keyed by ``group_id``, and target means accumulate over the entire sorted table.
    """
    series = by_group_id(stacked)
    df = series.look_back(
        lookback.reach,
        ["y_target"],
        lambda window: {"past": past_targets(window, lookback.reach)},
        keep_blocks=True,
    )
    df = with_running_means(series, df).withColumns(trend())
    history_exprs = build_history_expressions("past", lookback.lags, lookback.windows)
    return df.selectExpr("* EXCEPT (past)", *history_exprs)
