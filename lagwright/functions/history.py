"""Lag and rolling features from a history array: a series' previous targets, most recent first.

Missing targets are stored as NaN, which propagates through the arithmetic, so a statistic is
missing unless its window is complete. Standard deviations use offsets from the most recent target,
which keeps them numerically stable at any magnitude and exactly 0 for constant targets.
"""

from collections.abc import Sequence

import numpy as np

from lagwright.schema import LAGS, LOOKBACK, WINDOWS, Lookback


def lag(periods: int, history_col: str = "past") -> str:
    """Return SQL for the target ``periods`` rows back, or null if it is missing."""
    return f"nanvl(get({history_col}, {periods - 1}), NULL)"


def build_history_expressions(
    history_col: str = "past",
    lags: Sequence[int] = LAGS,
    windows: Sequence[int] = WINDOWS,
) -> list[str]:
    """Build SQL for ``lag_k``, ``rolling_mean_n`` and ``rolling_std_n`` (sample stddev)."""
    columns = [f"{lag(periods, history_col)} AS lag_{periods}" for periods in lags]
    for window in windows:
        targets = [f"get({history_col}, {index})" for index in range(window)]
        offsets = [f"({target} - {targets[0]})" for target in targets]
        sum_sq = " + ".join(f"pow({offset}, 2D)" for offset in offsets)
        sum_sq_dev = f"{sum_sq} - pow({' + '.join(offsets)}, 2D) / {window}D"
        columns += [
            f"nanvl(({' + '.join(targets)}) / {window}D, NULL) AS rolling_mean_{window}",
            f"nanvl(sqrt(try_divide({sum_sq_dev}, {window - 1}D)), NULL) AS rolling_std_{window}",
        ]
    return columns


def compute_history_features(
    history: np.ndarray, lookback: Lookback = LOOKBACK
) -> np.ndarray:
    """Compute the lag and rolling features in NumPy: one row per history, with NaN for null."""
    columns = [history[:, periods - 1] for periods in lookback.lags]
    offsets = history - history[:, :1]
    target_sums, offset_sums, sum_sq = np.cumsum(
        [history, offsets, offsets * offsets], axis=2
    )
    for window in lookback.windows:
        sum_sq_dev = sum_sq[:, window - 1] - offset_sums[:, window - 1] ** 2 / window
        columns += [
            target_sums[:, window - 1] / window,
            np.sqrt(sum_sq_dev / (window - 1 or np.nan)),
        ]
    return np.array(columns).T
