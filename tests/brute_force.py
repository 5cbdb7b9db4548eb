"""Row-by-row pandas and NumPy reference implementations of the features and models.

These share no code with the library and are deliberately unoptimised: every fold and variant is
computed from scratch, and ridge is solved as an augmented least-squares problem.
"""

from collections import defaultdict
from collections.abc import Sequence

import numpy as np
import pandas as pd

KEYS = ["code", "sub_code", "sub_category", "horizon"]
LAGS = [1, 2, 3, 7, 14, 30]
WINDOWS = [7, 14, 30]
MEANS = ["category_mean", "code_mean"]
NON_INPUT_COLUMNS = {
    "id",
    "group_id",
    *KEYS[:3],
    "ts_index",
    "y_target",
    "weight",
    "is_test",
}


def read(data_dir: str, table: str) -> pd.DataFrame:
    df = pd.read_parquet(f"{data_dir}/{table}.parquet")
    floats_df = df.select_dtypes(float)
    return df.assign(**floats_df.where(np.isfinite(floats_df))).copy()


def read_panels(data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    return read(data_dir, "panel_train"), read(data_dir, "panel_test")


def read_ground_truth(data_dir: str) -> pd.DataFrame:
    releases_df = read(data_dir, "target_releases").sort_values(
        ["released_at", "release_id"]
    )
    latest_df = releases_df.drop_duplicates("id", keep="last")
    return latest_df.loc[
        latest_df.y_target.notna() & (latest_df.weight > 0),
        ["id", "y_target", "weight"],
    ]


def rmse(rows: pd.DataFrame, prediction) -> float:
    squared_errors = (rows.y_target.to_numpy() - np.asarray(prediction)) ** 2
    return (
        np.sqrt(np.average(squared_errors, weights=rows.weight))
        if len(rows)
        else np.nan
    )


def history_column_names(lags=LAGS, windows=WINDOWS) -> list[str]:
    rolling_columns = [
        f"rolling_{statistic}_{n}" for n in windows for statistic in ("mean", "std")
    ]
    return [f"lag_{k}" for k in lags] + rolling_columns


HISTORY_COLUMNS = history_column_names()


def history_of(targets: list[float], lags=LAGS, windows=WINDOWS) -> list[float]:
    """Compute the lag and rolling features for the row that follows ``targets``."""
    max_lookback = max(lags + windows)
    padded = np.array([np.nan] * max_lookback + targets[-max_lookback:])
    values = [padded[-k] for k in lags]
    for n in windows:
        values += [padded[-n:].mean(), (padded[-n:] - padded[-n]).std(ddof=1)]
    return values


def _stack(train_df: pd.DataFrame, test_df: pd.DataFrame) -> pd.DataFrame:
    df = pd.concat(
        [train_df.assign(is_test=0), test_df.assign(is_test=1)], ignore_index=True
    )
    df["group_id"] = [
        "_".join(map(str, keys)) for keys in df[KEYS].itertuples(index=False)
    ]
    return df.sort_values(["group_id", "ts_index", "is_test", "id"], ignore_index=True)


def _point_in_time_mean(rows: pd.DataFrame, key: str) -> pd.Series:
    means = pd.Series(np.nan, rows.index)
    for _, group in rows.groupby(key):
        steps, targets = (
            group.dropna(subset="y_target")[["ts_index", "y_target"]].to_numpy().T
        )
        mean_by_step = {
            t: targets[steps < t].mean()
            for t in set(group.ts_index)
            if (steps < t).any()
        }
        means[group.index] = group.ts_index.map(mean_by_step)
    return means


def _running_mean(rows: pd.DataFrame, key: str) -> list[float]:
    last_targets, total, count, means = {}, 0.0, 0, []
    for group_key, target in zip(rows[key], rows.y_target):
        if group_key is not None:
            if not np.isnan(last_targets.get(group_key, np.nan)):
                total = total + last_targets[group_key]
                count = count + 1
            last_targets[group_key] = target
        means.append(total / count if count else np.nan)
    return means


def build_all_features(
    train_df: pd.DataFrame, test_df: pd.DataFrame, as_coded: bool = False, **lookback
) -> pd.DataFrame:
    df = _stack(train_df, test_df)
    targets_by_series, history = defaultdict(list), []
    series_keys = df[["group_id"] if as_coded else KEYS].itertuples(index=False)
    for series_key, target in zip(series_keys, df.y_target):
        history.append(history_of(targets_by_series[series_key], **lookback))
        targets_by_series[series_key].append(target)
    mean_fn = _running_mean if as_coded else _point_in_time_mean
    return df.join(
        pd.DataFrame(history, columns=history_column_names(**lookback))
    ).assign(
        time=df.ts_index,
        time_sq=df.ts_index**2,
        category_mean=mean_fn(df, "sub_category"),
        code_mean=mean_fn(df, "code"),
    )


def build_feature_tables(
    train_df: pd.DataFrame, test_df: pd.DataFrame, as_coded: bool = False
) -> tuple[pd.DataFrame, pd.DataFrame]:
    features = build_all_features(train_df, test_df, as_coded)
    return features[features.is_test == 0].dropna(), features[features.is_test == 1]


def get_input_columns(features: pd.DataFrame) -> list[str]:
    return [name for name in features if name not in NON_INPUT_COLUMNS]


class Ridge:
    """Ridge model fitted on ``fit_rows`` (default ``kept``), with scaling and bounds from ``kept``."""

    def __init__(
        self,
        kept: pd.DataFrame,
        inputs: Sequence[str] | None = None,
        alpha: float = 500,
        fit_rows: pd.DataFrame | None = None,
    ):
        self.inputs = list(inputs or get_input_columns(kept))
        quantiles = (
            kept[self.inputs].astype(float).quantile([0, 0.25, 0.5, 0.75, 1]).to_numpy()
        )
        self.low, q1, self.median, q3, self.high = quantiles
        self.scale = np.where(q3 == q1, 1, q3 - q1)
        self.target_range = kept.y_target.min(), kept.y_target.max()
        train_df = (kept if fit_rows is None else fit_rows).query("weight > 0")
        scaled = (train_df[self.inputs].to_numpy(float) - self.median) / self.scale
        design_matrix = np.c_[scaled, np.ones(len(train_df))]
        sqrt_weights = np.sqrt(train_df.weight.to_numpy())
        penalty = np.sqrt(alpha) * np.eye(len(self.inputs) + 1)[:-1]
        solution = np.linalg.lstsq(
            np.r_[design_matrix * sqrt_weights[:, None], penalty],
            np.r_[train_df.y_target * sqrt_weights, np.zeros(len(penalty))],
        )[0]
        self.parameters = solution if len(train_df) else solution * np.nan

    def raw(self, values: np.ndarray) -> np.ndarray:
        values = np.clip(
            np.where(np.isnan(values), self.median, values), self.low, self.high
        )
        return (values - self.median) / self.scale @ self.parameters[
            :-1
        ] + self.parameters[-1]

    def predict(self, features: pd.DataFrame) -> np.ndarray:
        return np.clip(
            self.raw(features[self.inputs].to_numpy(float)), *self.target_range
        )


def ridge_forecast(train_df: pd.DataFrame, test_df: pd.DataFrame) -> pd.DataFrame:
    train_features, test_features = build_feature_tables(train_df, test_df)
    return test_features[["id"]].assign(
        prediction=Ridge(train_features).predict(test_features)
    )


def predict_tree_ensemble(ensemble, n_trees: int, values: np.ndarray) -> float:
    """Predict one row by traversing each tree of a stored boosted model."""
    prediction = ensemble.base[0]
    n_internal_nodes = len(ensemble.thresholds) // n_trees
    values = np.where(np.isnan(values), ensemble.medians, values)
    for tree in range(n_trees):
        node = 0
        while node < n_internal_nodes:
            split_idx = tree * n_internal_nodes + node
            node = (
                2 * node
                + 1
                + (
                    values[int(ensemble.split_inputs[split_idx])]
                    > ensemble.thresholds[split_idx]
                )
            )
        prediction += ensemble.leaves[
            tree * (n_internal_nodes + 1) + node - n_internal_nodes
        ]
    return prediction


def walk(
    features: pd.DataFrame,
    model: Ridge,
    series_predictors: dict | None = None,
    **lookback,
) -> pd.DataFrame:
    """Recursively forecast the test rows of ``build_all_features``, using predictions as history.

    A series with an entry in ``series_predictors`` uses that function instead of ``model``.
    """
    history_indices = [
        model.inputs.index(name) for name in history_column_names(**lookback)
    ]
    targets_by_series = defaultdict(list)
    step_counts = defaultdict(int)
    forecasts = []
    rows = features[[*KEYS, "id", "is_test", "y_target"]].itertuples(index=False)
    for row, values in zip(rows, features[model.inputs].to_numpy(float)):
        series_key, target = row[:4], row.y_target
        if row.is_test:
            values[history_indices] = history_of(
                targets_by_series[series_key], **lookback
            )
            target = np.clip(
                (series_predictors or {}).get(series_key, model.raw)(values),
                *model.target_range,
            )
            step_counts[series_key] += 1
            forecasts.append((row.id, step_counts[series_key], target))
        targets_by_series[series_key].append(target)
    return pd.DataFrame(forecasts, columns=["id", "step", "prediction"])


def sequential_forecast(train_df: pd.DataFrame, test_df: pd.DataFrame) -> pd.DataFrame:
    features = build_all_features(train_df, test_df)
    return walk(features, Ridge(features[features.is_test == 0].dropna()))


def online_forecast(
    train_df: pd.DataFrame,
    kept: pd.DataFrame,
    batches: list[pd.DataFrame],
    labels_df: pd.DataFrame,
) -> pd.DataFrame:
    """Forecast each batch recursively after refitting with the labels of all earlier batches."""
    means_df = build_all_features(train_df, pd.concat(batches))[
        ["id", "ts_index", *MEANS]
    ]
    history_df = train_df.assign(weight=np.nan)
    forecasts = []
    for batch_df in batches:
        features = (
            build_all_features(history_df, batch_df).drop(columns=MEANS).merge(means_df)
        )
        released_df = features.dropna(subset=[*get_input_columns(kept), "weight"])
        forecasts.append(
            walk(features, Ridge(kept, fit_rows=pd.concat([kept, released_df])))
        )
        feedback_df = batch_df.merge(forecasts[-1][["id", "prediction"]]).merge(
            labels_df, how="left"
        )
        feedback_df["y_target"] = feedback_df.y_target.fillna(
            feedback_df.pop("prediction")
        )
        history_df = pd.concat([history_df, feedback_df])
    return pd.concat(forecasts)[["id", "prediction"]]


class Fold:
    """A cross-validation fold whose features are built after dropping all post-cutoff targets."""

    def __init__(self, panel_df: pd.DataFrame, fold_spec):
        self.fold_id = fold_spec.fold_id
        self.cutoff = fold_spec.cutoff_ts
        holdout_df = panel_df[panel_df.ts_index > self.cutoff]
        unlabelled_df = holdout_df.drop(columns=["y_target", "weight"])
        self.features = build_all_features(
            panel_df[panel_df.ts_index <= self.cutoff], unlabelled_df
        )
        self.kept = self.features[self.features.is_test == 0].dropna()
        start = self.cutoff + fold_spec.gap_steps
        in_range = (holdout_df.ts_index > start) & (
            holdout_df.ts_index <= start + fold_spec.span_steps
        )
        labels_df = holdout_df.loc[
            in_range & holdout_df.y_target.notna() & (holdout_df.weight > 0)
        ]
        self.scored = labels_df[["id", "y_target", "weight"]].merge(
            self.features.drop(columns=["y_target", "weight"])
        )


def build_folds(data_dir: str) -> list[Fold]:
    panel_df = read(data_dir, "panel_train")
    return [
        Fold(panel_df, fold_spec)
        for fold_spec in read(data_dir, "cv_folds").itertuples()
    ]
