"""Tests for boosted trees: brute-force parity, held-out accuracy and row-order invariance."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from lagwright.plans import boosting, comparison, sequential
from lagwright.plans.steps import feature_sink
from lagwright.session import BLOCK_ROWS_SETTING
from tests import brute_force, support
from tests.brute_force import KEYS, rmse
from tests.support import assert_same_rows, read_csv_files


def fit_exhaustive_tree(
    inputs, residual, weight, depth: int, penalty: int
) -> np.ndarray:
    """Fit a tree by exhaustive split search and return the leaf value for each row."""

    def node_score(mask: np.ndarray) -> float:
        return (weight[mask] @ residual[mask]) ** 2 / (weight[mask].sum() + penalty)

    leaf_values = np.full(len(inputs), weight @ residual / (weight.sum() + penalty))
    if depth == 0:
        return leaf_values
    splits = [
        column <= threshold for column in inputs.T for threshold in np.unique(column)
    ]
    splits = [
        left
        for left in splits
        if min(weight[left].sum(), weight[~left].sum()) >= penalty
    ]
    best = max(
        splits, key=lambda left: node_score(left) + node_score(~left), default=None
    )
    if best is not None and node_score(best) + node_score(~best) > node_score(
        best | ~best
    ):
        for child_mask in best, ~best:
            child_data = inputs[child_mask], residual[child_mask], weight[child_mask]
            leaf_values[child_mask] = fit_exhaustive_tree(
                *child_data, depth - 1, penalty
            )
    return leaf_values


def compute_at_both_block_sizes(spark, compute) -> list[pa.Table]:
    results = []
    for block_rows in ("250", "50000"):
        with support.settings(spark, {BLOCK_ROWS_SETTING: block_rows}):
            results.append(compute().toArrow())
    return results


def test_forecasts_are_independent_of_block_size(spark, odd_dir):
    small_block_result, large_block_result = compute_at_both_block_sizes(
        spark, lambda: boosting.group_boosted_forecast(spark, odd_dir)
    )
    assert max(large_block_result["n_train"].to_pylist()) > 250
    assert_same_rows(small_block_result, large_block_result)


def relative_rmse(forecasts: pd.DataFrame, train: pd.DataFrame, data_dir: str) -> float:
    scored = forecasts.merge(brute_force.read_ground_truth(data_dir))
    mean = np.average(train.y_target, weights=train.weight.clip(lower=0))
    return rmse(scored, scored.prediction) / rmse(scored, mean)


@pytest.mark.parametrize(
    ("job", "keys", "name", "bar"),
    [
        (boosting.group_boosted_forecast, KEYS, "group", 0.95),
        (boosting.horizon_boosted_forecast, ["horizon"], "horizon", 0.8),
    ],
)
def test_forecast_beats_constant_baseline_and_falls_back_to_ridge(
    spark, sample_dir, tmp_path, job, keys, name, bar
):
    train, test = brute_force.build_feature_tables(*brute_force.read_panels(sample_dir))
    group_sizes = train[train.weight > 0].groupby(keys).size().rename("n_train")
    expected = test.assign(prediction=brute_force.Ridge(train).predict(test)).join(
        group_sizes, keys
    )
    expected = expected.fillna({"n_train": 0})
    expected["model"] = np.where(expected.n_train >= 30, name, "fallback")

    actual = job(spark, sample_dir, str(tmp_path)).toPandas()
    metadata_cols = ["id", "model", "n_train"]
    forecast_cols = ["id", "prediction"]
    assert_same_rows(actual[metadata_cols], expected[metadata_cols])
    assert_same_rows(
        *(pdf.loc[pdf.model == "fallback", forecast_cols] for pdf in (actual, expected))
    )
    assert actual.prediction.between(train.y_target.min(), train.y_target.max()).all()
    assert relative_rmse(actual[actual.model == name], train, sample_dir) < bar
    assert_same_rows(read_csv_files(spark, tmp_path), actual[forecast_cols])


@pytest.mark.parametrize(
    "job", [boosting.group_boosted_forecast, sequential.boosted_sequential_forecast]
)
def test_series_models_beat_constant_baseline_on_larger_panel(
    spark, sample_dir, tmp_path, job
):
    data_dir = str(Path(sample_dir).with_name("sf0.1"))
    forecasts = job(spark, data_dir, str(tmp_path)).where("model = 'group'").toPandas()
    (train_path,) = tmp_path.glob("features/*/is_test=0")
    train = pd.read_parquet(train_path, columns=["y_target", "weight"])
    assert relative_rmse(forecasts, train, data_dir) <= 0.93


def test_round_selection(spark, sample_dir):
    train = brute_force.build_feature_tables(*brute_force.read_panels(sample_dir))[
        0
    ].query("weight > 0")
    selection = boosting.boosted_round_selection(spark, sample_dir).toPandas()
    assert set(selection.horizon) == set(train.horizon)
    for horizon, group in train.groupby("horizon"):
        curve = (
            selection[selection.horizon == horizon].set_index("n_rounds").sort_index()
        )
        fit = group[group.ts_index <= 210]
        valid = group[group.ts_index > 210]
        mean = np.average(fit.y_target, weights=fit.weight)
        assert list(curve.index) == list(range(31))
        assert set(zip(curve.n_fit, curve.n_valid)) == {(len(fit), len(valid))}
        assert curve.fit_rmse[0] == pytest.approx(rmse(fit, mean))
        assert curve.valid_rmse[0] == pytest.approx(rmse(valid, mean))
        assert curve.fit_rmse.is_monotonic_decreasing
        assert curve.fit_rmse[30] < 0.9 * curve.fit_rmse[0]
        assert list(curve.index[curve.is_best]) == [curve.valid_rmse.idxmin()] != [0]


def test_importance_ranks_informative_features_first(spark, odd_dir):
    ranking = (
        boosting.boosted_feature_importance(spark, odd_dir)
        .toPandas()
        .sort_values("place")
    )
    assert list(ranking.feature[:2]) == ["feature_a", "feature_b"]
    assert list(ranking.place) == list(range(1, 104))
    assert ranking.importance.sum() == pytest.approx(1)
    assert ranking.set_index("feature").n_models["feature_d"] == 0


def test_comparison_scores_every_method_on_the_same_rows(spark, sample_dir):
    train, test = brute_force.read_panels(sample_dir)
    ground_truth = brute_force.read_ground_truth(sample_dir).merge(
        test[["id", "horizon"]]
    )
    train_features, _ = brute_force.build_feature_tables(train, test)
    baseline = np.average(train_features.y_target, weights=train_features.weight)
    reference_forecasts = {
        "constant": test[["id"]].assign(prediction=baseline),
        "ridge": brute_force.ridge_forecast(train, test),
        "ridge_sequential": brute_force.sequential_forecast(train, test),
    }
    scores = comparison.forecast_comparison(spark, sample_dir).toPandas()
    assert (
        scores.groupby("method").size().tolist()
        == [ground_truth.horizon.nunique() + 1] * 6
    )
    for row in scores.itertuples():
        labels = (
            ground_truth
            if np.isnan(row.horizon)
            else ground_truth[ground_truth.horizon == row.horizon]
        )
        assert row.n_scored == len(labels)
        assert row.rmse_ratio == pytest.approx(
            row.weighted_rmse / rmse(labels, baseline)
        )
        if row.method in reference_forecasts:
            scored = labels.merge(reference_forecasts[row.method])
            assert row.weighted_rmse == pytest.approx(rmse(scored, scored.prediction))
    assert (
        scores[scores.horizon.isna() & (scores.method != "constant")].rmse_ratio < 1
    ).all()
