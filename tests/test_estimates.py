"""Tests that the approximate jobs stay within their error bounds."""

import numpy as np
import pandas as pd
import pytest

from lagwright.operators.sketches import approximate_quantiles
from lagwright.plans import exploration, profiling, scoring
from lagwright.plans.scoring_sql import SQUARED_ERROR, WITH_SCORED
from tests.brute_force import KEYS, read_panels, read
from tests.support import run_sql


def test_feature_quartiles(spark, data_dir):
    train = read(data_dir, "panel_train")
    rows = profiling.robust_scale_fit_approx(spark, data_dir).collect()
    assert len(rows) == 86
    for row in rows:
        values = train[row.feature].dropna()
        n = len(values)
        assert (row.n_values, row.min_value, row.max_value) == (
            n,
            values.min(),
            values.max(),
        )
        for probability, estimate in (0.25, row.q1), (0.5, row.median), (0.75, row.q3):
            assert (values < estimate).sum() <= (probability + 0.0005) * n + 1
            assert (values <= estimate).sum() >= (probability - 0.0005) * n - 1
        assert row.scale == (row.q3 - row.q1 or 1)


def assert_weighted_quantile(
    pdf: pd.DataFrame, probability: float, estimate: float
) -> None:
    normalized_weights = pdf.weight / pdf.weight.sum()
    assert normalized_weights[pdf.y_target < estimate].sum() <= probability + 0.0005
    assert normalized_weights[pdf.y_target <= estimate].sum() >= probability - 0.0005


def test_weighted_target_quantiles(spark, data_dir):
    train = read(data_dir, "panel_train").dropna(subset="y_target").query("weight > 0")
    groups = dict(list(train.groupby([train.sub_category.map(repr), "horizon"])))
    rows = exploration.weighted_target_quantiles_approx(spark, data_dir).collect()
    assert len(rows) == len(groups)
    for row in rows:
        group = groups[repr(row.sub_category), row.horizon]
        assert (row.n_rows, row.weight_sum) == (
            len(group),
            pytest.approx(group.weight.sum()),
        )
        for name, probability in exploration.TARGET_QUANTILES.items():
            assert_weighted_quantile(group, probability, row[name])


def test_sketch_error_bound_holds_on_sorted_input_with_skewed_weights(spark):
    rng = np.random.default_rng(3)
    targets = np.sort(rng.standard_cauchy(300_000))
    pdf = pd.DataFrame({"y_target": targets, "weight": rng.pareto(1.1, len(targets))})
    probabilities = {f"p{percent}": percent / 100 for percent in range(1, 100, 7)}
    df = spark.createDataFrame(pdf)
    row = approximate_quantiles(
        df, ["y_target"], probabilities, weight="weight"
    ).first()
    for name, probability in probabilities.items():
        assert_weighted_quantile(pdf, probability, row[name])


def test_key_cardinalities(spark, data_dir):
    panel = pd.concat(read_panels(data_dir))
    periods = (panel.ts_index - 1) // 30
    estimates = profiling.key_cardinality_approx(spark, data_dir).collect()
    assert sorted(row.period for row in estimates) == sorted(set(periods))
    for row in estimates:
        current, cumulative = panel[periods == row.period], panel[periods <= row.period]
        exact_counts = [current.code.nunique(), current.sub_code.nunique()]
        exact_counts += [
            len(pdf[KEYS].dropna().drop_duplicates()) for pdf in (current, cumulative)
        ]
        assert row.n_rows == len(current)
        assert list(row[2:]) == pytest.approx(exact_counts, rel=0.03, abs=1)


def test_confidence_intervals_match_series_level_bootstrap(spark, data_dir):
    per_series_sql = f"""{WITH_SCORED}
        SELECT submission_id, {SQUARED_ERROR} AS error, sum(weight) AS weight
        FROM scored GROUP BY submission_id, {', '.join(KEYS)} ORDER BY ALL"""
    submissions = dict(
        list(run_sql(per_series_sql, data_dir).to_pandas().groupby("submission_id"))
    )
    intervals = scoring.score_confidence_interval(spark, data_dir).collect()
    assert sorted(row.submission_id for row in intervals) == sorted(submissions)
    for row in intervals:
        error, weight = submissions[row.submission_id][["error", "weight"]].to_numpy().T
        assert row.n_series == len(error)
        assert row.weighted_rmse == pytest.approx(np.sqrt(error.sum() / weight.sum()))
        if len(error) < 30:
            assert row.rmse_low is row.rmse_high is None
            continue
        sample_indices = np.random.default_rng(4).integers(
            len(error), size=(10_000, len(error))
        )
        scores = np.sqrt(
            error[sample_indices].sum(axis=1) / weight[sample_indices].sum(axis=1)
        )
        bounds = np.quantile(scores, [0.005, 0.06, 0.94, 0.995])
        assert (
            bounds[0] <= row.rmse_low <= bounds[1]
            and bounds[2] <= row.rmse_high <= bounds[3]
        )
