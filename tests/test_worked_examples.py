"""Tests comparing job output with hand-computed results on a small synthetic panel.

Series A (horizon 2) has a duplicate time step, a gap and a null target. Series B has one row.

    id    a  b  c  d  e  f | g | test rows t (series A, step 12) and u (new series)
    step  1  2  2  3  6  7 | 4
    y     1  3  2  6  -  4 | 8
"""

import pytest
from pytest import approx

from lagwright.plans import exploration, features, profiling, scoring
from lagwright.schema import RAW_FEATURES
from tests.odd_tables import write_tables


def row(
    row_id: str, code: str | None, step: int, target: float | None = None, **overrides
) -> dict:
    keys = {
        "id": row_id,
        "code": code,
        "sub_code": "s",
        "sub_category": "X",
        "horizon": 2,
    }
    values = dict.fromkeys(RAW_FEATURES, 0.0) | {"y_target": target, "weight": 1.0}
    return keys | {"ts_index": step} | values | overrides


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    series_a = zip("abcdef", [1, 2, 2, 3, 6, 7], [1.0, 3.0, 2.0, 6.0, None, 4.0])
    lines = [
        (1, "id,prediction"),
        (1, "t,1"),
        (1, "u,8"),
        (2, "t,2"),
        (2, "t,9"),
        (2, "v,1"),
    ]
    lines += [(2, "u;1"), (2, "")]
    tables = {
        "panel_train": [
            *(row(row_id, "A", step, target) for row_id, step, target in series_a),
            row("g", "B", 4, 8.0, weight=3.0),
        ],
        "panel_test": [row("t", "A", 12), row("u", None, 12)],
        "cv_folds": [{"fold_id": 1, "cutoff_ts": 2, "gap_steps": 1, "span_steps": 4}],
        "submissions": [
            {"submission_id": submission_id} for submission_id in (1, 2, 3)
        ],
        "submission_lines": [
            {"line_id": line_id, "submission_id": submission_id, "line_text": text}
            for line_id, (submission_id, text) in enumerate(lines)
        ],
    }
    return write_tables(tables, tmp_path_factory.mktemp("worked"))


def collect_as_dict(df, *columns: str) -> dict:
    return {key: tuple(values) for key, *values in df.select(*columns).collect()}


def test_series_coverage(spark, folder):
    coverage_df = profiling.series_coverage(spark, folder)
    assert collect_as_dict(coverage_df, "code", *coverage_df.columns[4:]) == {
        "A": ("A_s_X_2", 6, 1, 1, 12, 1, 6, 4, "continuing", False),
        "B": ("B_s_X_2", 1, 0, 4, 4, 0, 0, 0, "ended", False),
        None: ("None_s_X_2", 0, 1, 12, 12, 0, 0, 0, "cold_start", False),
    }


def test_series_autocorrelation(spark, folder):
    series_a_df = exploration.series_autocorrelation(spark, folder).filter(
        "code = 'A' AND lag_rows < 14"
    )
    # Lag 1 pairs are (3, 1), (2, 3) and (6, 2). After centering, the cross products sum to -1
    # and the sums of squares are 26/3 and 2.
    assert collect_as_dict(series_a_df, "lag_rows", "n_pairs", "autocorrelation") == {
        1: (3, approx(-1 / (26 / 3 * 2) ** 0.5)),
        2: (3, approx(4 / (8 * 38 / 3) ** 0.5)),
        3: (2, None),
        7: (0, None),
    }


def test_horizon_safe_lags(spark, folder):
    lags_df = features.horizon_safe_lags(spark, folder)
    assert collect_as_dict(lags_df, "id", "known_ts", "lag_1", "lag_2", "lag_3") == {
        **dict.fromkeys("abcg", (None, None, None, None)),
        "d": (1, 1, None, None),
        **dict.fromkeys("ef", (3, 6, 2, 3)),
    }


def test_out_of_fold_encode(spark, folder):
    encoded_df = features.out_of_fold_encode(spark, folder)
    assert collect_as_dict(encoded_df, "id", "fold", "category_mean", "code_mean") == {
        **dict.fromkeys("ae", (1, 23 / 5, 15 / 4)),
        **dict.fromkeys("bcf", (2, 15 / 3, 7 / 2)),
        "d": (3, 18 / 5, 10 / 4),
        "g": (4, 16 / 5, None),
        "t": (None, 24 / 6, 16 / 5),
        "u": (None, 24 / 6, None),
    }


def test_submission_check(spark, folder):
    assert sorted(scoring.submission_check(spark, folder).collect()) == [
        (1, 2, 0, 0, 0, 0, 1, 8, 1, 8, True),
        (2, 1, 1, 2, 1, 1, 1, 8, 9, 9, False),
        (3, 0, 0, 0, 2, 0, 1, 8, None, None, False),
    ]


def test_incomplete_row_report(spark, tmp_path):
    invalid_values = {
        31: {"feature_b": None},
        32: {"weight": -1.0},
        33: {"y_target": None},
    }
    rows = [
        row(str(step), "A", step, 1.0) | invalid_values.get(step, {})
        for step in range(39)
    ]
    tables = {"panel_train": [*rows, row("keyless", None, 0, 1.0)]}
    report_df = profiling.incomplete_row_report(spark, write_tables(tables, tmp_path))
    assert collect_as_dict(
        report_df, "reason", "n_rows", "row_share", "weight_sum"
    ) == {
        "null_key": (1, 1 / 40, 1),
        "warm_up": (30, 30 / 40, 30),
        "kept": (2, 2 / 40, 1),
        "null_feature": (1, 1 / 40, 1),
        "null_label": (1, 1 / 40, 1),
        "null_history": (5, 5 / 40, 5),
    }
