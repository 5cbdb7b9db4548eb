"""Tests that jobs return well-defined results for empty tables or unusable training data."""

import pytest

from lagwright.plans import boosting, exploration, features, ridge, scoring, sequential
from tests.odd_tables import generate_edge_case_tables, write_tables


@pytest.fixture(scope="module")
def tables() -> dict[str, list[dict]]:
    return generate_edge_case_tables()


@pytest.mark.parametrize(
    "job",
    [
        exploration.target_histogram,
        features.features_basic,
        ridge.ridge_forecast_as_coded,
        sequential.boosted_sequential_forecast,
        scoring.score_confidence_interval,
    ],
)
def test_empty_tables_produce_empty_result(spark, tmp_path, job):
    assert job(spark, write_tables({}, tmp_path)).isEmpty()


@pytest.mark.parametrize(
    "job",
    [ridge.ridge_forecast, ridge.ridge_per_group, boosting.group_boosted_forecast],
)
def test_predictions_are_null_without_positive_weights(spark, tables, tmp_path, job):
    zero_weight_rows = [row | {"weight": 0.0} for row in tables["panel_train"]]
    forecasts = job(
        spark, write_tables(tables | {"panel_train": zero_weight_rows}, tmp_path)
    ).collect()
    assert [row.prediction for row in forecasts] == [None] * len(tables["panel_test"])


def test_scaled_inputs_and_predictions_are_null_without_complete_rows(
    spark, tables, tmp_path
):
    data_dir = write_tables(
        tables | {"panel_train": tables["panel_train"][:25]}, tmp_path
    )
    matrix = ridge.design_matrix(spark, data_dir).collect()
    assert {tuple(row.inputs) for row in matrix} == {(None,) * 103}
    forecasts = sequential.sequential_forecast(spark, data_dir).collect()
    assert {row.prediction for row in forecasts} == {None}


def test_constant_target_histogram_spans_unit_range(spark, tables, tmp_path):
    constant_target_rows = [
        row | {"y_target": 2.0} for row in tables["panel_train"][:7]
    ]
    data_dir = write_tables({"panel_train": constant_target_rows}, tmp_path)
    bins = (
        exploration.target_histogram(spark, data_dir, bins=2).orderBy("bin").collect()
    )
    assert [tuple(row) for row in bins] == [(0, 1.5, 2.0, 0), (1, 2.0, 2.5, 7)]
