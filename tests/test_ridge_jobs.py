"""Tests comparing the ridge jobs with a brute-force reference implementation."""

import numpy as np
import pandas as pd
import pytest

from lagwright.plans import resumable, ridge, sequential, steps
from lagwright.schema import SchemaError
from lagwright.sources.feature_tables import read_test_features
from lagwright.sources.store import VersionedOutput
from tests import brute_force
from tests.brute_force import Ridge, build_feature_tables, read_panels
from tests.support import assert_same_rows, read_csv_files


def compute_as_coded_forecast(data_dir: str) -> pd.DataFrame:
    train, test = build_feature_tables(*read_panels(data_dir), as_coded=True)
    input_cols = [
        *brute_force.get_input_columns(train),
        "code_mean",
        "sub_category_mean",
    ]
    means = {
        key: train.groupby(key).y_target.mean() for key in ("code", "sub_category")
    }
    train, test = (
        pdf.assign(
            **{f"{key}_mean": pdf[key].map(means[key]).fillna(0) for key in means}
        )
        for pdf in (train, test)
    )
    assert len(input_cols) == 105
    return test[["id"]].assign(prediction=Ridge(train, input_cols).predict(test))


def test_forecast_writes_submission_and_range_report(spark, data_dir, tmp_path):
    train, test = build_feature_tables(*read_panels(data_dir))
    expected = test[["id"]].assign(prediction=Ridge(train).predict(test))
    assert_same_rows(ridge.ridge_forecast(spark, data_dir, str(tmp_path)), expected)
    assert_same_rows(read_csv_files(spark, tmp_path), expected)
    report = pd.read_parquet(
        VersionedOutput(spark, f"{tmp_path}/range_report").latest()
    )
    expected_ranges = [
        *train.y_target.agg(["min", "max"]),
        *expected.prediction.agg(["min", "max"]),
    ]
    np.testing.assert_allclose(report.iloc[0], expected_ranges)


def test_as_coded_forecast_matches_reference(spark, data_dir):
    assert_same_rows(
        ridge.ridge_forecast_as_coded(spark, data_dir),
        compute_as_coded_forecast(data_dir),
    )


def test_fit_reports_scaled_and_raw_coefficients(spark, odd_dir):
    model = Ridge(build_feature_tables(*read_panels(odd_dir))[0])
    slopes = model.parameters[:-1] / model.scale
    expected = {
        "term": [*model.inputs, "intercept"],
        "coefficient": model.parameters,
        "raw_coefficient": [*slopes, model.parameters[-1] - slopes @ model.median],
    }
    actual = ridge.ridge_fit(spark, odd_dir).toPandas()
    assert_same_rows(actual, pd.DataFrame(expected), rtol=1e-7)
    assert actual.set_index("term").coefficient["feature_d"] == 0


def test_scoring_with_saved_model(spark, odd_dir, tmp_path):
    train, test = build_feature_tables(*read_panels(odd_dir))
    model = Ridge(train)
    values = test[model.inputs].to_numpy(float)
    expected = test[["id"]].assign(
        n_imputed=np.isnan(values).sum(axis=1),
        n_clamped=((values < model.low) | (values > model.high)).sum(axis=1),
        raw_prediction=model.raw(values),
        prediction=model.predict(test),
    )
    assert_same_rows(ridge.ridge_predict(spark, odd_dir, str(tmp_path)), expected)
    features_df = read_test_features(spark, f"{tmp_path}/features")
    with pytest.raises(SchemaError, match="absent: feature_k, lag_7"):
        ridge.score_with_saved_model(
            features_df.drop("lag_7", "feature_k"), f"{tmp_path}/model"
        )


def test_fits_one_model_per_code_and_horizon(spark, data_dir):
    train, test = build_feature_tables(*read_panels(data_dir))
    fallback_predictions = Ridge(train).predict(test)
    expected = test[["id"]].assign(
        model="fallback", n_train=0, prediction=fallback_predictions
    )
    for (code, horizon), group in train[train.weight > 0].groupby(["code", "horizon"]):
        in_group = (test.code == code) & (test.horizon == horizon)
        expected.loc[in_group, "n_train"] = len(group)
        if len(group) >= 30:
            expected.loc[in_group, "model"] = "group"
            expected.loc[in_group, "prediction"] = Ridge(train, fit_rows=group).predict(
                test[in_group]
            )
    assert set(expected.model) == {"group", "fallback"}
    assert_same_rows(ridge.ridge_per_group(spark, data_dir), expected)


def test_refit_updates_only_forecasts_without_released_targets(
    spark, odd_dir, tmp_path
):
    train, test = read_panels(odd_dir)
    released = test.merge(brute_force.read_ground_truth(odd_dir))
    previous = brute_force.ridge_forecast(train, test)
    unreleased = test[~test.id.isin(released.id)]
    updated = brute_force.ridge_forecast(pd.concat([train, released]), unreleased)
    expected = updated.merge(
        previous.rename(columns={"prediction": "previous_prediction"})
    )
    assert_same_rows(
        ridge.ridge_refit_with_releases(spark, odd_dir, str(tmp_path)), expected
    )
    stored_df = ridge.get_forecast_table(spark, str(tmp_path)).read()
    assert_same_rows(stored_df, pd.concat([updated, previous]).drop_duplicates("id"))
    assert list(VersionedOutput(spark, f"{tmp_path}/model").committed()) == [0, 1]


def test_sequential_forecast_matches_reference(spark, data_dir, tmp_path):
    expected = brute_force.sequential_forecast(*read_panels(data_dir))
    assert_same_rows(
        sequential.sequential_forecast(spark, data_dir, str(tmp_path)), expected
    )
    submission = read_csv_files(spark, tmp_path)
    assert_same_rows(submission, expected[["id", "prediction"]])


def test_prediction_steps_match_reference(spark, odd_dir):
    train, test = build_feature_tables(*read_panels(odd_dir))
    model = Ridge(train)
    raw = model.raw(test[model.inputs].to_numpy(float))
    clipped = model.predict(test)
    expected = test[["id"]].assign(raw_prediction=raw, prediction=clipped)
    expected["is_clipped"] = raw != clipped
    assert_same_rows(steps.clip_predictions(spark, odd_dir), expected)
    assert_same_rows(
        steps.prediction_sink(spark, odd_dir), expected[["id", "prediction"]]
    )
    expected_ranges = [*model.target_range, clipped.min(), clipped.max()]
    np.testing.assert_allclose(
        steps.range_report(spark, odd_dir).first(), expected_ranges
    )


def test_resumed_run_ignores_uncommitted_output(spark, odd_dir, tmp_path):
    # Simulate partial output from a run that crashed mid-write.
    for partial_dir in ("features/000001-dead/is_test=0", "submission/000002-dead"):
        (tmp_path / partial_dir).mkdir(parents=True)
        (tmp_path / partial_dir / "part-00000").write_text("torn")
    train, test = build_feature_tables(*read_panels(odd_dir), as_coded=True)
    forecast = compute_as_coded_forecast(odd_dir)
    expected = pd.DataFrame(
        [
            (
                "train_features",
                len(train),
                111,
                1,
                train.y_target.min(),
                train.y_target.max(),
            ),
            ("test_features", len(test), 111, 1, None, None),
            (
                "submission",
                len(test),
                2,
                2,
                forecast.prediction.min(),
                forecast.prediction.max(),
            ),
        ],
        columns=[
            "output_name",
            "n_rows",
            "n_columns",
            "written_by_run",
            "value_min",
            "value_max",
        ],
    )
    assert_same_rows(
        resumable.forecast_run_resumable(spark, odd_dir, str(tmp_path)), expected
    )
    assert list(VersionedOutput(spark, f"{tmp_path}/runs/as_coded").committed()) == [
        1,
        2,
        3,
    ]
    assert_same_rows(read_csv_files(spark, tmp_path), forecast)
    with pytest.raises(ValueError, match="other variant"):
        resumable.run_forecast(spark, odd_dir, str(tmp_path))
