"""Tests for forecasts from stored tables, custom lags and windows, and feature redundancy."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from lagwright.cli import main
from lagwright.operators.redundancy import pairwise_correlations
from lagwright.plans import exploration, features, sequential, stored_tables
from lagwright.schema import RAW_FEATURES, Lookback, SchemaError
from lagwright.sources.tables import create_small_dataframe
from tests import brute_force
from tests.brute_force import Ridge, read_panels
from tests.support import assert_same_rows, read_csv_files


def compute_reference_forecast(train: pd.DataFrame, test: pd.DataFrame) -> pd.DataFrame:
    means = {
        key: train.groupby(key).y_target.mean() for key in ("code", "sub_category")
    }
    train, test = (
        pdf.assign(
            **{f"{key}_mean": pdf[key].map(means[key]).fillna(0) for key in means}
        )
        for pdf in (train, test)
    )
    input_cols = brute_force.get_input_columns(train.select_dtypes("number"))
    train = train.astype(dict.fromkeys(input_cols, float))
    imputed = train.fillna(train[input_cols].median().fillna(0))
    model = Ridge(imputed, input_cols, fit_rows=imputed.dropna(subset="y_target"))
    n_imputed = test[input_cols].isna().sum(axis=1)
    return test[["id"]].assign(n_imputed=n_imputed, prediction=model.predict(test))


def test_accepts_raw_panels_as_feature_tables(spark, data_dir):
    forecasts = stored_tables.stored_tables_forecast(spark, data_dir)
    assert forecasts.dtypes == [
        ("id", "string"),
        ("n_imputed", "int"),
        ("prediction", "double"),
    ]
    assert_same_rows(forecasts, compute_reference_forecast(*read_panels(data_dir)))


def test_extra_numeric_columns_become_required_inputs(spark, odd_dir, tmp_path):
    def add_extra_columns(pdf: pd.DataFrame) -> pd.DataFrame:
        extra_cols = {
            "price (€).x": pdf.feature_a.astype("float32") ** 2,
            "values": pdf.horizon % 3,
        }
        return pdf.assign(**extra_cols, nothing=np.nan, code_mean=7.0, remark="text")

    train, test = map(add_extra_columns, read_panels(odd_dir))
    train.to_parquet(tmp_path / "train.parquet", index=True)
    test.iloc[:, ::-1].to_parquet(tmp_path / "test.parquet")
    fitted = stored_tables.fit_stored_table(
        spark, f"{tmp_path}/train.parquet", f"{tmp_path}/out"
    )
    assert fitted.count() == 89 + 3 + 1
    scored = stored_tables.score_stored_table(
        spark, f"{tmp_path}/test.parquet", f"{tmp_path}/out"
    )
    assert_same_rows(scored, compute_reference_forecast(train, test))
    with pytest.raises(SchemaError, match="the test table lacks .* nothing, price"):
        stored_tables.score_stored_table(
            spark, f"{odd_dir}/panel_test.parquet", f"{tmp_path}/out"
        )


def test_cli_fits_and_scores_from_feature_directory_only(spark, odd_dir, tmp_path):
    features.features_combined(spark, odd_dir, f"{tmp_path}/made")
    for job in ("fit_stored_table", "score_stored_table"):
        main([job, f"{tmp_path}/made/features", "--output-dir", str(tmp_path)])
    expected = compute_reference_forecast(
        *brute_force.build_feature_tables(*read_panels(odd_dir))
    )
    assert_same_rows(read_csv_files(spark, tmp_path), expected[["id", "prediction"]])


def test_custom_lookback_applies_to_tables_model_and_sequential_forecast(
    spark, data_dir, tmp_path
):
    lookback = {"lags": [1, 5, 10, 20, 40], "windows": [5, 10, 20, 40]}
    pdf = brute_force.build_all_features(*read_panels(data_dir), **lookback)
    model = Ridge(pdf[pdf.is_test == 0].dropna())
    test = pdf[pdf.is_test == 1]
    batch_forecasts = test[["id"]].assign(batch_prediction=model.predict(test))
    expected = brute_force.walk(pdf, model, **lookback).merge(batch_forecasts)

    forecasts = sequential.forecast_run_configured(spark, data_dir, str(tmp_path))
    assert_same_rows(
        forecasts, expected[["id", "step", "batch_prediction", "prediction"]]
    )
    assert_same_rows(read_csv_files(spark, tmp_path), expected[["id", "prediction"]])
    column_counts = [
        pd.read_parquet(path).shape[1] for path in tmp_path.glob("features/*/is_test=*")
    ]
    assert column_counts == [112, 112] and len(model.inputs) == 104


@pytest.mark.parametrize(("lags", "windows"), [([], []), ([0], [5]), ([1], [-2])])
def test_rejects_empty_or_non_positive_lags_and_windows(lags, windows):
    with pytest.raises(ValueError, match="positive number of rows"):
        Lookback.of(lags, windows)


def compute_reference_correlations(pdf: pd.DataFrame) -> pd.DataFrame:
    pairs = []
    for (feature, x), (other_feature, y) in combinations(zip(pdf, pdf.to_numpy().T), 2):
        pair_values = np.array([x, y])[:, ~np.isnan(x + y)]
        pair_values -= pair_values[:, :1]
        scales = np.abs(pair_values).max(axis=1, keepdims=True, initial=0)
        correlation = (
            np.corrcoef(pair_values / scales)[0, 1] if scales.all() else np.nan
        )
        pairs.append((feature, other_feature, pair_values.shape[1], correlation))
    return pd.DataFrame(
        pairs, columns=["feature", "other_feature", "n_rows", "correlation"]
    )


def test_feature_redundancy(spark, data_dir):
    expected = compute_reference_correlations(
        brute_force.read(data_dir, "panel_train")[list(RAW_FEATURES)]
    )
    assert len(expected) == 3655
    assert_same_rows(exploration.feature_redundancy(spark, data_dir), expected)


def test_correlations_are_scale_invariant_and_use_pairwise_complete_rows(spark):
    noise, other_noise = np.random.default_rng(0).normal(size=(2, 400))
    is_even = np.arange(400) % 2 == 0
    pdf = pd.DataFrame(
        {
            "huge": 1e200 * noise,
            "tiny": 1e-200 * (noise + other_noise),
            "shifted": 1e5 + noise,
            "odd_rows": np.where(is_even, np.nan, other_noise),
            "even_rows": np.where(is_even, other_noise, np.nan),
            "flat_on_odd": np.where(is_even, noise, 0.1),
            "wild_on_even": np.where(is_even, 1e15 * noise, other_noise + noise),
            "absent": np.nan,
        }
    )
    df = create_small_dataframe(
        spark, pdf.to_numpy(), ", ".join(f"{name} double" for name in pdf)
    )
    actual = pairwise_correlations(df.repartition(5), list(pdf))
    assert_same_rows(actual, compute_reference_correlations(pdf))
    assert_same_rows(
        pairwise_correlations(df.limit(0), list(pdf)),
        compute_reference_correlations(pdf[:0]),
    )
