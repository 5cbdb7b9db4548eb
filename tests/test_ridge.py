"""Tests for weighted moments, the ridge solver, and model persistence."""

from dataclasses import astuple

import numpy as np
import pandas as pd
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from lagwright.functions.history import compute_history_features
from lagwright.functions.values import to_double_array
from lagwright.operators.moments import Moments
from lagwright.operators.ridge import fit_ridge
from lagwright.sources.model_files import load_model, save_model
from tests.brute_force import history_of

NUMBERS = st.floats(-100, 100, allow_subnormal=False)


@given(
    values=arrays(float, (12, 3), elements=NUMBERS),
    weights=arrays(float, 12, elements=st.floats(0.01, 100)),
    cut=st.integers(0, 12),
)
def test_merged_moments_are_numerically_stable_with_large_offset(values, weights, cut):
    shifted = values + 1e6
    merged = Moments.of(shifted[:cut], weights[:cut]) + Moments.of(
        shifted[cut:], weights[cut:]
    )
    merged = Moments.from_flat(merged.flatten())
    scatter = np.cov(values.T, aweights=weights, bias=True) * weights.sum()
    np.testing.assert_allclose(
        merged.mean, np.average(shifted, axis=0, weights=weights)
    )
    np.testing.assert_allclose(merged.scatter, scatter, atol=1e-3)


@given(arrays(float, 30, elements=NUMBERS | st.just(np.nan)))
def test_history_features_match_reference(past_targets):
    expected = history_of(list(past_targets[::-1]))
    np.testing.assert_allclose(
        compute_history_features(past_targets[None])[0], expected, atol=1e-9
    )


@pytest.mark.parametrize(
    ("inputs", "coefficient", "intercept"),
    [(["x"], 1, 2.25), (["x", "x"], 2 / 3, 11 / 6)],
)
def test_fit_with_unnormalized_weights_and_duplicate_input(
    spark, inputs, coefficient, intercept
):
    rows = [(0.0, 1.0, 1.0), (1.0, 3.0, 1.0), (2.0, 5.0, 2.0)]
    model = fit_ridge(
        spark.createDataFrame(rows, ["x", "y_target", "weight"]), inputs, alpha=2.75
    )
    assert model.slopes == pytest.approx(coefficient)
    assert model.raw_intercept == pytest.approx(intercept)


def test_fit_rejects_training_rows_with_nulls(spark):
    rows = [(0.0, 1.0, 1.0, 1.0), (1.0, None, 3.0, 1.0)]
    with pytest.raises(ValueError, match=r"nulls in \['b'\]"):
        fit_ridge(
            spark.createDataFrame(rows, ["a", "b", "y_target", "weight"]), ["a", "b"]
        )


def test_model_matches_spark_ml_and_round_trips_through_storage(spark, tmp_path):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        rng.normal(size=(500, 3)) * [1, 1e4, 1e-3], columns=["a", "b", "c"]
    )
    pdf = pdf.assign(
        y_target=pdf.a + rng.normal(size=500), weight=rng.uniform(0, 9, 500)
    )
    train_df = spark.createDataFrame(pdf)
    model = fit_ridge(train_df, ["a", "b", "c"])

    # Spark ML divides the loss by the total weight and the penalty by the target's stddev.
    target_std = np.sqrt(np.cov(pdf.y_target, aweights=pdf.weight, bias=True))
    spark_ml_model = LinearRegression(
        labelCol="y_target",
        weightCol="weight",
        regParam=500 * target_std / pdf.weight.sum(),
        solver="normal",
        standardization=False,
    ).fit(
        train_df.withColumn(
            "features", array_to_vector(F.expr(to_double_array(model.scaler.scaled())))
        )
    )
    np.testing.assert_allclose(model.coefficients, spark_ml_model.coefficients)
    np.testing.assert_allclose(model.intercept, spark_ml_model.intercept)

    save_model(spark, model, str(tmp_path))
    np.testing.assert_equal(astuple(load_model(spark, str(tmp_path))), astuple(model))
