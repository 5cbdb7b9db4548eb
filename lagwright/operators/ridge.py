"""Weighted ridge regression on robustly scaled inputs.

The model minimises ``sum(weight * error^2) + alpha * sum(coefficient^2)``. Weights are not
normalised, negative weights are treated as 0, and the intercept is not penalised. The training rows
are aggregated into quantiles and moments on the cluster, after which fitting any penalty or subset
of inputs only requires solving a small linear system. Spark ML is not used because it rescans the
rows for every model.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lagwright.functions.values import clamp, double, to_double_array, quoted
from lagwright.operators.batches import to_list_array, to_matrix
from lagwright.operators.moments import Moments, moments_by_group, weighted_moments
from lagwright.operators.quantiles import exact_quantiles
from lagwright.operators.scaling import STATISTICS, Scaler
from lagwright.operators.skew import Lookup, join_on_keys
from lagwright.schema import MODEL_INPUTS, SchemaError
from lagwright.session import run_concurrently

# Default regularisation strength, set high because the targets are mostly noise.
ALPHA = 500.0

# Minimum number of positively weighted training rows for a group to use its own model.
MIN_GROUP_ROWS = 30


@dataclass(frozen=True)
class RidgeModel:
    """A fitted model and its scaler. Parameters are NaN if no training row had positive weight."""

    scaler: Scaler
    coefficients: np.ndarray
    intercept: float
    target_min: float
    target_max: float

    @cached_property
    def slopes(self) -> np.ndarray:
        """The coefficients in the original units of the inputs."""
        return self.coefficients / self.scaler.scale

    @property
    def raw_intercept(self) -> float:
        """The equivalent intercept for uncentred, unscaled inputs."""
        return self.intercept - self.slopes @ self.scaler.median

    def predict(self, features: DataFrame, *passthrough: str) -> DataFrame:
        """Select ``passthrough``, ``raw_prediction`` and ``prediction`` (clamped to the target range).

        Scoring is a projection with literal parameters, so it needs no shuffle or Python UDF.
        """
        parameters = [double(value) for value in (self.intercept, *self.slopes)]
        return self.predict_with(parameters, features, *passthrough)

    def predict_with(
        self, parameters: Sequence[str], features: DataFrame, *passthrough: str
    ) -> DataFrame:
        """Score like ``predict``, using the given SQL expressions for the intercept and slopes."""
        missing_inputs = sorted(set(self.scaler.inputs) - set(features.columns))
        if missing_inputs:
            raise SchemaError(f"model inputs are absent: {', '.join(missing_inputs)}")
        intercept, *slopes = parameters
        terms = (
            f"{x} * {slope}"
            for x, slope in zip(self.scaler.centred(), slopes, strict=True)
        )
        scored_df = features.selectExpr(
            *passthrough, f"{intercept} + {' + '.join(terms)} AS raw_prediction"
        )
        clamped_expr = clamp("raw_prediction", self.target_min, self.target_max)
        return scored_df.withColumn("prediction", F.expr(clamped_expr))

    def predict_values(self, inputs: np.ndarray) -> np.ndarray:
        """Return clamped predictions for an input matrix within a task."""
        raw_predictions = self.intercept + (
            self.scaler.centred_values(inputs) * self.slopes
        ).sum(axis=1)
        return self.bound(raw_predictions)

    def bound(self, values: np.ndarray) -> np.ndarray:
        """Clamp values to the training target range."""
        return np.minimum(np.maximum(values, self.target_min), self.target_max)


@dataclass(frozen=True)
class TrainingSummary:
    """Sufficient statistics for fitting ridge models. The target is the last column of the moments."""

    scaler: Scaler
    moments: Moments
    target_min: float
    target_max: float

    @property
    def target_mean(self) -> float:
        """The weighted mean of the target, or NaN if no row has positive weight."""
        return self.moments.mean[-1] if self.moments.weight else np.nan

    def including(self, df: DataFrame) -> "TrainingSummary":
        """Return a copy with more complete rows added to the moments. Scaler and bounds are unchanged."""
        (new_moments,) = weighted_moments(df, [*self.scaler.inputs, "y_target"])
        return replace(self, moments=self.moments + new_moments)

    def solve(
        self, alpha: float = ALPHA, excluded_inputs: Collection[str] = ()
    ) -> RidgeModel:
        """Fit a model with penalty ``alpha``. ``excluded_inputs`` are omitted and get coefficient 0."""
        scaler, moments = self.scaler, self.moments
        coefficients = np.full(len(scaler.inputs), 0.0 if moments.weight else np.nan)
        if moments.weight:
            selected = np.flatnonzero(
                [name not in excluded_inputs for name in scaler.inputs]
            )
            scale = scaler.scale[selected]
            gram = moments.scatter[np.ix_(selected, selected)] / np.outer(scale, scale)
            gram[np.diag_indices_from(gram)] += alpha
            coefficients[selected] = np.linalg.solve(
                gram, moments.scatter[selected, -1] / scale
            )
        scaled_means = (moments.mean[:-1] - scaler.median) / scaler.scale
        intercept = self.target_mean - coefficients @ scaled_means
        return RidgeModel(
            scaler, coefficients, intercept, self.target_min, self.target_max
        )


def summarise(
    train: DataFrame,
    inputs: Sequence[str] = MODEL_INPUTS,
    subsets: Sequence[str] = ("true",),
) -> list[TrainingSummary]:
    """Summarise complete training rows once for each SQL condition; all share the same scans."""
    if not subsets:
        return []
    columns = [*inputs, "y_target"]
    quantiles, moments = run_concurrently(
        train.sparkSession,
        lambda: exact_quantiles(
            train, [*map(quoted, columns)], list(STATISTICS.values()), subsets
        ),
        lambda: weighted_moments(train, columns, subsets),
    )
    return [
        TrainingSummary(
            Scaler(tuple(inputs), *stats[:, :-1]),
            subset_moments,
            stats[0, -1],
            stats[-1, -1],
        )
        for stats, subset_moments in zip(quantiles, moments, strict=True)
    ]


def fit_ridge(
    train: DataFrame, inputs: Sequence[str] = MODEL_INPUTS, alpha: float = ALPHA
) -> RidgeModel:
    """Fit the scaler and a single ridge model on complete training rows."""
    (summary,) = summarise(train, inputs)
    return summary.solve(alpha)


def count_training_rows(train: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count positively weighted rows per group as ``n_train``, omitting groups with none."""
    return train.filter("weight > 0").groupBy(*keys).agg(F.count("*").alias("n_train"))


def predict_per_group(
    train: DataFrame,
    test: DataFrame,
    keys: Sequence[str],
    fallback: RidgeModel,
    alpha: float = ALPHA,
) -> DataFrame:
    """Predict each test row with its group's own model, or ``fallback`` if the group is too small.

    All models share the preprocessing and target range of ``fallback``. They are fitted on the
    executors and kept in a DataFrame, since the number of groups grows with the data. Rows with a
    null key do not belong to any group.
    """

    @F.arrow_udf("array<double>")
    def fit_parameters(flat_moments: pa.Array) -> pa.Array:
        bounds = fallback.target_min, fallback.target_max
        models = (
            TrainingSummary(fallback.scaler, Moments.from_flat(row), *bounds).solve(
                alpha
            )
            for row in to_matrix(flat_moments)
        )
        return to_list_array(
            [np.append(model.intercept, model.slopes) for model in models]
        )

    train = train.dropna(subset=list(keys))
    moments = moments_by_group(train, keys, [*fallback.scaler.inputs, "y_target"])
    parameters_df = moments.select(*keys, fit_parameters("moments").alias("own"))
    models = Lookup.of(
        join_on_keys(count_training_rows(train, keys), parameters_df, keys, "inner")
    )

    has_group_model = f"n_train >= {MIN_GROUP_ROWS}"
    fallback_expr = to_double_array(
        double(value) for value in (fallback.intercept, *fallback.slopes)
    )
    joined_df = models.attach(test, keys).withColumn(
        "used", F.expr(f"if({has_group_model}, own, {fallback_expr})")
    )
    return fallback.predict_with(
        [f"used[{index}]" for index in range(len(fallback.slopes) + 1)],
        joined_df,
        "id",
        f"if({has_group_model}, 'group', 'fallback') AS model",
        "coalesce(n_train, 0) AS n_train",
    ).drop("raw_prediction")
