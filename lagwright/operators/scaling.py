"""Model preprocessing: median imputation, clamping to the training range and robust scaling.

Spark ML's ``Imputer`` and ``RobustScaler`` are not used. Their quantiles are approximate and not
interpolated, and the scaler zeroes out sparse features whose interquartile range is 0.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from lagwright.functions.values import clamp, count_nulls, double, quoted
from lagwright.operators.quantiles import exact_quantiles
from lagwright.sources.tables import create_small_dataframe

# Maps each scaler statistic to its quantile probability.
STATISTICS = {"min_value": 0.0, "q1": 0.25, "median": 0.5, "q3": 0.75, "max_value": 1.0}


@dataclass(frozen=True)
class Scaler:
    """Unweighted training statistics of the model inputs; NaN for inputs with no values.

    Methods that return strings build SQL expressions, either one per input or one for the whole row.
    """

    inputs: tuple[str, ...]
    min_value: np.ndarray
    q1: np.ndarray
    median: np.ndarray
    q3: np.ndarray
    max_value: np.ndarray

    @property
    def scale(self) -> np.ndarray:
        """The interquartile range, with zeros replaced by 1."""
        return np.where(self.q3 == self.q1, 1.0, self.q3 - self.q1)

    @property
    def _columns(self) -> list[str]:
        return [quoted(name) for name in self.inputs]

    def imputed(self) -> list[str]:
        """Return expressions that replace null inputs with the median."""
        return [
            f"coalesce({x}, {double(median)})"
            for x, median in zip(self._columns, self.median)
        ]

    def clamped(self) -> list[str]:
        """Return expressions that clamp the inputs to their training range, preserving nulls."""
        return list(map(clamp, self._columns, self.min_value, self.max_value))

    def centred(self) -> list[str]:
        """Return expressions that impute and clamp the inputs, then subtract the median."""
        return [
            f"(least(greatest({x}, {double(low)}), {double(high)}) - {double(median)})"
            for x, low, high, median in zip(
                self.imputed(), self.min_value, self.max_value, self.median
            )
        ]

    def scaled(self) -> list[str]:
        """Return expressions that impute, clamp, centre and scale the inputs for the model."""
        return [
            f"{x} / {double(scale)}" for x, scale in zip(self.centred(), self.scale)
        ]

    def count_imputed(self) -> str:
        """Return an expression that counts a row's null inputs."""
        return count_nulls(self._columns)

    def count_clamped(self) -> str:
        """Return an expression that counts a row's inputs strictly outside their training range."""
        return " + ".join(
            f"if({x} < {double(low)} OR {x} > {double(high)}, 1, 0)"
            for x, low, high in zip(self._columns, self.min_value, self.max_value)
        )

    def centred_values(self, inputs: np.ndarray) -> np.ndarray:
        """Apply the ``centred`` transform to an input matrix within a task, treating NaN as null."""
        centred = (
            np.minimum(np.maximum(inputs, self.min_value), self.max_value) - self.median
        )
        return np.where(np.isnan(inputs), 0.0, centred)

    def statistics(self) -> dict[str, np.ndarray]:
        """Return all statistics, including the scale, keyed by name."""
        return {name: getattr(self, name) for name in (*STATISTICS, "scale")}

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Return the statistics as a DataFrame with one row per input."""
        statistics = self.statistics()
        schema = ", ".join(
            ["feature string", *(f"{name} double" for name in statistics)]
        )
        return create_small_dataframe(
            spark, zip(self.inputs, *statistics.values()), schema
        )


def fit_scaler(train: DataFrame, inputs: Sequence[str]) -> Scaler:
    """Fit a scaler using the exact quantiles of the inputs."""
    (statistics,) = exact_quantiles(
        train, [*map(quoted, inputs)], list(STATISTICS.values())
    )
    return Scaler(tuple(inputs), *statistics)
