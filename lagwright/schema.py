"""Panel column roles and the declared schemas of the raw and derived tables."""

from collections.abc import Iterable
from dataclasses import dataclass
from itertools import product
from string import ascii_lowercase

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT_KEYS = ("code", "sub_code", "sub_category")
SERIES_KEYS = (*TEXT_KEYS, "horizon")
LABEL_COLUMNS = ("y_target", "weight")

# The columns required to compute target-derived features.
OBSERVATION_COLUMNS = ("id", *SERIES_KEYS, "ts_index", "y_target")

# The 86 anonymized covariates are named like spreadsheet columns: a to z, then aa to ch.
_LETTERS = [*ascii_lowercase, *map("".join, product(ascii_lowercase, repeat=2))]
RAW_FEATURES = tuple(f"feature_{suffix}" for suffix in _LETTERS[:86])

# Default lag offsets and rolling window sizes, in rows.
LAGS = (1, 2, 3, 7, 14, 30)
WINDOWS = (7, 14, 30)

TREND_COLUMNS = ("time", "time_sq")

# Maps each target-encoded key to the prefix of its output columns.
ENCODED_KEYS = {"sub_category": "category", "code": "code"}
MEAN_COLUMNS = tuple(f"{prefix}_mean" for prefix in ENCODED_KEYS.values())


@dataclass(frozen=True)
class Lookback:
    """Lag and rolling window configuration, and the feature columns it defines."""

    lags: tuple[int, ...] = LAGS
    windows: tuple[int, ...] = WINDOWS

    @classmethod
    def of(cls, lags: Iterable[int], windows: Iterable[int]) -> "Lookback":
        """Create a lookback with sorted, deduplicated lags and windows.

        At least one lag or window is required, and all must be positive.
        """
        lookback = cls(tuple(sorted(set(lags))), tuple(sorted(set(windows))))
        if min(lookback.lags + lookback.windows, default=0) < 1:
            raise ValueError(
                "give at least one lag or window, each a positive number of rows"
            )
        return lookback

    @property
    def reach(self) -> int:
        """The maximum number of preceding rows used by any lag or window."""
        return max(self.lags + self.windows)

    @property
    def columns(self) -> tuple[str, ...]:
        """The lag columns, followed by the mean and standard deviation columns for each window."""
        rolling_columns = (
            f"rolling_{stat}_{size}"
            for size in self.windows
            for stat in ("mean", "std")
        )
        return *(f"lag_{offset}" for offset in self.lags), *rolling_columns

    @property
    def model_inputs(self) -> tuple[str, ...]:
        """The names of all model input columns."""
        return "horizon", *RAW_FEATURES, *self.columns, *TREND_COLUMNS, *MEAN_COLUMNS

    @property
    def feature_schema(self) -> StructType:
        """The schema shared by the stored training and test feature tables."""
        return StructType(
            TRAIN_SCHEMA.fields
            + fields(StringType(), "group_id")
            + fields(DoubleType(), *self.columns)
            + fields(LongType(), *TREND_COLUMNS)
            + fields(DoubleType(), *MEAN_COLUMNS)
        )


LOOKBACK = Lookback()
HISTORY_ROWS = LOOKBACK.reach
HISTORY_COLUMNS = LOOKBACK.columns
LAG_COLUMNS = HISTORY_COLUMNS[: len(LAGS)]
ROLLING_COLUMNS = HISTORY_COLUMNS[len(LAGS) :]
ROLLING_MEAN_COLUMNS = ROLLING_COLUMNS[0::2]
ROLLING_STD_COLUMNS = ROLLING_COLUMNS[1::2]
MODEL_INPUTS = LOOKBACK.model_inputs

ROLES = {
    "id": ("id", "group_id"),
    "key": SERIES_KEYS,
    "order": ("ts_index",),
    "raw": RAW_FEATURES,
    "target": ("y_target",),
    "weight": ("weight",),
    "lag": LAG_COLUMNS,
    "rolling": ROLLING_COLUMNS,
    "trend": TREND_COLUMNS,
    "mean": MEAN_COLUMNS,
}


def get_column_role(name: str) -> str:
    """Return the role of a feature table column."""
    return next(role for role, names in ROLES.items() if name in names)


def fields(data_type: DataType, *names: str) -> list[StructField]:
    """Create a nullable field of the given type for each name."""
    return [StructField(name, data_type) for name in names]


TEST_SCHEMA = StructType(
    fields(StringType(), "id", *TEXT_KEYS)
    + fields(IntegerType(), "horizon")
    + fields(LongType(), "ts_index")
    + fields(DoubleType(), *RAW_FEATURES)
)
TRAIN_SCHEMA = StructType(TEST_SCHEMA.fields + fields(DoubleType(), *LABEL_COLUMNS))
FEATURE_SCHEMA = LOOKBACK.feature_schema
FEED_SCHEMA = StructType(
    fields(LongType(), "delivery_id")
    + fields(TimestampType(), "changed_at", "received_at")
    + fields(StringType(), "change_kind")
    + TRAIN_SCHEMA.fields
)
RELEASE_SCHEMA = StructType(
    fields(LongType(), "release_id")
    + fields(StringType(), "id")
    + fields(DoubleType(), *LABEL_COLUMNS)
    + fields(TimestampType(), "released_at")
)
SUBMISSION_LINE_SCHEMA = StructType(
    fields(LongType(), "line_id", "submission_id") + fields(StringType(), "line_text")
)
SUBMISSION_SCHEMA = StructType(fields(LongType(), "submission_id"))
FOLD_SCHEMA = StructType(
    fields(LongType(), "fold_id", "cutoff_ts", "gap_steps", "span_steps")
)
STEP_TOTALS_SCHEMA = StructType(
    fields(StringType(), "key_column", "label")
    + fields(LongType(), "ts_index")
    + fields(DoubleType(), "target_sum")
    + fields(LongType(), "target_count")
)
FORECAST_SCHEMA = StructType(
    fields(StringType(), "id") + fields(DoubleType(), "prediction")
)


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong data type."""


def select_feature_fields(names: Iterable[str]) -> StructType:
    """Return the feature schema restricted to the given columns, in the given order."""
    return StructType([FEATURE_SCHEMA[name] for name in names])


def check_schema(actual: StructType, expected: StructType, table_name: str) -> None:
    """Raise a ``SchemaError`` listing all missing or mistyped columns. Extra columns are allowed."""
    actual_types = {field.name: field.dataType for field in actual}
    errors = []
    for field in expected:
        if field.name not in actual_types:
            errors.append(f"{field.name} is absent")
        elif actual_types[field.name] != field.dataType:
            errors.append(
                f"{field.name} is {actual_types[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError(f"{table_name}: " + "; ".join(errors))
