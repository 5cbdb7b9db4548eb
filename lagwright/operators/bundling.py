"""Bundle the raw features into a single array column for the duration of a job.

Most steps pass the 86 raw features through unchanged. At every step, Spark copies an array as one
block of bytes, whereas separate columns are copied individually and also slow down query planning.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lagwright.functions.values import to_double_array
from lagwright.schema import RAW_FEATURES

BUNDLE_COLUMN = "raw_features"

_ELEMENT_EXPRESSIONS = {
    name: f"get({BUNDLE_COLUMN}, {index})" for index, name in enumerate(RAW_FEATURES)
}


def bundle(df: DataFrame) -> DataFrame:
    """Replace the raw feature columns with one array column at the first feature's position."""
    columns = [name for name in df.columns if name not in RAW_FEATURES[1:]]
    columns[columns.index(RAW_FEATURES[0])] = (
        f"{to_double_array(RAW_FEATURES)} AS {BUNDLE_COLUMN}"
    )
    return df.selectExpr(*columns)


def bundle_if_complete(df: DataFrame) -> DataFrame:
    """Bundle the raw features, setting the array to null for rows that contain a null.

    Such rows are only used as history.
    """
    bundled_df = bundle(df)
    return bundled_df.withColumn(
        BUNDLE_COLUMN,
        F.expr(f"if({is_complete(bundled_df.columns)}, {BUNDLE_COLUMN}, NULL)"),
    )


def bundled_column_sql(column: str) -> str:
    """Return a SQL expression that reads a column, whether it is bundled or top-level."""
    return _ELEMENT_EXPRESSIONS.get(column, column)


def unbundle(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` from a bundled DataFrame, extracting raw features from the array."""
    return df.selectExpr(*(f"{bundled_column_sql(name)} AS {name}" for name in columns))


def is_complete(columns: Sequence[str]) -> str:
    """Build a SQL predicate that ``columns`` are all non-null, including any bundled features.

    A filter recomputes the columns it references, so at most two rolling statistics are checked:
    the longest-window mean, which is null whenever any window is missing a target, and the
    single-row standard deviation, which is always null.
    """
    rolling_cols = {
        name for name in columns if name.startswith(("rolling_mean_", "rolling_std_"))
    }
    max_window = max((int(name.rpartition("_")[2]) for name in rolling_cols), default=0)
    redundant_cols = rolling_cols - {f"rolling_mean_{max_window}", "rolling_std_1"}
    # For an absent value, array_contains returns null if and only if the array contains a null.
    exprs = (
        f"array_contains({name}, double('NaN'))" if name == BUNDLE_COLUMN else name
        for name in columns
        if name not in redundant_cols
    )
    return f"NOT array_contains(array({', '.join(f'{expr} IS NULL' for expr in exprs)}), true)"
