"""SQL literals and numeric expressions.

These helpers return SQL strings because they are applied to a hundred columns at a time. Spark
parses each string in one JVM call, rather than needing a call per expression node.
"""

import math
import sys
from collections.abc import Iterable


def double(value: float | None) -> str:
    """Return a SQL double literal that round-trips exactly. None and NaN become null."""
    if value is None or math.isnan(value):
        return "CAST(NULL AS DOUBLE)"
    if math.isinf(value):
        return f"CAST('{value}' AS DOUBLE)"
    return f"{float(value)!r}D"


def quoted(name: str) -> str:
    """Quote a column name with backticks, escaping any that it contains."""
    return "`" + name.replace("`", "``") + "`"


def finite_or_null(value: str) -> str:
    """Return SQL that replaces NaN and infinite values with null."""
    return f"CASE WHEN abs({value}) <= {double(sys.float_info.max)} THEN {value} END"


def clamp(value: str, low: float, high: float) -> str:
    """Return SQL that clamps a value to ``[low, high]``, preserving nulls."""
    bounded = f"least(greatest({value}, {double(low)}), {double(high)})"
    return f"CASE WHEN {value} IS NOT NULL THEN {bounded} END"


def to_double_array(values: Iterable[str]) -> str:
    """Return SQL that combines the values into an array of doubles, preserving nulls."""
    return f"CAST(array({', '.join(values)}) AS ARRAY<DOUBLE>)"


def count_nulls(values: Iterable[str]) -> str:
    """Return SQL that counts the null values in each row."""
    return " + ".join(f"CAST({value} IS NULL AS INT)" for value in values)


def condition_flags(conditions: Iterable[str]) -> str:
    """Return SQL for an array with one boolean per condition, treating null as false."""
    return f"array({', '.join(f'({condition}) IS TRUE' for condition in conditions)})"
