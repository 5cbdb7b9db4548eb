"""Column expressions shared by several operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``body``.

    An expression referenced inside a ``transform`` or ``filter`` lambda is otherwise re-evaluated
    for every element, which takes quadratic time on long documents.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def places(values: Column, predicate: Callable[[Column, Column], Column]) -> Column:
    """Return the zero-based array indices where ``predicate(element, index)`` is true."""
    return F.array_compact(
        F.transform(values, lambda value, i: F.when(predicate(value, i), i))
    )


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace, returning 0 for null."""
    return F.zeroifnull(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))).cast(
        "bigint"
    )


def normalize_whitespace(text: Column) -> Column:
    """Collapse ASCII whitespace to single spaces and trim, returning an empty string for null."""
    whitespace_pattern = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
    return F.trim(
        F.regexp_replace(F.coalesce(text, F.lit("")), whitespace_pattern, " ")
    )
