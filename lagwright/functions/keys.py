"""Column expressions for series keys and the time index."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lagwright.schema import SERIES_KEYS

# Placeholder for null keys cast to strings, and the separator between keys in a group id.
NULL_LABEL = "None"
KEY_SEPARATOR = "_"


def label(key: str) -> Column:
    """Cast a key column to string, replacing null with ``NULL_LABEL``."""
    return F.coalesce(F.col(key).cast("string"), F.lit(NULL_LABEL))


def group_id() -> Column:
    """Return a readable series name. It may not be unique, so do not use it as a key."""
    return F.concat_ws(KEY_SEPARATOR, *map(label, SERIES_KEYS))


def get_entity_keys(keys: Sequence[str]) -> Sequence[str]:
    """Return shuffle keys that keep an entity's few horizons in the same partition.

    Those rows cover the same entity and time steps, and similar rows compress best when adjacent.
    """
    return (
        [key for key in keys if key != "horizon"]
        if set(SERIES_KEYS) <= set(keys)
        else keys
    )


def trend() -> dict[str, Column]:
    """Return the linear and quadratic time trend features."""
    step = F.col("ts_index").cast("bigint")
    return {"time": step, "time_sq": step * step}


def split_name() -> Column:
    """Map a stacked panel's ``is_test`` flag to ``train`` or ``test``."""
    return F.expr("CASE WHEN is_test = 1 THEN 'test' ELSE 'train' END").alias("split")
