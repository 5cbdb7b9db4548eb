"""Joins that handle skewed keys by broadcasting or salting.

All joins in this module are null-safe: a null key matches another null key.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lagwright.session import block_rows, get_broadcast_threshold
from lagwright.sources.files import parquet_writer, size_in_bytes
from lagwright.sources.scratch import create_scratch_folder
from lagwright.sources.tables import create_small_dataframe

SALT = "_salt"
GROUP_ROWS = "_group_rows"

# Bucket counts for the largest groups are broadcast (16 bytes each) to avoid shuffling on skewed
# keys. Any group beyond this limit holds less than 1 / MAX_SALTED_GROUPS of all rows.
MAX_SALTED_GROUPS = 100_000


def join_on_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Perform a null-safe equi-join, keeping the join keys from ``left``."""
    right_keys = {key: f"_right_{key}" for key in keys}
    condition = F.expr(
        " AND ".join(f"{key} <=> {right_key}" for key, right_key in right_keys.items())
    )
    return left.join(right.withColumnsRenamed(right_keys), condition, how).drop(
        *right_keys.values()
    )


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with one row per key. Its size determines the join strategy."""

    table: DataFrame
    folder: str
    max_bytes: int

    @classmethod
    def of(cls, df: DataFrame) -> "Lookup":
        """Materialize ``df`` as uncompressed Parquet, so that file size reflects data size.

        A table with a ``key_column`` holds lookups for several keys and is partitioned by it.
        """
        spark = df.sparkSession
        folder = f"{create_scratch_folder(spark)}/lookup"
        partition_columns = ["key_column"] if "key_column" in df.columns else []
        parquet_writer(df).option("compression", "none").partitionBy(
            *partition_columns
        ).save(folder)
        table = spark.read.schema(df.schema).parquet(folder).select(*df.columns)
        return cls(table, folder, get_broadcast_threshold(spark))

    def part(self, key: str, columns: Sequence[str]) -> "Lookup":
        """Select one ``key_column`` partition, which may be broadcastable when the table is not."""
        rows = self.table.filter(F.col("key_column") == key).selectExpr(*columns)
        return replace(self, table=rows, folder=f"{self.folder}/key_column={key}")

    @cached_property
    def fits_broadcast(self) -> bool:
        """Whether the size on disk is within the broadcast threshold."""
        return size_in_bytes(self.table.sparkSession, self.folder) <= self.max_bytes

    @property
    def hinted(self) -> DataFrame:
        """The table, with a broadcast hint if it is small enough."""
        return F.broadcast(self.table) if self.fits_broadcast else self.table

    def attach(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        how: str = "left",
        salt_by: str = "id",
    ) -> DataFrame:
        """Join the table to ``rows``, using a broadcast join if it fits and a salted join otherwise.

        ``how`` is a left, inner, semi or anti join. ``salt_by`` distinguishes rows within a group.
        """
        if self.fits_broadcast:
            return join_on_keys(rows, self.hinted, keys, how)
        salted, replicated = salt_for_join(rows, self.table, keys, salt_by)
        return join_on_keys(salted, replicated, [*keys, SALT], how).drop(SALT)


def _group_hash(rows: DataFrame, keys: Sequence[str]) -> Column:
    """Hash the group keys. Collisions are harmless, as they only cause unnecessary salting."""
    return F.xxhash64(
        F.lit(0), *(F.col(key).cast(rows.schema[key].dataType) for key in keys)
    )


def _group_sizes(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(F.count("*").alias(GROUP_ROWS))


def _plan_salt_buckets(sizes: DataFrame, group_hash: Column) -> DataFrame | None:
    """Return salt bucket counts by hash for the largest groups, or None if none is oversized."""
    spark = sizes.sparkSession
    max_rows = block_rows(spark)
    oversized = sizes.filter(f"{GROUP_ROWS} > {max_rows}").select(
        group_hash, GROUP_ROWS
    )
    largest = oversized.orderBy(F.desc(GROUP_ROWS)).take(MAX_SALTED_GROUPS)
    bucket_counts = {
        key: math.ceil(n_rows / max_rows) for key, n_rows in reversed(largest)
    }
    if not bucket_counts:
        return None
    return F.broadcast(
        create_small_dataframe(
            spark, bucket_counts.items(), "_group bigint, _pieces bigint"
        )
    )


def _with_salt(
    df: DataFrame, group_hash: Column, bucket_counts: DataFrame | None, salt_expr: str
) -> DataFrame:
    """Add the salt column. ``salt_expr`` can refer to the group's bucket count as ``_pieces``."""
    if bucket_counts is None:
        return df.withColumn(SALT, F.lit(0))
    return (
        df.join(bucket_counts, group_hash == F.col("_group"), "left")
        .fillna(1, "_pieces")
        .withColumn(SALT, F.expr(salt_expr))
        .drop("_group", "_pieces")
    )


def salt_large_groups(
    df: DataFrame, keys: Sequence[str], salt_by: str = "id"
) -> DataFrame:
    """Add a salt that spreads each large group evenly across buckets. Other groups get salt 0."""
    group_hash = _group_hash(df, keys)
    bucket_counts = _plan_salt_buckets(_group_sizes(df, keys), group_hash)
    return _with_salt(
        df, group_hash, bucket_counts, f"pmod(xxhash64({salt_by}), _pieces)"
    )


def salt_for_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], salt_by: str = "id"
) -> tuple[DataFrame, DataFrame]:
    """Salt the large groups in ``rows`` and replicate the matching ``table`` rows per salt value.

    If ``table`` provides the size of each large group in ``GROUP_ROWS``, rows are not recounted.
    """
    group_hash = _group_hash(rows, keys)
    bucket_counts = _plan_salt_buckets(
        table if GROUP_ROWS in table.columns else _group_sizes(rows, keys), group_hash
    )
    return (
        _with_salt(
            rows, group_hash, bucket_counts, f"pmod(xxhash64({salt_by}), _pieces)"
        ),
        _with_salt(
            table, group_hash, bucket_counts, "explode(sequence(0, _pieces - 1))"
        ),
    )
