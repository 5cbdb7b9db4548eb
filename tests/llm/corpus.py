"""Helpers for building and reading small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lagwright.sources.tables import create_small_dataframe

# Names that could collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row row_hash others chunks digest shard node fingerprint component_id score size copies "
    "target weight key payload words labels base place vector n_words n_lines _salt a.b"
).split()


def generate_text(seed: int, n_words: int, vocabulary: int = 5000) -> str:
    """Generate synthetic text with a long-tailed word frequency distribution."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(n_words))


def generate_lines(seed: int, n_lines: int) -> list[str]:
    return [
        f"{generate_text(1000 * seed + line_idx, 6)} {seed}.{line_idx}"
        for line_idx in range(n_lines)
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a multi-partition documents DataFrame with extra columns to test name collisions."""
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "doc_id bigint, text string").repartition(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def read_rows(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()


def read_texts(data_dir: str) -> list[tuple[int, str]]:
    return [(row["doc_id"], row["text"]) for row in read_rows(data_dir, "documents")]


def sorted_rows(rows: DataFrame | Iterable[tuple]) -> list[tuple]:
    """Return rows as tuples in a deterministic, null-safe order."""
    return sorted(
        map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows), key=repr
    )
