"""Materialize intermediate tables in the cluster's shared checkpoint directory.

A materialized table survives executor loss, supports column pruning and has a known size.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from lagwright.sources.files import (
    compressed_parquet_writer,
    resolve_hadoop_path,
    parquet_writer,
)

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_folders_in_scope: ContextVar[list[str] | None] = ContextVar(
    "scratch_folders", default=None
)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    folder = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] == "local":
        return tempfile.gettempdir()
    raise RuntimeError(
        f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
    )


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder that is deleted when its ``scratch_scope`` or the application exits."""
    folder = f"{_get_checkpoint_dir(spark)}/lagwright-{uuid.uuid4().hex}"
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    fs.mkdirs(hadoop_path)
    scoped_folders = _folders_in_scope.get()
    if scoped_folders is None:
        fs.deleteOnExit(hadoop_path)
    else:
        scoped_folders.append(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders created inside the ``with`` block on exit."""
    scoped_folders: list[str] = []
    token = _folders_in_scope.set(scoped_folders)
    try:
        yield
    finally:
        _folders_in_scope.reset(token)
        for folder in scoped_folders:
            fs, hadoop_path = resolve_hadoop_path(spark, folder)
            fs.delete(hadoop_path, True)


def resolve_output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if provided, otherwise a new scratch folder."""
    return output_dir.rstrip("/") if output_dir else create_scratch_folder(spark)


def materialize(df: DataFrame, *partition_by: str) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back to avoid recomputation."""
    path = f"{create_scratch_folder(df.sparkSession)}/rows"
    parquet_writer(df).partitionBy(*partition_by).save(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_blocks(df: DataFrame) -> DataFrame:
    """Like ``materialize``, for multi-megabyte rows that can only be buffered a few at a time."""
    path = f"{create_scratch_folder(df.sparkSession)}/blocks"
    options = {
        "parquet.block.size": 16 << 20,
        "parquet.page.size.row.check.min": 1,
        "parquet.page.size.row.check.max": 1,
    }
    compressed_parquet_writer(df).options(**options).save(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
