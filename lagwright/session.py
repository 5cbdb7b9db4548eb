"""Spark session configuration and concurrent execution of independent actions."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

BLOCK_ROWS_SETTING = "spark.lagwright.blockRows"
DEFAULT_BLOCK_ROWS = 50_000
MAX_CONCURRENT_ACTIONS = 8

# HotSpot does not JIT-compile methods over 8000 bytes, and whole-stage codegen for 94 columns
# exceeds that. Setting the same limit in Spark makes a panel scan five times faster.
_WIDE_ROW_SETTINGS = {"spark.sql.codegen.hugeMethodLimit": "8000"}

# Late rows are never dropped, so streaming state is unbounded and should be stored on disk.
_STREAM_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_SESSION_DEFAULTS = {
    # A job generates a few hundred classes, and a stream reuses them in every micro-batch. With
    # Spark's default cache size of 100, they would be repeatedly recompiled and warmed up.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.codegen.useIdInClassName": "false",
    # Keep a 100-column batch small enough to fit in the CPU cache.
    "spark.sql.parquet.columnarReaderBatchSize": "1000",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the project defaults. Omit ``master`` under ``spark-submit``."""
    builder = SparkSession.builder.appName("lagwright")
    if master is not None:
        builder = builder.master(master)
    return builder.config(map=_SESSION_DEFAULTS | (settings or {})).getOrCreate()


def set_default_configs(spark: SparkSession, settings: dict[str, str]) -> None:
    """Apply each setting that is not already configured on the session."""
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def tune_for_wide_rows(spark: SparkSession) -> None:
    """Limit generated method size to allow JIT compilation, unless already configured."""
    set_default_configs(spark, _WIDE_ROW_SETTINGS)


def tune_for_streams(spark: SparkSession) -> None:
    """Apply the RocksDB state store and wide-row settings, unless already configured."""
    set_default_configs(spark, _WIDE_ROW_SETTINGS | _STREAM_STATE_SETTINGS)


def block_rows(spark: SparkSession) -> int:
    """Return the row count above which a group is split across multiple tasks."""
    return int(spark.conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS)))


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's ``spark.sql.autoBroadcastJoinThreshold`` in bytes; negative if disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
