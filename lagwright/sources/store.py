"""Versioned outputs with atomic commits, backed by plain Parquet folders.

Each write goes to a new folder and becomes visible only once its commit marker exists. Readers
never see a partial write, and an interrupted job can safely be rerun. Superseded folders are never
deleted here; cleanup is left to the owner's retention policy. Each output supports only one writer
at a time.
"""

import logging
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lagwright.sources.files import list_names, parquet_writer, touch
from lagwright.sources.tables import read_folders

_COMMIT_MARKER_PREFIX = "_committed_"

logger = logging.getLogger(__name__)


class VersionedOutput:
    """Manages numbered versions of an output, such as a table, model or submission."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def committed(self, before: int | None = None) -> dict[int, str]:
        """Return committed folders by version, optionally limited to versions below ``before``."""
        folders = {}
        for name in list_names(self.spark, self.root):
            if name.startswith(_COMMIT_MARKER_PREFIX):
                folder_name = name.removeprefix(_COMMIT_MARKER_PREFIX)
                number = int(folder_name.partition("-")[0])
                if before is None or number < before:
                    folders.setdefault(number, f"{self.root}/{folder_name}")
        return dict(sorted(folders.items()))

    def latest(self, before: int | None = None) -> str:
        """Return the folder of the latest committed version."""
        folders = self.committed(before)
        if not folders:
            raise FileNotFoundError(f"no complete version under {self.root}")
        return folders[max(folders)]

    def publish(
        self, write_fn: Callable[[str], object], number: int | None = None
    ) -> str:
        """Write a new folder with ``write_fn``, commit it as version ``number`` and return its path.

        ``number`` defaults to the next version. A committed version is never rewritten, so retrying
        a load or micro-batch is idempotent.
        """
        folders = self.committed()
        if number is None:
            number = max(folders, default=-1) + 1
        if number in folders:
            return folders[number]
        folder_name = f"{number:06d}-{uuid.uuid4().hex[:8]}"
        write_fn(f"{self.root}/{folder_name}")
        touch(self.spark, f"{self.root}/{_COMMIT_MARKER_PREFIX}{folder_name}")
        logger.info("wrote %s/%s", self.root, folder_name)
        return f"{self.root}/{folder_name}"


class VersionedTable(VersionedOutput):
    """A Parquet table whose versions are either full snapshots or entries in an append-only log."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType,
        partition_by: Sequence[str] = (),
    ):
        super().__init__(spark, root)
        self.schema = schema
        self.partition_by = partition_by

    def write(self, df: DataFrame, number: int | None = None) -> DataFrame:
        """Publish ``df`` as a version and read that version back."""
        writer = parquet_writer(df.selectExpr(*self.schema.names)).partitionBy(
            *self.partition_by
        )
        return read_folders(
            self.spark, [self.publish(writer.save, number)], self.schema
        )

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest committed version, or return an empty DataFrame if there is none."""
        return read_folders(
            self.spark, list(self.committed(before).values())[-1:], self.schema
        )

    def read_all(self, before: int | None = None) -> DataFrame:
        """Read the union of all committed versions."""
        return read_folders(
            self.spark, list(self.committed(before).values()), self.schema
        )


def overwrite_table(
    df: DataFrame, root: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Atomically overwrite the table at ``root`` with ``df`` and read it back."""
    return VersionedTable(df.sparkSession, root, df.schema, partition_by).write(df)
