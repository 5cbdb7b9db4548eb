"""File system operations that PySpark does not expose. They work on any Hadoop URI."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a path string."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a folder, or an empty list if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file."""
    fs, hadoop_path = resolve_hadoop_path(spark, path)
    fs.create(hadoop_path, False).close()


def size_in_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size of the files under a folder, or 0 if it does not exist."""
    fs, hadoop_path = resolve_hadoop_path(spark, folder)
    return (
        fs.getContentSummary(hadoop_path).getLength() if fs.exists(hadoop_path) else 0
    )


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer without dictionary encoding, which is slow and rarely helps doubles."""
    return df.write.format("parquet").option("parquet.enable.dictionary", "false")


def compressed_parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a zstd ``parquet_writer`` for wide tables, whose size justifies stronger compression."""
    options = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}
    return parquet_writer(df).options(**options)
