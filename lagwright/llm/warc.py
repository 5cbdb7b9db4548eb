"""A deterministic, sharded WARC writer and its matching reader.

Records are sorted by reversed host, path and id. Shard boundaries use hash-based rather than random
sampling, so the same pages produce byte-identical files on any cluster. Tasks write each file to a
temporary path and rename it on completion, so retries are idempotent. An archive becomes visible
once its manifest is committed, and readers only open files listed in the manifest.
"""

import hashlib
import math
import uuid
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, count, groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from lagwright.llm.corpus import tune_for_text
from lagwright.llm.warc_records import (
    Capture,
    WarcError,
    info_record,
    build_page_record,
    read_pages,
)
from lagwright.operators.skew import GROUP_ROWS, Lookup
from lagwright.sources.files import resolve_hadoop_path
from lagwright.sources.scratch import materialize
from lagwright.sources.store import VersionedOutput

_SAMPLES_PER_SHARD = 16
_URL_KEY_CHARACTERS = 100
_BATCH_BYTES = 4 << 20

_MANIFEST = pa.schema(
    {
        "file": pa.string(),
        "n_records": pa.int64(),
        "n_bytes": pa.int64(),
        "sha256": pa.string(),
        "first_key": pa.string(),
        "last_key": pa.string(),
    }
)
_PAGE = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "file": pa.string(),
    }
)


@dataclass(frozen=True)
class WarcLayout:
    """Layout settings for a WARC archive.

    Each shard is written by one task and holds about ``shard_bytes`` of pages, or more if the shard
    count would exceed ``max_shards``. Files roll over at ``file_bytes`` of compressed data.
    All records use the fixed ``date``, since the actual write time would make reruns differ.
    """

    file_bytes: int = 1_000_000_000
    shard_bytes: int = 16 << 20
    max_shards: int = 20_000
    min_revisit_bytes: int = 1000
    date: str = "1970-01-01T00:00:00Z"


def write_warc(pages: DataFrame, root: str, layout: WarcLayout = WarcLayout()) -> str:
    """Commit ``page_id``, ``url`` and ``html`` as a new version under ``root``; return its folder.

    The payload is the UTF-8 encoded HTML, or empty if null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes a response record
    and the others become revisit records that refer to it. Each row produces one record; records
    for duplicate rows differ only in record id. A null id is omitted from the headers and compares
    as the smallest. Empty input produces an empty manifest.
    """
    spark = pages.sparkSession
    tune_for_text(spark)
    records = _build_keyed_records(pages)
    metadata = materialize(
        records.withColumn("size", F.length("payload")).drop("payload")
    )
    boundaries = _sample_shard_boundaries(metadata, layout)

    @F.arrow_udf("int")
    def assign_shard(keys: pa.Array) -> pa.Array:
        return pa.array(
            [bisect_right(boundaries, key) for key in keys.to_pylist()], pa.int32()
        )

    # Union in the revisit markers and sort each one directly before its page. This avoids a join,
    # which would shuffle the payloads a second time.
    revisit_markers = _find_revisits(metadata, layout.min_revisit_bytes)
    sorted_records = (
        records.drop("digest")
        .unionByName(revisit_markers, allowMissingColumns=True)
        .withColumn("shard", assign_shard("key"))
        .repartitionById(len(boundaries) + 1, "shard")
        .sortWithinPartitions("key", F.desc("original"))
    )

    def write_archive(folder: str) -> None:
        fs, path = resolve_hadoop_path(spark, folder)
        fs.mkdirs(path)
        uri = _resolve_arrow_uri(spark, folder)

        def write_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            rows = chain.from_iterable(batch.to_pylist() for batch in batches)
            for shard, group in groupby(rows, itemgetter("shard")):
                entries = _write_files(
                    _iter_gzip_members(group, layout.date), uri, shard, layout
                )
                yield pa.RecordBatch.from_pylist(list(entries), _MANIFEST)

        manifest = sorted_records.mapInArrow(write_shard, from_arrow_schema(_MANIFEST))
        manifest.write.json(f"{folder}/manifest")

    return VersionedOutput(spark, root).publish(write_archive)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return the name, record count, size, SHA-256 and key range of each file in an archive."""
    return spark.read.json(
        f"{folder}/manifest", from_arrow_schema(_MANIFEST), mode="FAILFAST"
    )


def read_warc(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read an archive as one row per page. Corrupt or truncated files raise an error.

    ``payload_bytes`` and ``payload_digest`` (hex SHA-1) describe the full page. Revisit records
    have a null ``payload``, and ``refers_to`` identifies the page that stores it.
    """
    uri = _resolve_arrow_uri(spark, folder)
    schema = _PAGE.append(pa.field("payload", pa.binary())) if payloads else _PAGE

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffer_bytes = [], 0
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            for page in _read_file(uri, entry["file"], entry["n_records"]):
                buffer.append(page)
                if (
                    buffer_bytes := buffer_bytes + page["payload_bytes"] + 500
                ) >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    files = read_manifest(spark, folder).select("file", "n_records")
    return files.repartition(max(files.count(), 1)).mapInArrow(
        read, from_arrow_schema(schema)
    )


def _url_key(url: Column) -> Column:
    """Build a SURT-style key (``org,example,www)/path``) so that a site's pages sort together."""
    regex = r"(?s)^(?:[A-Za-z][\w+.-]*://)?([^/?#]*)(.*)"
    host = F.array_join(
        F.reverse(F.split(F.lower(F.regexp_extract(url, regex, 1)), r"\.")), ","
    )
    return F.concat_ws(")", host, F.regexp_extract(url, regex, 2)).substr(
        1, _URL_KEY_CHARACTERS
    )


def _build_keyed_records(pages: DataFrame) -> DataFrame:
    """Build records with a sort ``key`` unique to each distinct row, so one URL can span shards."""
    records = pages.selectExpr(
        "bigint(page_id) AS page_id",
        "string(url) AS url",
        "binary(coalesce(string(html), '')) AS payload",
    ).withColumn("digest", F.sha2("payload", 256))
    page_id = F.lpad(F.col("page_id").cast("string"), 20, "0")
    page_hash = F.hex(F.xxhash64("url", "digest"))
    return records.withColumn(
        "key", F.concat_ws(" ", _url_key(F.col("url")), page_id, page_hash)
    )


def _sample_shard_boundaries(metadata: DataFrame, layout: WarcLayout) -> list[str]:
    """Return shard boundary keys from a hash-based sample weighted by page size."""
    weight = F.col("size") + 500
    (total_bytes,) = metadata.agg(F.zeroifnull(F.sum(weight))).first()
    shard_bytes = max(layout.shard_bytes, total_bytes / layout.max_shards)
    sample_hash = F.pmod(
        F.xxhash64("key"), F.lit(math.ceil(shard_bytes / _SAMPLES_PER_SHARD))
    )
    sampled_keys = (
        metadata.where(sample_hash < weight).select("key").distinct().toArrow()["key"]
    )
    return sorted(sampled_keys.to_pylist())[_SAMPLES_PER_SHARD::_SAMPLES_PER_SHARD]


def _find_revisits(metadata: DataFrame, min_bytes: int) -> DataFrame:
    """Return the ``key`` of each revisit record and the ``original`` page it refers to."""
    candidates = metadata.where(f"size >= {min_bytes}")
    originals = candidates.groupBy("digest").agg(
        F.max(F.struct("page_id", "key", "url")).alias("original"),
        F.count("*").alias(GROUP_ROWS),
    )
    return (
        Lookup.of(originals.where(f"{GROUP_ROWS} > 1"))
        .attach(candidates.select("digest", "key"), ["digest"], "inner", salt_by="key")
        .where("key != original.key")
        .select("key", "original")
    )


def _resolve_arrow_uri(spark: SparkSession, folder: str) -> str:
    """Return an absolute Arrow filesystem URI, independent of the executor's working directory."""
    fs, path = resolve_hadoop_path(spark, folder)
    return fs.makeQualified(path).toUri().toASCIIString().replace("s3a://", "s3://", 1)


def _iter_gzip_members(rows: Iterable[dict], date: str) -> Iterator[tuple[str, bytes]]:
    """Yield each page's key and compressed record from sorted page and revisit marker rows."""
    for key, group in groupby(rows, itemgetter("key")):
        original, duplicate_counter = None, count()
        for row in group:
            if marker := row["original"]:
                original = Capture(marker["page_id"], marker["url"], date)
            else:
                page = Capture(
                    row["page_id"], row["url"], date, next(duplicate_counter)
                )
                yield key, build_page_record(page, row["payload"], original)


def _write_files(
    members: Iterator[tuple[str, bytes]], uri: str, shard: int, layout: WarcLayout
) -> Iterator[dict]:
    """Write a shard's records and yield a manifest entry for each completed file."""
    fs, folder = pyarrow.fs.FileSystem.from_uri(uri)
    for file_idx, first_member in zip(count(), members):
        name = f"pages-{shard:05d}-{file_idx:05d}.warc.gz"
        temp_path = f"{folder}/_{name}.{uuid.uuid4().hex}.open"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=1 << 20
        ) as file:
            warcinfo = info_record(name, layout.date)
            checksum, size, n_records = (
                hashlib.sha256(warcinfo),
                file.write(warcinfo),
                0,
            )
            for last_key, member in chain([first_member], members):
                checksum.update(member)
                size, n_records = size + file.write(member), n_records + 1
                if size >= layout.file_bytes:
                    break
        fs.move(temp_path, f"{folder}/{name}")
        entry = name, n_records, size, checksum.hexdigest(), first_member[0], last_key
        yield dict(zip(_MANIFEST.names, entry, strict=True))


def _read_file(uri: str, name: str, n_records: int) -> Iterator[dict]:
    fs, folder = pyarrow.fs.FileSystem.from_uri(uri)
    n_read = 0
    with fs.open_input_stream(f"{folder}/{name}", compression=None) as file:
        for n_read, page in enumerate(read_pages(file), start=1):
            yield page | {"file": name}
    if n_read != n_records:
        raise WarcError(
            f"{name} has {n_read} records, but its manifest lists {n_records}"
        )
