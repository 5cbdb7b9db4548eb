"""Tests for WARC archives: round trips, deterministic output, atomic writes, and integrity checks."""

import gzip
import hashlib
import re
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from lagwright.llm import jobs, warc
from lagwright.llm.warc import WarcLayout, read_manifest, read_warc, write_warc
from lagwright.sources.store import VersionedOutput
from lagwright.sources.tables import create_small_dataframe
from tests.llm.corpus import (
    generate_text,
    read_rows,
    sorted_rows,
    with_conflicting_columns,
)

SCHEMA = "page_id bigint, url string, html string"
SMALL_FILES = WarcLayout(file_bytes=20_000, shard_bytes=200_000)

# Synthetic pages. Some mimic WARC record framing or attempt header injection.
PAGES = [
    *(
        (n, f"https://site{n % 9}.example.org/{n}", generate_text(n, 300))
        for n in range(200)
    ),
    *((1000 + n, "https://hot.example.com/", "é" * 500) for n in range(300)),
    (-1, None, None),
    (-2, "", ""),
    (-3, "http://example.com/a b\r\nWARC-Type: forged", "\r\n\r\nWARC/1.1\r\n\0"),
    (-4, "http://example.com/ü", "x" * 999),
    (-5, "http://example.com/ü", "x" * 999),
    (-6, "http://example.com/" + "long" * 500, generate_text(-1, 300_000)),
    (-7, "http://example.com/", "é" * 500),
]


def summarize_pages(pages: list[tuple]) -> list[tuple]:
    payloads = {page_id: (html or "").encode() for page_id, _, html in pages}
    max_id_by_payload = {payloads[page_id]: page_id for page_id in sorted(payloads)}
    rows = []
    for page_id, _, _ in pages:
        payload = payloads[page_id]
        is_revisit = len(payload) >= 1000 and max_id_by_payload[payload] != page_id
        record_fields = (
            ("revisit", max_id_by_payload[payload])
            if is_revisit
            else ("response", None)
        )
        rows.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *record_fields)
        )
    return rows


def read_warc_files(archive_dir: str) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes()
        for path in sorted(Path(archive_dir).glob("*.warc.gz*"))
    }


def test_job_round_trips_sample_pages(spark, sample_dir):
    pages = [tuple(row.values()) for row in read_rows(sample_dir, "pages")]
    assert sorted_rows(jobs.warc_round_trip(spark, sample_dir)) == sorted_rows(
        summarize_pages(pages)
    )


def test_round_trips_edge_case_pages(spark, strained, tmp_path):
    rows = [*PAGES, PAGES[0], PAGES[200], PAGES[200], PAGES[499]]
    pages_df = with_conflicting_columns(create_small_dataframe(spark, rows, SCHEMA))
    records_df = read_warc(
        spark, write_warc(pages_df, f"{tmp_path}/with blank", SMALL_FILES)
    )
    columns = "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    assert sorted_rows(records_df.select(*columns)) == sorted_rows(
        summarize_pages(rows)
    )
    assert records_df.select("record_id").distinct().count() == len(rows)
    records = {row.page_id: row for row in records_df.collect()}
    for page_id, _, html in PAGES:
        assert (
            records[records[page_id].refers_to or page_id].payload
            == (html or "").encode()
        )
    assert records[-3].url == "http://example.com/a%20b%0D%0AWARC-Type:%20forged"


def test_files_are_sorted_rotated_listed_in_manifest_and_deterministic(spark, tmp_path):
    archive_dir, rerun_dir = (
        write_warc(
            create_small_dataframe(spark, pages, SCHEMA).repartition(n),
            str(tmp_path),
            SMALL_FILES,
        )
        for pages, n in ((PAGES, 2), (PAGES[::-1], 7))
    )
    files = read_warc_files(archive_dir)
    assert archive_dir != rerun_dir and files == read_warc_files(rerun_dir)

    manifest = read_manifest(spark, archive_dir).orderBy("file").collect()
    manifest_entries = {row.file: (row.n_bytes, row.sha256) for row in manifest}
    assert manifest_entries == {
        name: (len(b), hashlib.sha256(b).hexdigest()) for name, b in files.items()
    }
    keys = [key for row in manifest for key in (row.first_key, row.last_key)]
    assert keys == sorted(keys)
    assert 3 <= len({name.split("-")[1] for name in files}) < len(files)
    assert sorted(map(len, files.values()))[-2] < 22_000

    warc_bytes = b"".join(map(gzip.decompress, files.values()))
    record_ids = re.findall(rb"\r\nWARC-Record-ID: (\S+)", warc_bytes)
    assert len(set(record_ids)) == len(record_ids) == len(PAGES) + len(files)
    (referenced_id,) = set(re.findall(rb"\r\nWARC-Refers-To: (\S+)", warc_bytes))
    assert referenced_id in record_ids


def test_failed_write_keeps_previous_archive_as_latest(spark, tmp_path, monkeypatch):
    def raise_disk_full(*_):
        raise OSError("the disk is full")

    pages_df = create_small_dataframe(spark, PAGES[:5], SCHEMA)
    archive_dir = write_warc(pages_df, str(tmp_path))
    monkeypatch.setattr(warc, "info_record", raise_disk_full)
    with pytest.raises(PythonException, match="the disk is full"):
        write_warc(pages_df, str(tmp_path))
    assert VersionedOutput(spark, str(tmp_path)).latest() == archive_dir
    assert [path.parent for path in tmp_path.glob("*/*.warc.gz")] == [Path(archive_dir)]


def test_reading_corrupt_archive_raises(spark, tmp_path):
    pages_df = create_small_dataframe(
        spark, [(1, "a", "first"), (2, "b", "second")], SCHEMA
    )
    archive_dir = write_warc(pages_df, str(tmp_path))
    (path,) = Path(archive_dir).glob("*.warc.gz")
    warc_bytes = gzip.decompress(path.read_bytes())
    # Deliberately corrupt the file: first modify a payload, then drop a record.
    modified = warc_bytes.replace(b"first", b"frost")
    truncated = warc_bytes.rpartition(b"WARC/")[0]
    for message, content in {"damaged": modified, "lists 2": truncated}.items():
        path.write_bytes(gzip.compress(content))
        with pytest.raises(PythonException, match=message):
            read_warc(spark, archive_dir).collect()


@pytest.mark.parametrize("pages", [[], [(None, None, "no id")]])
def test_round_trips_empty_input_and_null_page_id(spark, tmp_path, pages):
    archive_dir = write_warc(
        create_small_dataframe(spark, pages, SCHEMA), str(tmp_path)
    )
    records = (
        read_warc(spark, archive_dir).select("page_id", "url", "payload").collect()
    )
    assert records == [(None, "about:blank", b"no id")][: len(pages)]
