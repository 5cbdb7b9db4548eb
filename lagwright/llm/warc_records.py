"""Write web pages as gzip-compressed WARC 1.1 records and read them back from WARC files."""

import base64
import gzip
import hashlib
import string
import uuid
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_VERSION_LINE = b"WARC/1.1\r\n"
_BLANK_LINE = b"\r\n\r\n"


class WarcError(ValueError):
    """Raised when an archive is truncated, malformed, or fails digest verification."""


class Capture(NamedTuple):
    """Identifying fields of a page record. ``repeat`` is the number of preceding duplicates."""

    page_id: int | None
    url: str | None
    date: str
    repeat: int = 0

    @property
    def uri(self) -> str:
        """The URL percent-encoded for use in a header, or ``about:blank`` if it is missing."""
        return quote(self.url or "about:blank", safe=string.punctuation)

    def record_id(self, payload_digest: str) -> str:
        """Return a deterministic, content-based ID, so any task can reference any record."""
        name = f"{self.uri} {self.date} {self.page_id} {self.repeat} {payload_digest}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"


def info_record(filename: str, date: str) -> bytes:
    """Build the ``warcinfo`` record that starts a WARC file."""
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{filename} {date}').urn}>",
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return _build_gzip_member(
        headers, b"software: lagwright\r\nformat: WARC File Format 1.1\r\n"
    )


def build_page_record(page: Capture, payload: bytes, original: Capture | None) -> bytes:
    """Build a response record, or a payload-free revisit record if ``original`` is given."""
    digest = _digest(payload)
    headers = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": page.record_id(digest),
        "WARC-Date": page.date,
        "WARC-Target-URI": page.uri,
        "WARC-Page-ID": page.page_id,
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    block = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    if original is None:
        return _build_gzip_member(headers, block + payload)
    revisit_headers = {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": original.record_id(digest),
        "WARC-Refers-To-Target-URI": original.uri,
        "WARC-Refers-To-Date": original.date,
        "WARC-Refers-To-Page-ID": original.page_id,
    }
    return _build_gzip_member(headers | revisit_headers, block)


def read_pages(warc_file: BinaryIO) -> Iterator[dict]:
    """Yield the response and revisit records of a WARC file, verifying their digests."""
    for headers, block in _read_records(warc_file):
        if headers["WARC-Type"] not in ("response", "revisit"):
            continue
        http_headers, _, payload = block.partition(_BLANK_LINE)
        digest = headers["WARC-Payload-Digest"]
        is_response = headers["WARC-Type"] == "response"
        if is_response and _digest(payload) != digest:
            raise WarcError(
                f"the payload of {headers['WARC-Record-ID']} has another digest"
            )
        yield {
            "page_id": _parse_optional_int(headers.get("WARC-Page-ID")),
            "url": headers["WARC-Target-URI"],
            "record_id": headers["WARC-Record-ID"],
            "record_type": headers["WARC-Type"],
            "refers_to": _parse_optional_int(headers.get("WARC-Refers-To-Page-ID")),
            "payload_bytes": int(
                _fields(http_headers.split(b"\r\n")[1:])["Content-Length"]
            ),
            "payload_digest": base64.b32decode(digest.removeprefix("sha1:")).hex(),
            "payload": payload if is_response else None,
        }


def _digest(data: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def _build_gzip_member(headers: dict[str, object], block: bytes) -> bytes:
    """Compress a record as its own gzip member, so readers can seek to any record."""
    headers = headers | {
        "WARC-Block-Digest": _digest(block),
        "Content-Length": len(block),
    }
    lines = "\r\n".join(
        f"{name}: {value}" for name, value in headers.items() if value is not None
    )
    record = b"".join([_VERSION_LINE, lines.encode(), _BLANK_LINE, block, _BLANK_LINE])
    return gzip.compress(record, compresslevel=6, mtime=0)


def _read_records(warc_file: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    with gzip.open(warc_file) as stream:
        while version := stream.readline():
            if version != _VERSION_LINE:
                raise WarcError(f"a record starts with {version[:20]!r}")
            headers = _fields(iter(lambda: stream.readline().rstrip(b"\r\n"), b""))
            block = stream.read(int(headers["Content-Length"]))
            if (
                stream.read(4) != _BLANK_LINE
                or _digest(block) != headers["WARC-Block-Digest"]
            ):
                raise WarcError(f"the block of {headers['WARC-Record-ID']} is damaged")
            yield headers, block


def _fields(lines: Iterator[bytes]) -> dict[str, str]:
    return dict(line.decode().split(": ", 1) for line in lines)


def _parse_optional_int(value: str | None) -> int | None:
    return None if value is None else int(value)
