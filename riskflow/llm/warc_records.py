"""Serialize and parse individual WARC 1.1 records (ISO 28500)."""

import gzip
import hashlib
import io
import re
from collections.abc import Iterator, Mapping
from typing import Any, BinaryIO

import pyarrow as pa

Fields = list[tuple[str, str]]

_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_HEADER_FOLD = re.compile(r"\r?\n[ \t]+")


def format_fields(fields: Mapping[str, Any]) -> bytes:
    """Serialize fields as ``name: value`` lines, skipping ``None`` values."""
    lines = [
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    ]
    return "".join(lines).encode()


def format_record(headers: Mapping[str, Any], block: bytes) -> bytes:
    """Serialize a record as a separate gzip member so that other tools can seek to it."""
    header_bytes = b"WARC/1.1\r\n" + format_fields(
        {**headers, "Content-Length": len(block)}
    )
    return gzip.compress(
        header_bytes + b"\r\n" + block + b"\r\n\r\n", compresslevel=4, mtime=0
    )


def parse_archive(archive: pa.Buffer, with_payloads: bool) -> Iterator[dict[str, Any]]:
    """Yield the records of a plain or gzipped archive, decompressing incrementally."""
    source = pa.BufferReader(archive)
    is_gzipped = archive[:2].to_pybytes() == _GZIP_MAGIC
    stream = io.BufferedReader(
        gzip.GzipFile(fileobj=source, mode="rb") if is_gzipped else source
    )
    while line := stream.readline():
        if line.startswith(b"WARC/"):
            yield _read_record(stream, with_payloads)
        elif line.strip():
            raise ValueError(f"expected the start of a record, found {line[:40]!r}")


def _read_record(stream: BinaryIO, with_payloads: bool) -> dict[str, Any]:
    header_lines = []
    while (line := stream.readline()).strip():
        header_lines.append(line)
    header_pairs = [
        (name.lower(), value) for name, value in _parse_fields(b"".join(header_lines))
    ]
    headers = dict(header_pairs)
    length = headers.get("content-length", "")
    if not length.isdecimal() or len(block := stream.read(int(length))) != int(length):
        raise ValueError(
            f"record {headers.get('warc-record-id')} is not as long as it states"
        )

    start_line, fields, payload = _split_block(
        headers.get("content-type", "").lower(), block
    )
    return {
        "record_type": headers.get("warc-type", "").lower(),
        "record_id": headers.get("warc-record-id"),
        "concurrent_to": [
            value for name, value in header_pairs if name == "warc-concurrent-to"
        ],
        "refers_to": headers.get("warc-refers-to"),
        "target_uri": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "start_line": start_line,
        "fields": fields,
        "payload_bytes": len(payload),
        "payload_digest": hashlib.sha1(payload).hexdigest(),
        "payload": payload if with_payloads else None,
    }


def _split_block(content_type: str, block: bytes) -> tuple[str | None, Fields, bytes]:
    """Split a block into its HTTP start line, HTTP headers or metadata fields, and raw payload."""
    if content_type.startswith("application/http"):
        head, *body = _BLANK_LINE.split(block, maxsplit=1)
        start_line, _, headers = head.partition(b"\n")
        return (
            start_line.decode(errors="replace").strip(),
            _parse_fields(headers),
            b"".join(body),
        )
    is_warc_fields = content_type.startswith("application/warc-fields")
    return None, _parse_fields(block) if is_warc_fields else [], block


def _parse_fields(raw_fields: bytes) -> Fields:
    unfolded = _HEADER_FOLD.sub(" ", raw_fields.decode(errors="replace"))
    parts = (line.partition(":") for line in unfolded.split("\n"))
    return [(name.strip(), value.strip()) for name, colon, value in parts if colon]
