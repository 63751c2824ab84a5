"""Write pages to WARC archives, read archives, and assemble their records into captures."""

import gzip
import string
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    get,
    lower,
    octet_length,
    sha1,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskflow.llm.batches import portions, to_record_batches
from riskflow.llm.columns import (
    normalize_text,
    url_host,
    url_path,
    url_query,
    cast_to_long,
)
from riskflow.llm.joins import materialize_lookup
from riskflow.llm.warc_records import format_fields, format_record, parse_archive
from riskflow.workspace import stage

MIN_REVISIT_BYTES = 1000
PAGES_PER_ARCHIVE = 5000
PAGE_ID_FIELD = "page-id"

RECORDS_SCHEMA = (
    "archive STRING, record_type STRING, record_id STRING, concurrent_to ARRAY<STRING>, "
    "refers_to STRING, target_uri STRING, date STRING, start_line STRING, "
    "fields ARRAY<STRUCT<name: STRING, value: STRING>>, "
    "payload_bytes BIGINT, payload_digest STRING, payload BINARY"
)

_CAPTURE_TYPES = ("response", "revisit", "resource")
_COMPANION_TYPES = ("request", "metadata")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_archives(
    pages: DataFrame,
    output_dir: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
) -> None:
    """Write a request, a response or revisit, and a metadata record per page to a new directory.

    ``pages`` must have ``page_id``, ``url`` and ``html``; other columns are ignored. Identical
    payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest
    (ID, URL) is written as the response and the others as revisits. A null ID sorts first and is
    omitted from the metadata. Null HTML becomes an empty payload, a null URL becomes
    ``about:blank``, and payloads are never truncated. Duplicate rows are written again with the
    same record IDs. Empty input produces no records.

    Each record is gzipped separately. Spark's text writer commits the files, which works on any
    file system and is safe under task retries. As a result, they are named ``part-*.txt``.
    """
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    captures = pages.select(
        cast_to_long("page_id"),
        normalize_text("url").alias("url"),
        url_host("url").alias("host"),
        concat(url_path("url"), url_query("url")).alias("target"),
        normalize_text("html").cast("binary").alias("payload"),
    ).withColumn("sha1", sha1("payload"))
    originals = (
        captures.where(octet_length("payload") >= min_revisit_bytes)
        .groupBy("sha1")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            count("*").alias("copies"),
        )
        .where("copies > 1")
        .drop("copies")
    )
    originals = materialize_lookup(originals, 8 + octet_length("original.url") / 8)

    def format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in portions(batches, "payload"):
            lines = [
                _strip_last_byte(_format_page_records(page, warc_date))
                for page in batch.to_pylist()
            ]
            yield pa.record_batch({"line": pa.array(lines, pa.binary())})

    lines = captures.join(originals, "sha1", "left").mapInArrow(
        format_batches, "line BINARY"
    )
    writer = lines.select(col("line").cast("string")).write
    writer.option("maxRecordsPerFile", PAGES_PER_ARCHIVE).text(
        output_dir, "none", lineSep="\0"
    )


def read_records(
    spark: SparkSession, path: str, with_payloads: bool = True
) -> DataFrame:
    """Read plain or gzipped archives into a ``RECORDS_SCHEMA`` DataFrame, one row per record.

    ``fields`` holds the HTTP headers or metadata fields. Length and SHA-1 are computed from the
    stored payload, even when ``with_payloads`` is false. Each archive file is loaded whole by one
    task, so it must be under 2 GB on disk. A corrupt archive fails the job with an error naming it.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORDS_SCHEMA))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive_path, content in zip(
                batch["path"].to_pylist(), batch["content"]
            ):
                records = parse_archive(content.as_buffer(), with_payloads)
                records_with_path = (
                    record | {"archive": archive_path} for record in records
                )
                try:
                    yield from to_record_batches(records_with_path, schema, "payload")
                except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as error:
                    raise ValueError(
                        f"damaged archive {archive_path}: {error}"
                    ) from error

    archives = spark.read.format("binaryFile").load(path).select("path", "content")
    return archives.mapInArrow(parse_batches, RECORDS_SCHEMA)


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return response, revisit and resource records with nested ``requests`` and ``metadata``.

    Two records are linked if either references the other in WARC-Concurrent-To, even across
    archives; metadata may also link through the capture's request. Captures without companion
    (request or metadata) records get empty arrays. Companion records are deduplicated by ID, and
    orphaned ones are dropped.
    """
    records = stage(records)
    is_capture = col("record_type").isin(*_CAPTURE_TYPES)
    is_companion = col("record_type").isin(*_COMPANION_TYPES)
    references = records.select(
        "record_type", "record_id", explode("concurrent_to").alias("other")
    )
    direct_links = references.where(is_capture | is_companion).select(
        when(is_capture, col("other")).otherwise(col("record_id")).alias("record_id"),
        when(is_capture, col("record_id")).otherwise(col("other")).alias("capture_id"),
    )
    direct_links = direct_links.distinct()
    indirect_links = direct_links.toDF("record_id", "via").join(
        direct_links.toDF("via", "capture_id"), "via"
    )
    links = direct_links.unionByName(indirect_links.drop("via"))

    def collect_records(record_type: str, *columns: str) -> Column:
        record = struct("record_id", "date", *columns, "fields", "payload")
        return sort_array(collect_list(when(col("record_type") == record_type, record)))

    companions = (
        records.where(is_companion)
        .dropDuplicates(["record_id"])
        .join(links.distinct(), "record_id")
        .groupBy("capture_id")
        .agg(collect_records("request", "start_line"), collect_records("metadata"))
        .toDF("record_id", "requests", "metadata")
    )
    return (
        records.where(is_capture)
        .drop("concurrent_to")
        .join(stage(companions), "record_id", "left")
        .withColumns(
            {name: coalesce(name, array()) for name in ("requests", "metadata")}
        )
    )


def get_metadata_field(name: str) -> Column:
    """Return the first value of the named field in a capture's metadata records, or null."""
    fields = flatten(col("metadata.fields"))
    return get(F.filter(fields, lambda field: lower(field["name"]) == name.lower()), 0)[
        "value"
    ]


def resolve_revisits(captures: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with ``columns`` from the capture each revisit refers to.

    The struct is null for other record types and for unmatched revisits.
    """
    captures = stage(captures)
    revisits = captures.where("record_type = 'revisit'")
    originals = (
        captures.select(
            col("record_id").alias("refers_to"), struct(*columns).alias("original")
        )
        .dropDuplicates(["refers_to"])
        .join(revisits.select("refers_to").distinct(), "refers_to", "left_semi")
    )
    resolved = revisits.join(stage(originals), "refers_to", "left")
    non_revisits = captures.where("record_type != 'revisit'")
    return non_revisits.unionByName(resolved, allowMissingColumns=True)


def _format_page_records(page: dict[str, Any], warc_date: str) -> bytes:
    """Serialize the request, response or revisit, and metadata records for one page.

    Record IDs are deterministic, so a revisit can compute the ID of its original.
    """

    def make_record_id(role: str, source_page: dict[str, Any]) -> str:
        name = f"{role} {source_page['page_id']} {page['sha1']} {source_page['url']}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    def build_record(
        record_type: str,
        record_id: str,
        content_type: str,
        block: bytes,
        extra_headers: dict,
    ) -> bytes:
        headers = {
            "WARC-Type": record_type,
            "WARC-Record-ID": record_id,
            "WARC-Date": warc_date,
        }
        headers |= {
            "WARC-Target-URI": uri,
            **extra_headers,
            "Content-Type": content_type,
        }
        return format_record(headers, block)

    uri = _escape_header_value(page["url"]) or "about:blank"
    capture_id = make_record_id("capture", page)
    original_id = (
        make_record_id("capture", page["original"]) if page["original"] else capture_id
    )
    request_line = f"GET /{_escape_header_value(page['target']).removeprefix('/')} HTTP/1.1\r\n".encode()
    request = (
        request_line
        + format_fields({"Host": _escape_header_value(page["host"])})
        + b"\r\n"
    )
    response_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(page["payload"]),
    }
    response = b"HTTP/1.1 200 OK\r\n" + format_fields(response_headers) + b"\r\n"
    metadata = format_fields({PAGE_ID_FIELD: page["page_id"]})

    link_headers = {"WARC-Concurrent-To": capture_id}
    capture_headers = {"WARC-Payload-Digest": f"sha1:{page['sha1']}"}
    if original_id == capture_id:
        capture_type = "response"
        response = response + page["payload"]
    else:
        capture_type = "revisit"
        capture_headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": original_id,
        }
    mime_prefix = "application/http; msgtype="
    return (
        build_record(
            "request",
            make_record_id("request", page),
            f"{mime_prefix}request",
            request,
            link_headers,
        )
        + build_record(
            capture_type,
            capture_id,
            f"{mime_prefix}response",
            response,
            capture_headers,
        )
        + build_record(
            "metadata",
            make_record_id("metadata", page),
            "application/warc-fields",
            metadata,
            link_headers,
        )
    )


def _escape_header_value(text: str) -> str:
    """Percent-encode characters that are not allowed in a header line."""
    return quote(text, safe=string.punctuation)


def _strip_last_byte(gzip_members: bytes) -> bytes:
    """Strip the trailing NUL byte, which the text writer adds back as the line separator.

    A gzip member ends with the high byte of its uncompressed size, which is always zero for a
    metadata record.
    """
    return gzip_members.removesuffix(b"\0")
