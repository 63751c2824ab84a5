import gzip
import zlib
from collections import Counter
from hashlib import sha1

import pytest
from pyspark.errors import PythonException

from riskflow.llm import queries, warc
from riskflow.llm.warc_records import format_record
from tests.llm.corpora import EDGE_CASE_TEXTS, count_rows_by, table
from tests.support import assert_matches_sql, collect_records

LARGE, SMALL = "é" * 500, "x" * 999
COLUMNS = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def round_trip(spark, data_dir, rows):
    table(spark, "pages", rows).write.parquet(str(data_dir / "pages.parquet"))
    return count_rows_by(queries.archive_round_trip(spark, str(data_dir)), *COLUMNS)


def make_warc_record(record_type, record_id, *concurrent_to, block=b""):
    concurrent_header = "\r\nWARC-Concurrent-To: ".join(concurrent_to) or None
    headers = {
        "WARC-Type": record_type,
        "warc-record-id": record_id,
        "WARC-Concurrent-To": concurrent_header,
    }
    return format_record(headers, block)


def test_duplicate_large_payloads_become_revisits_of_max_page_id(
    spark, tmp_path, either_join
):
    cases = [
        (1, LARGE, 9),
        (9, LARGE, None),
        (9, LARGE, None),
        (4, LARGE, 9),
        (4, LARGE, 9),
    ]
    cases += [(None, LARGE, 9), (2, SMALL, None), (3, SMALL, None), (5, None, None)]
    cases += [(1, LARGE + "!", None)]
    actual = round_trip(
        spark,
        tmp_path,
        [(page_id, f"http://a/{page_id}", html) for page_id, html, _ in cases],
    )
    payloads = [
        (page_id, (html or "").encode(), refers_to)
        for page_id, html, refers_to in cases
    ]
    assert actual == Counter(
        (
            page_id,
            len(payload),
            sha1(payload).hexdigest(),
            "revisit" if refers_to else "response",
            refers_to,
        )
        for page_id, payload, refers_to in payloads
    )


def test_handles_empty_input(spark, tmp_path):
    assert not round_trip(spark, tmp_path, [])


def test_round_trip_preserves_payloads_and_nests_requests(spark, tmp_path):
    # Embed line breaks and record markers to check that they are not parsed as WARC structure.
    htmls = [*EDGE_CASE_TEXTS, "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n"]
    urls = [None, "http://A.com/a b?q=ü#top", "http://a\r\nWARC-Type: revisit"]
    rows = [(page_id, urls[page_id % 3], html) for page_id, html in enumerate(htmls)]
    warc.write_archives(table(spark, "pages", rows), str(tmp_path / "out"))
    captures_df = warc.assemble_captures(
        warc.read_records(spark, str(tmp_path / "out"))
    )
    actual = collect_records(
        captures_df.orderBy(warc.get_metadata_field(warc.PAGE_ID_FIELD))
    )
    assert [row["payload"].decode() for row in actual] == [html or "" for html in htmls]
    assert {(len(row["requests"]), len(row["metadata"])) for row in actual} == {(1, 1)}
    assert actual[0]["target_uri"] == "about:blank"
    assert actual[1]["requests"][0]["start_line"] == "GET /a%20b?q=%C3%BC HTTP/1.1"
    assert actual[1]["requests"][0]["fields"] == [{"name": "Host", "value": "a.com"}]

    gzip_members = []
    for path in (tmp_path / "out").glob("part-*"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(wbits=31)
            gzip_members.append(decompressor.decompress(remaining))
            assert decompressor.eof
            remaining = decompressor.unused_data
    assert len(gzip_members) == 3 * len(rows)
    assert all(
        member.startswith(b"WARC/1.1\r\n") and member.endswith(b"\r\n\r\n")
        for member in gzip_members
    )


def test_records_are_joined_in_either_direction_across_archives(spark, tmp_path):
    first = (
        make_warc_record("warcinfo", "i")
        + make_warc_record("request", "q1")
        + make_warc_record("response", "r2")
    )
    first += make_warc_record("metadata", "m3", "q2") + make_warc_record(
        "metadata", "lost", "nowhere"
    )
    second = (
        make_warc_record("response", "r1", "q1")
        + make_warc_record("metadata", "m1", "r1", "q1") * 2
    )
    second += make_warc_record("request", "q2", "r2") + make_warc_record(
        "metadata", "m2", "r2"
    )
    second += make_warc_record("resource", "r3")
    (tmp_path / "first.warc.gz").write_bytes(first)
    (tmp_path / "second.warc").write_bytes(gzip.decompress(second))
    actual = collect_records(
        warc.assemble_captures(warc.read_records(spark, str(tmp_path)))
    )
    assert len(actual) == 3
    related_record_ids = {
        row["record_id"]: [
            record["record_id"] for record in row["requests"] + row["metadata"]
        ]
        for row in actual
    }
    assert related_record_ids == {
        "r1": ["q1", "m1"],
        "r2": ["q2", "m2", "m3"],
        "r3": [],
    }


def test_corrupt_archive_error_includes_file_name(spark, tmp_path):
    # Deliberately truncate the archive.
    archive_bytes = gzip.decompress(make_warc_record("response", "r", block=b"x" * 100))
    (tmp_path / "short.warc").write_bytes(archive_bytes[:-50])
    with pytest.raises(PythonException, match="damaged archive .*short.warc"):
        warc.read_records(spark, str(tmp_path)).collect()


def test_query_matches_reference_sql(spark, sample_dir):
    actual_df = queries.archive_round_trip(spark, sample_dir)
    assert_matches_sql(actual_df, sample_dir, queries.ARCHIVED_PAYLOADS_SQL)
