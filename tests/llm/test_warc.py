"""Tests for lossless WARC round trips and the handling of deliberately corrupted archives."""

import gzip
import hashlib
import io
import random
from datetime import UTC, datetime
from pathlib import Path

import pytest

from gatekit.llm.expected_sql import WARC_ROUND_TRIP
from gatekit.llm.queries import warc_round_trip
from gatekit.llm.warc import read_archives, resolve_revisits, write_archives
from gatekit.llm.warc_records import encode_record, read_records
from tests.llm.support import (
    arrow_table,
    documents,
    sort_rows,
    random_text,
    run_duckdb_query,
)
from tests.support import collect_tuples, values

PAGE_SCHEMA = "page_id long, url string, html string"
# Synthetic payload that mimics the end of one record and the start of the next.
FAKE_WARC_HEADERS = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00é" * 40
HTML = [
    None,
    "",
    "x" * 999,
    "x" * 999,
    "é" * 500,
    "é" * 500,
    *[FAKE_WARC_HEADERS] * 3,
    random_text(1, 400_000),
]
ROWS = [(n, f"https://example.org/{n}", html) for n, html in enumerate(HTML)]


def make_warc_record(block: bytes, **headers) -> bytes:
    return encode_record({"WARC-Type": "resource", **headers}, block)


def read(*members: bytes):
    return list(read_records(io.BufferedReader(io.BytesIO(b"".join(members)))))


def test_round_trip_report_matches_sql(spark, datasets, tmp_path):
    documents(spark, ROWS, PAGE_SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    data_dir = Path(datasets["sf0.01"])
    for folder, pages in (
        (tmp_path, arrow_table(ROWS, PAGE_SCHEMA)),
        (data_dir, data_dir / "pages.parquet"),
    ):
        actual = collect_tuples(warc_round_trip(spark, str(folder)))
        assert sort_rows(actual) == run_duckdb_query(WARC_ROUND_TRIP, pages=pages)


def test_payloads_round_trip_byte_for_byte(spark, tmp_path):
    folder = str(tmp_path / "a crawl, 100% é")
    captured_at = datetime(2026, 1, 2, 3, tzinfo=UTC)
    summary_df = write_archives(
        documents(spark, ROWS, PAGE_SCHEMA), folder, 10**9, captured_at
    )
    assert sum(values(summary_df, "records")) == len(ROWS)
    actual = collect_tuples(
        read_archives(spark, folder), "page_id", "url", "payload", "date", "error"
    )
    assert actual == [
        (n, url, (html or "").encode(), captured_at, None) for n, url, html in ROWS
    ]
    for archive in Path(folder).iterdir():
        assert gzip.decompress(archive.read_bytes()).startswith(b"WARC/1.1\r\n")
    with pytest.raises(FileExistsError):
        write_archives(documents(spark, ROWS, PAGE_SCHEMA), folder)


def test_handles_null_ids_duplicate_ids_and_malformed_urls(spark, tmp_path):
    rows = [
        (None, None, FAKE_WARC_HEADERS),
        *[(2, "a b\r\nPage-ID: 9", FAKE_WARC_HEADERS)] * 2,
    ]
    write_archives(documents(spark, rows, PAGE_SCHEMA), str(tmp_path))
    records_df = resolve_revisits(read_archives(spark, str(tmp_path)))
    assert collect_tuples(records_df, "page_id", "url", "record_type", "refers_to") == [
        (None, "about:blank", "revisit", 2),
        *[(2, "a%20b%0D%0APage-ID:%209", "response", None)] * 2,
    ]


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert write_archives(
        documents(spark, [], PAGE_SCHEMA), str(tmp_path / "new")
    ).isEmpty()
    assert resolve_revisits(read_archives(spark, str(tmp_path / "new"))).isEmpty()


def test_record_offsets_match_gzip_member_offsets():
    members = [
        make_warc_record(random.Random(size).randbytes(size)) for size in (0, 50_000, 3)
    ]
    offsets = [record.offset for record in read(*members)]
    assert offsets == [0, len(members[0]), len(members[0] + members[1])]


@pytest.mark.parametrize(
    ("old", "new", "error"),
    [
        (b"content", b"CONTENT", "block digest"),
        (b"sha1:", b"other:", "block digest"),
        (b"Length: 7", b"Length: 6", "Content-Length says"),
        (b"Length: 7", b"Length: 8", "Content-Length says"),
        (b"Length: 7", b"Length: -7", "no Content-Length"),
        (b"WARC/1.1", b"HTTP/1.1", "WARC header"),
    ],
)
def test_corrupt_record_is_reported_without_affecting_others(old, new, error):
    corrupt_member = gzip.compress(
        gzip.decompress(make_warc_record(b"content")).replace(old, new)
    )
    first, corrupt, last = read(
        make_warc_record(b"first"), corrupt_member, make_warc_record(b"last")
    )
    assert (first.payload, first.error, last.payload, last.error) == (
        b"first",
        None,
        b"last",
        None,
    )
    assert error in corrupt.error


def test_reads_very_long_headers():
    (record,) = read(make_warc_record(b"content", note="x" * 3_000_000))
    assert (len(record.headers["note"]), record.payload) == (3_000_000, b"content")


def test_reader_recovers_after_truncated_and_corrupt_members():
    member = make_warc_record(random.Random(1).randbytes(60_000))
    records = read(
        member[:9000], b"noise" * 9000, make_warc_record(b"sound"), member[:-3]
    )
    assert [(record.payload, bool(record.error)) for record in records] == [
        (None, True),
        (b"sound", False),
        (None, True),
    ]


def test_verifies_payload_digests_from_other_writers():
    headers = {
        "content-type": "application/http;\r\n msgtype=response",
        "warc-payload-digest": f"sha256:{hashlib.sha256(b'body').hexdigest()}",
    }
    members = (
        make_warc_record(b"HTTP/1.1 200 OK\r\n\r\n" + body, **headers)
        for body in (b"body", b"other")
    )
    assert [record.error for record in read(*members)] == [
        None,
        "The payload digest is wrong",
    ]
