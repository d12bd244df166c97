"""Tests of WARC round trips and capture assembly. All pages and crawls are synthetic."""

import base64
import gzip
import hashlib

import pytest

from kitsplit.llm import warc, warc_format
from kitsplit.llm.captures import assemble_captures
from kitsplit.llm.queries import PAGE_REVISITS_SQL, archived_pages
from tests.compare import assert_same_rows, run_sql
from tests.llm.made_up import generate_text, table, with_conflicting_columns

SCHEMA = "page_id long, url string, html string"
PAGES = [
    (7, "https://example.org/a?b=c", "<p>same</p>"),
    (3, "https://example.org/ü b\r\nWARC-Type: forged", "<p>same</p>"),
    (9, None, "<p>same</p>"),
    (4, "", None),
    (5, "https://example.org", ""),
    (6, "https://example.org/6", "\r\n\r\nWARC/1.1\r\nContent-Length: 9\r\n\r\n\x00é"),
    (8, "https://example.org/8", generate_text(0, 200_000)),
]


def record(record_type: str, record_id: str | None, *concurrent_to: str) -> bytes:
    """Build a record as another crawler might write it: uncompressed, with lowercase header names."""
    headers = [
        f"warc-type: {record_type}",
        *[f"warc-concurrent-to: {linked_id}" for linked_id in concurrent_to],
    ]
    headers += [f"warc-record-id: {record_id}"] * bool(record_id)
    return "\r\n".join(
        ["WARC/1.0", *headers, "content-length: 2", "", "ok", "", ""]
    ).encode()


def test_pages_round_trip_as_captures(spark, tmp_path):
    rows = [*PAGES, PAGES[0], (None, "https://example.org/none", "<p>same</p>")]
    archive_dir = tmp_path / "archives"
    pages_df = with_conflicting_columns(
        table(spark, rows, SCHEMA), "payload", "content"
    )
    warc.write_archives(pages_df, str(archive_dir))
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in archive_dir.glob("part-*")
    )
    assert decompressed.count(b"\r\nWARC-Type: ") == 3 * len(rows)

    captures = assemble_captures(warc.read_records(spark, str(archive_dir))).collect()
    captures_by_page = {row.metadata[0].fields.get("page-id"): row for row in captures}
    assert len(captures_by_page) == len(captures) == len(PAGES) + 1
    for page_id, _, html in rows:
        capture = captures_by_page[page_id and str(page_id)]
        assert (capture.original or capture.response).payload == (html or "").encode()
        assert capture.response.record_type == (
            "revisit" if page_id in (5, 7, 9) else "response"
        )
        assert [request.target_uri for request in capture.requests] == [
            capture.response.target_uri
        ]
    assert captures_by_page["7"].requests[0].first_line == "GET /a?b=c HTTP/1.1"
    assert captures_by_page["7"].original.record_id == captures_by_page["3"].capture_id


def test_archived_pages_matches_reference_sql(spark, tmp_path):
    table(spark, PAGES, SCHEMA).write.parquet(str(tmp_path / "pages.parquet"))
    result_df = archived_pages(spark, tmp_path)
    assert_same_rows(result_df, run_sql(PAGE_REVISITS_SQL, tmp_path), partial=True)
    assert {
        row.page_id: base64.b32decode(row.payload_digest) for row in result_df.collect()
    } == {
        page_id: hashlib.sha1((html or "").encode()).digest()
        for page_id, _, html in PAGES
    }


def test_resolves_record_links_in_both_directions_and_across_files(spark, tmp_path):
    first_file_records = [
        record("warcinfo", "<info>"),
        record("response", "<a>", "<a-request>", "<missing>"),
        record("request", "<b-request>", "<b>"),
        record("metadata", "<shared>", "<b>", "<a>"),
        record("request", "<orphan>", "<lost>"),
        record("response", None),
    ]
    second_file_records = [
        record("request", "<a-request>"),
        record("response", "<b>"),
        record("response", "<b>"),
        record("metadata", "<b-note>", "<b-request>"),
        record("response", "<busy>"),
        *[record("metadata", f"<note-{i}>", "<busy>") for i in range(40)],
    ]
    (tmp_path / "first.warc").write_bytes(b"".join(first_file_records))
    (tmp_path / "second.warc.gz").write_bytes(
        gzip.compress(b"".join(second_file_records))
    )
    records_df = with_conflicting_columns(
        warc.read_records(spark, str(tmp_path)), "id", "record"
    )
    captures = (
        assemble_captures(records_df, records_per_row=10)
        .orderBy("capture_id")
        .collect()
    )

    hot_key_rows = [row for row in captures if row.capture_id == "<busy>"]
    assert (
        len(hot_key_rows) == 5 and sum(len(row.metadata) for row in hot_key_rows) == 40
    )
    assert [
        (
            bool(row.response),
            [linked.record_id for linked in row.requests + row.metadata],
        )
        for row in captures
        if row not in hot_key_rows
    ] == [
        (True, ["<a-request>", "<shared>"]),
        (True, ["<b-request>", "<b-note>"]),
        (False, ["<orphan>"]),
        (True, []),
    ]


def test_empty_input_returns_no_captures(spark, tmp_path):
    warc.write_archives(table(spark, [], SCHEMA), str(tmp_path / "archives"))
    assert (
        assemble_captures(
            warc.read_records(spark, str(tmp_path / "archives"))
        ).collect()
        == []
    )


def test_corrupt_archive_raises_error():
    valid_record = record("response", "<a>")
    truncated = [valid_record[:-5], gzip.compress(valid_record)[:-9]]
    for corrupt_archive in (
        *truncated,
        b"<html>",
        valid_record.replace(b": 2", b": x"),
    ):
        with pytest.raises(warc_format.CorruptArchiveError):
            list(warc_format.parse_records(corrupt_archive))
