import gzip
import hashlib
import random
from datetime import UTC, datetime
from pathlib import Path

import pytest

from catalog_press.llm.warc import (
    coalesce_ranges,
    read_index,
    read_records,
    resolve_revisits,
    write_warc,
)
from catalog_press.llm.warc_records import RESPONSE, Record, decode, encode, record_id
from tests.llm.corpora import generate_text, table, with_extra_columns
from tests.support import to_sorted_tuples

PAGE_SCHEMA = "page_id long, url string, html string"
NOON = datetime(2024, 1, 2, 12, tzinfo=UTC)


def test_pages_round_trip_byte_for_byte(spark, either_route, tmp_path):
    rng = random.Random(0)
    # This synthetic payload looks like a WARC record but must not be parsed as one.
    warc_like_payload = "\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    texts = [
        None,
        "",
        "é" * 500,
        "é" * 500,
        "x" * 999,
        "x" * 999,
        warc_like_payload,
        "é" * 500,
        "\x00文字",
    ]
    texts += ["ab" * 6_000_000, *(generate_text(rng, 200) for _ in range(40))]
    pages = [
        (page_id, f"https://example.com/{page_id}?q=a%20b", text)
        for page_id, text in enumerate(texts)
    ]
    index_df = write_warc(
        table(spark, PAGE_SCHEMA, pages).coalesce(2),
        str(tmp_path / "a crawl"),
        archive_bytes=5000,
    )
    records = (
        resolve_revisits(read_records(index_df), "payload").orderBy("page_id").collect()
    )

    assert [(row.page_id, row.url, row.payload.decode()) for row in records] == [
        (*p[:2], p[2] or "") for p in pages
    ]
    assert all(
        row.payload_digest == hashlib.sha1(row.payload).hexdigest() for row in records
    )
    assert [
        (row.page_id, row.refers_to) for row in records if row.record_type == "revisit"
    ] == [(2, 7), (3, 7)]
    assert index_df.select("archive").distinct().count() > 4


def test_archive_is_valid_warc_and_fully_indexed(spark, tmp_path):
    pages_df = table(
        spark,
        PAGE_SCHEMA,
        [(1, "http://example.com/", "<p>"), (2, "http://example.com/b", "")],
    ).coalesce(1)
    first, second = (
        write_warc(pages_df, str(tmp_path), NOON).orderBy("offset").collect()
    )
    content = Path(first.archive.removeprefix("file:")).read_bytes()
    assert (first.offset, second.offset, second.offset + second.length) == (
        0,
        first.length,
        len(content),
    )
    warc_header, http_header, payload, trailer = (
        gzip.decompress(content[: first.length]).decode().split("\r\n\r\n")
    )
    assert warc_header.startswith(
        "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:"
    )
    assert (
        "WARC-Date: 2024-01-02T12:00:00Z\r\nWARC-Target-URI: http://example.com/\r\n"
        in warc_header
    )
    assert warc_header.endswith(
        f"Content-Length: {len(http_header) + 4 + len(payload)}"
    )
    assert (http_header.split("\r\n")[0], payload, trailer) == (
        "HTTP/1.1 200 OK",
        "<p>",
        "",
    )


def test_reads_only_selected_records(spark, tmp_path):
    pages_df = table(
        spark,
        PAGE_SCHEMA,
        [
            (page_id, f"http://example.com/{page_id}", f"page {page_id}")
            for page_id in range(9)
        ],
    )
    for row in (
        write_warc(pages_df.coalesce(1), str(tmp_path))
        .filter("page_id % 3 != 0")
        .collect()
    ):
        with open(row.archive.removeprefix("file:"), "r+b") as archive:
            archive.seek(row.offset)
            archive.write(bytes(row.length))
    records_df = read_records(
        read_index(spark, str(tmp_path)).filter("url RLIKE '[036]$'")
    )
    assert to_sorted_tuples(records_df.select("payload")) == [
        (b"page 0",),
        (b"page 3",),
        (b"page 6",),
    ]


def test_coalesces_nearby_ranges_up_to_max_read_size():
    byte_ranges = [(0, 10), (10, 5), (20, 5), (31, 9), (40, 2**24), (40 + 2**24, 1)]
    assert list(coalesce_ranges(byte_ranges, max_gap=5)) == [
        byte_ranges[:3],
        byte_ranges[3:4],
        byte_ranges[4:5],
        byte_ranges[5:],
    ]
    assert list(coalesce_ranges([], max_gap=5)) == []


def test_decode_rejects_corrupt_records():
    digest = hashlib.sha1(b"text").hexdigest()
    record = Record(1, None, RESPONSE, record_id(1, digest), None, digest, b"text")
    uncompressed = gzip.decompress(encode(record, 4, "2024-01-02T12:00:00Z"))
    assert decode(gzip.compress(uncompressed)) == record
    # Deliberately corrupt the record by altering its payload or truncating it.
    for corrupted in (
        uncompressed.replace(b"\r\ntext", b"\r\nnext"),
        uncompressed[:-3],
    ):
        with pytest.raises(ValueError):
            decode(gzip.compress(corrupted))


def test_handles_edge_case_rows_and_extra_columns(spark, tmp_path):
    html = "x" * 1000
    rows = [
        (None, None, html),
        (5, "http://a/ b\r\nX: é", html),
        (5, "", html),
        (1, "u", html),
        (1, "u", html),
    ]
    pages_df = with_extra_columns(
        table(spark, PAGE_SCHEMA, rows), "payload", "response_page"
    )
    records_df = resolve_revisits(
        read_records(write_warc(pages_df, str(tmp_path))), "payload"
    )
    assert to_sorted_tuples(
        records_df.selectExpr(
            "page_id", "url", "record_type", "refers_to", "length(payload)"
        )
    ) == [
        *[(1, "u", "revisit", 5, 1000)] * 2,
        (5, "", "response", None, 1000),
        (5, "http://a/%20b%0D%0AX:%20%C3%A9", "response", None, 1000),
        (None, None, "revisit", 5, 1000),
    ]


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert (
        read_records(write_warc(table(spark, PAGE_SCHEMA, []), str(tmp_path))).collect()
        == []
    )
    assert list((tmp_path / "archives").iterdir()) == []
