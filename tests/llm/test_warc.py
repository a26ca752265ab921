"""Tests for reading and writing WARC archives. All pages and corrupt records are synthetic."""

import gzip
import zlib

import pytest

from sensorweave.llm import warc
from sensorweave.llm.warc_format import (
    build_chunked_response,
    parse_records,
    build_record,
    parse_response_payload,
    build_segmented_records,
)
from sensorweave.workspace import materialize
from tests.building import table
from tests.comparing import to_tuples, sorted_rows
from tests.llm.corpus import generate_text, with_clashing_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"
BINARY_PAYLOAD = bytes(range(256)) * 3


def _make_segments(name: str, payload: bytes = BINARY_PAYLOAD) -> list[bytes]:
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": name,
        "WARC-Date": "2025",
        "WARC-Target-URI": "urn:page",
    }
    return list(
        build_segmented_records(headers, build_chunked_response(payload, 100), 250)
    )


def test_pages_round_trip(splitting_spark, tmp_path):
    duplicate_html = generate_text(1, 40)
    long_html = generate_text(2, 30_000)
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n0\r\n\r\n\0"
    pages = [
        (7, "http://a.example/7", duplicate_html),
        (3, "http://a.example/3", duplicate_html),
        (3, "http://a.example/3", duplicate_html),
        (None, None, duplicate_html),
        (4, "http://a.example/line\r\nbreak", long_html),
        (5, "http://a.example/5", None),
        (6, "http://a.example/6", ""),
        (8, "http://a.example/8", "é" * 50),
        (9, "http://a.example/9", "é" * 50),
        (10, "http://a.example/10", "x" * 99),
        (11, "http://a.example/11", "x" * 99),
        (-12, "http://a.example/12", warc_like_html),
    ]
    archive_dir = str(tmp_path / "archive")
    pages_df = with_clashing_columns(table(splitting_spark, PAGE_SCHEMA, pages))
    warc.write_archives(
        pages_df, archive_dir, segment_bytes=200, chunk_bytes=33, records_per_file=100
    )
    captures_df = warc.resolve_revisits(
        materialize(warc.read_captures(splitting_spark, archive_dir), "captures")
    )
    revisit_targets = {7: 3, None: 3, 9: 8}
    expected = [
        (
            page_id,
            (html or "").encode(),
            "revisit" if page_id in revisit_targets else "response",
            revisit_targets.get(page_id),
        )
        for page_id, _, html in pages
    ]
    actual = to_tuples(
        captures_df.where("status = 'ok'").select(
            "page_id", "payload", "record_type", "refers_to"
        )
    )
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert to_tuples(captures_df.where("n_segments > 1000").select("url")) == [
        ("http://a.example/line%0D%0Abreak",)
    ]


def test_each_record_is_a_separate_gzip_member(spark, tmp_path):
    pages_df = table(
        spark,
        PAGE_SCHEMA,
        [(page_id, "urn:page", generate_text(page_id, 5)) for page_id in range(3)],
    ).coalesce(1)
    warc.write_archives(pages_df, str(tmp_path / "archive"))
    remaining = b"".join(
        path.read_bytes() for path in tmp_path.glob("archive/part-*.warc.gz")
    )
    records = []
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        records.append(decompressor.decompress(remaining))
        remaining = decompressor.unused_data
    assert len(records) == 3
    assert all(
        record.startswith(b"WARC/1.1\r\n") and record.endswith(b"0\r\n\r\n\r\n\r\n")
        for record in records
    )


def test_reads_record_larger_than_16_mib(spark, tmp_path):
    archive_dir = str(tmp_path / "archive")
    warc.write_archives(
        table(spark, PAGE_SCHEMA, [(1, "urn:page", "x" * 17_000_000)]),
        archive_dir,
        segment_bytes=1 << 30,
    )
    assert to_tuples(
        warc.read_captures(spark, archive_dir).selectExpr(
            "length(payload)", "n_segments"
        )
    ) == [(17_000_000, 1)]


def test_empty_input_returns_no_captures(spark, tmp_path):
    warc.write_archives(table(spark, PAGE_SCHEMA, []), str(tmp_path / "archive"))
    assert warc.read_captures(spark, str(tmp_path / "archive")).count() == 0


def test_segments_are_reassembled_and_validated(spark, tmp_path):
    record_ids = ["scattered", "gap", "tailless", "orphan", "conflict", "short"]
    out_of_order, missing_middle, missing_last, orphan, conflicting, bad_length = map(
        _make_segments, record_ids
    )
    del missing_middle[1], missing_last[-1], orphan[0]
    conflicting.append(_make_segments("conflict", BINARY_PAYLOAD[::-1])[1])
    bad_length[-1] = bad_length[-1].replace(b"Total-Length: ", b"Total-Length: 1")
    bad_framing = build_record(
        {"WARC-Type": "response", "WARC-Record-ID": "unframed"},
        build_chunked_response(BINARY_PAYLOAD, 100)[:-9],
    )
    truncated = build_record(
        {"WARC-Type": "response", "WARC-Record-ID": "cut off"}, BINARY_PAYLOAD
    )[:-50]
    plain_records = [
        *out_of_order[:0:-1],
        *missing_middle,
        *missing_last,
        b"noise\n",
        *orphan,
        _make_segments("alone")[0],
        truncated,
    ]
    gzip_records = [
        *conflicting,
        out_of_order[1],
        out_of_order[0],
        *bad_length,
        bad_framing,
    ]
    (tmp_path / "a.warc").write_bytes(b"".join(plain_records))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(b"".join(gzip_records)))
    assert sorted_rows(
        warc.read_captures(spark, str(tmp_path)).select(
            "record_id", "status", "payload"
        )
    ) == [
        ("alone", "bad_sequence", None),
        ("conflict", "bad_sequence", None),
        ("cut off", "truncated", None),
        ("gap", "bad_sequence", None),
        ("orphan", "orphan", None),
        ("scattered", "ok", BINARY_PAYLOAD),
        ("short", "bad_length", None),
        ("tailless", "bad_sequence", None),
        ("unframed", "bad_framing", None),
    ]


@pytest.mark.parametrize(
    ("rest", "payload"),
    [
        (b"Content-Length: 4\r\n\r\n2\r\nx", b"2\r\nx"),
        (
            b"transfer-encoding: Chunked\r\n\r\n2;n=v\r\nab\r\nA\r\n0123456789\r\n0\r\nAge: 0\r\n\r\n",
            b"ab0123456789",
        ),
        (b"Transfer-Encoding: chunked\r\n\r\n0\r\n\r\n", b""),
        (b"Transfer-Encoding: chunked\r\n\r\n3\r\nab\r\n0\r\n\r\n", None),
        (b"Transfer-Encoding: chunked\r\n\r\nzz\r\nab\r\n0\r\n\r\n", None),
        (b"Transfer-Encoding: chunked\r\n\r\n2\r\nab\r\n", None),
        (b"Server: none", None),
    ],
)
def test_chunked_framing(rest, payload):
    assert parse_response_payload(b"HTTP/1.1 200 OK\r\n" + rest) == payload


def test_record_parsing_is_independent_of_read_size():
    archive = b"".join(_make_segments("page"))
    assert list(
        parse_records(archive[offset : offset + 1] for offset in range(len(archive)))
    ) == list(parse_records([archive]))
