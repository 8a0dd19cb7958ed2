import gzip
from datetime import datetime
from random import Random

import pytest

from tests.helpers import assert_matches_sql, assert_same_rows, create_df
from tests.llm.corpus import (
    TABLES,
    connect_duckdb,
    prose,
    read_rows,
    with_conflicting_columns,
    write_corpus,
)
from tillwatch.llm import queries, queries_sql
from tillwatch.llm.warc import (
    read_archives,
    read_records,
    resolve_revisits,
    write_archives,
)

NOON = datetime(2024, 3, 1, 12)
FRAMING_LIKE_PAYLOAD = "é\r\n0\r\n\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\0" * 30

EDGE_CASE_PAGES = [
    (9000, None, None),
    (9001, "http://example.org/a b\r\nWARC-Type: revisit", ""),
    *[(9010 + i, "http://example.org/small", "x" * 999) for i in range(2)],
    *[(9020 + i, "http://example.org/just-enough", "é" * 500) for i in range(3)],
    (None, "http://example.org/nameless", "é" * 500),
    *[(9030, "http://example.org/twice", FRAMING_LIKE_PAYLOAD)] * 2,
    (-1, "http://example.org/lower", FRAMING_LIKE_PAYLOAD),
    (9040, "http://example.org/long", prose(Random(1), 60_000)),
]


def test_round_trip_report_matches_reference_sql(spark, sample_dir, tmp_path):
    corpus_dir = write_corpus(
        tmp_path, pages=read_rows(sample_dir, "pages") + EDGE_CASE_PAGES
    )
    report = queries.archive_round_trip(spark, corpus_dir)
    assert (
        assert_matches_sql(
            report, connect_duckdb(corpus_dir), queries_sql.ARCHIVED_PAGES
        )
        > 0
    )


def test_payloads_round_trip_with_small_chunks_and_segments(spark, tmp_path):
    pages = with_conflicting_columns(create_df(spark, EDGE_CASE_PAGES, TABLES["pages"]))
    archive_dir = str(tmp_path / "web archives")
    assert (
        write_archives(pages, archive_dir, NOON, segment_bytes=97, chunk_bytes=13) > 1
    )
    assert (
        read_records(spark, archive_dir).filter("record_type = 'continuation'").count()
        > 1000
    )
    restored_df = resolve_revisits(read_archives(spark, archive_dir)).selectExpr(
        "page_id", "string(payload)", "problem"
    )
    assert_same_rows(
        restored_df,
        [(page_id, html or "", None) for page_id, _, html in EDGE_CASE_PAGES],
    )
    with pytest.raises(FileExistsError):
        write_archives(pages, archive_dir, NOON)


def build_warc_record(record_id, block, segment_number=None, total_length=None):
    if segment_number and segment_number > 1:
        headers = [
            "warc-type: continuation",
            f"WARC-Record-ID: <{record_id}{segment_number}>",
            f"WARC-Segment-Origin-ID: <{record_id}>",
        ]
    else:
        headers = [
            "WARC-Type:response",
            f"WARC-Record-ID:\r\n <{record_id}>",
            "Content-Type: application/http",
        ]
    headers += [f"WARC-Segment-Number: {segment_number}"] * bool(segment_number) + [
        f"WARC-Segment-Total-Length: {total_length}"
    ] * bool(total_length)
    return (
        "\r\n".join(
            ["WARC/1.0", *headers, f"Content-Length: {len(block)}", "", ""]
        ).encode()
        + block
        + b"\r\n\r\n"
    )


def test_reassembles_segments_across_files_and_reports_corrupt_records(spark, tmp_path):
    http_headers = b"HTTP/1.1 200 OK\r\ntransfer-encoding: Chunked\r\nServer: x\r\n\r\n"
    message = (
        http_headers
        + b"5;note=1\r\nhello\r\nA\r\n, archives\r\n0\r\nTrailer: t\r\n\r\n"
    )
    first = message[:30]
    second = message[30:75]
    third = message[75:]
    total_length = len(message)
    uncompressed_records = [
        build_warc_record("whole", third, 3, total_length),
        *(
            build_warc_record(record_id, first, 1)
            for record_id in ("whole", "gap", "endless", "short")
        ),
        build_warc_record("plain", b"HTTP/1.0 200 OK\n\n0\r\nbody"),
        build_warc_record("torn", http_headers + b"9\r\nhello\r\n0\r\n\r\n"),
    ]
    gzip_records = [
        *(
            build_warc_record(record_id, second, 2)
            for record_id in ("whole", "whole", "endless", "headless")
        ),
        *(
            build_warc_record(record_id, third, 3, total_length)
            for record_id in ("gap", "headless")
        ),
        build_warc_record("short", second, 2, total_length),
    ]
    (tmp_path / "one.warc").write_bytes(b"".join(uncompressed_records))
    (tmp_path / "other.warc.gz").write_bytes(
        b"".join(map(gzip.compress, gzip_records))
        + gzip.compress(uncompressed_records[-1])[:-30]
    )
    actual_df = read_archives(spark, str(tmp_path)).selectExpr(
        "record_id", "string(payload)", "split(problem, ':')[0]"
    )
    assert_same_rows(
        actual_df,
        [
            ("<whole>", "hello, archives", None),
            ("<plain>", "0\r\nbody", None),
            ("<torn>", None, "bad_framing"),
            ("<gap>", None, "missing_segment"),
            ("<endless>", None, "missing_segment"),
            ("<headless>", None, "missing_segment"),
            ("<short>", None, "wrong_length"),
            (None, None, "unreadable"),
        ],
    )


def test_empty_table_produces_no_archive(spark, tmp_path):
    assert queries.archive_round_trip(spark, write_corpus(tmp_path)).isEmpty()
