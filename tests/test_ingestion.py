"""Test the ingestion queries against a reference implementation that reads the same inbox file by file."""

from itertools import product

import pytest

from tests import plain_inbox
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    run_queries_concurrently,
)
from tillwatch.plans import ingestion
from tillwatch.plans.facts_sql import BLACKLIST_FACT, TERMINAL_HISTORY, TRANSACTION_FACT
from tillwatch.schemas import BLACKLIST, TERMINALS, TRANSACTIONS


@pytest.fixture(params=["hostile_dir", "sample_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def result(spark, hostile_dir, sample_dir):
    common_queries = [
        ingestion.check_feed_files,
        ingestion.read_transaction_files,
        ingestion.read_terminal_workbooks,
        ingestion.read_blacklist_workbooks,
        ingestion.stage_transactions,
        ingestion.quarantine_feed_rows,
        ingestion.repair_terminal_history,
    ]
    load_queries = [
        ingestion.load_transaction_files,
        ingestion.load_terminal_files,
        ingestion.load_blacklist_files,
        ingestion.archive_loaded_files,
    ]
    return run_queries_concurrently(
        spark,
        [
            *product(load_queries, [hostile_dir]),
            *product(common_queries, [hostile_dir, sample_dir]),
        ],
    )


def read_feed_lines(folder, *feeds):
    files = plain_inbox.parse_new_files(connect_duckdb(folder))
    lines = [
        (file, line) for file in files if file.feed in feeds for line in file.lines
    ]
    assert lines
    return lines


def test_feed_file_validation(result, folder):
    files = plain_inbox.parse_new_files(connect_duckdb(folder))
    expected = [
        (file.path, file.name, file.verdict, file.missing, file.stale, file.accepted)
        for file in files
    ]
    assert {file.verdict for file in files} == {"ok", "unreadable", "missing_columns"}
    assert_same_rows(result(ingestion.check_feed_files, folder), expected)


def test_raw_transaction_fields(result, folder):
    expected = [
        (file.path, line.number, *line.raw, line.surplus)
        for file, line in read_feed_lines(folder, TRANSACTIONS)
    ]
    assert_same_rows(result(ingestion.read_transaction_files, folder), expected)


def test_terminal_workbooks(result, folder):
    expected = [
        (file.path, line.number, *line.raw, file.day, file.name)
        for file, line in read_feed_lines(folder, TERMINALS)
    ]
    assert_same_rows(result(ingestion.read_terminal_workbooks, folder), expected)


def test_blacklist_workbooks(result, folder):
    expected = [
        (
            file.path,
            line.number,
            *line.values,
            bool(line.raw[1] and not line.values[1]),
            file.day,
            file.name,
        )
        for file, line in read_feed_lines(folder, BLACKLIST)
    ]
    assert_same_rows(result(ingestion.read_blacklist_workbooks, folder), expected)


def test_staged_transactions(result, folder):
    expected = [
        (file.path, line.number, *line.values, file.day, file.name)
        for file, line in read_feed_lines(folder, TRANSACTIONS)
        if file.accepted and not line.reason
    ]
    assert_same_rows(result(ingestion.stage_transactions, folder), expected)


def test_quarantined_rows(result, folder):
    expected = [
        (file.path, line.number, file.feed.name, line.reason)
        for file, line in read_feed_lines(folder, TRANSACTIONS, TERMINALS, BLACKLIST)
        if file.accepted and line.reason
    ]
    assert len({row[-1] for row in expected}) >= 4
    assert_same_rows(result(ingestion.quarantine_feed_rows, folder), expected)


def test_transaction_load_inserts_only_new_ids(result, hostile_dir):
    connection = connect_duckdb(hostile_dir)
    plain_inbox.load_accepted_files(connection)
    new_rows_sql = (
        f"SELECT * FROM ({TRANSACTION_FACT}) ANTI JOIN earlier_fact USING (trans_id)"
    )
    assert (
        assert_matches_sql(
            result(ingestion.load_transaction_files, hostile_dir),
            connection,
            new_rows_sql,
        )
        > 0
    )


def test_terminal_load_with_empty_snapshot(result, hostile_dir):
    connection = connect_duckdb(hostile_dir)
    assert any(
        file.feed is TERMINALS and not file.lines
        for file in plain_inbox.load_accepted_files(connection)
    )
    assert_matches_sql(
        result(ingestion.load_terminal_files, hostile_dir), connection, TERMINAL_HISTORY
    )


def test_blacklist_load_flags_new_entries(result, hostile_dir):
    connection = connect_duckdb(hostile_dir)
    before = {row[:2] for row in connection.execute(BLACKLIST_FACT).fetchall()}
    plain_inbox.load_accepted_files(connection)
    after = {row[:2] for row in connection.execute(BLACKLIST_FACT).fetchall()}
    assert before < after
    assert_same_rows(
        result(ingestion.load_blacklist_files, hostile_dir),
        [(*entry, entry not in before) for entry in after],
    )


def test_repaired_history_matches_in_order_load(result, folder):
    connection = connect_duckdb(folder)
    late_files = [
        file
        for file in plain_inbox.parse_new_files(connection)
        if file.stale and file.complete
    ]
    assert late_files
    plain_inbox.load(connection, late_files)
    assert_matches_sql(
        result(ingestion.repair_terminal_history, folder), connection, TERMINAL_HISTORY
    )


def test_archive_contains_exactly_the_accepted_files(result, hostile_dir):
    connection = connect_duckdb(hostile_dir)
    accepted_paths = [
        file.path for file in plain_inbox.parse_new_files(connection) if file.accepted
    ]
    archive_sql = f"""SELECT path || '.backup' AS path, octet_length(content) AS size_bytes, sha256(content) AS sha256
                 FROM inbox_files WHERE path IN {accepted_paths}"""
    assert (
        assert_matches_sql(
            result(ingestion.archive_loaded_files, hostile_dir), connection, archive_sql
        )
        > 0
    )
