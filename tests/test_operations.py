"""Test end-to-end runs against a file-by-file reference load followed by the report SQL."""

import pytest

from tests import plain_inbox
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    snapshot_tables,
    run_queries_concurrently,
)
from tillwatch.jobs.daily import DailyRun, RunCheckpoint
from tillwatch.plans import operations, streams
from tillwatch.plans.dataset import INPUT_TABLES, RUN_TIME, Dataset
from tillwatch.plans.dimensions_sql import with_refreshed_dimensions
from tillwatch.plans.facts_sql import BLACKLIST_FACT, TERMINAL_HISTORY, TRANSACTION_FACT
from tillwatch.plans.reports_sql import FRAUD_REPORT
from tillwatch.schemas import TRANSACTIONS
from tillwatch.session import run_concurrently
from tillwatch.warehouse import tables

DERIVED_TABLE_SQL = {
    "fact_transactions": TRANSACTION_FACT,
    "fact_passport_blacklist": BLACKLIST_FACT,
    "dim_terminals_hist": TERMINAL_HISTORY,
    "rep_fraud": FRAUD_REPORT,
}


@pytest.fixture(scope="module")
def result(spark, hostile_dir, sample_dir):
    calls = [
        (operations.daily_run, sample_dir),
        (operations.first_run, hostile_dir),
        (streams.stream_inbox, hostile_dir),
        (operations.process_inbox, hostile_dir),
        (operations.resume_stopped_run, hostile_dir),
        (operations.init_warehouse, hostile_dir),
        (operations.reset_warehouse, hostile_dir),
    ]
    return run_queries_concurrently(spark, calls)


def count(connection, sql):
    return connection.execute(f"SELECT count(*) FROM ({sql})").fetchall()[0][0]


def count_input_table_rows(connection):
    return {
        table.name: count(connection, f"FROM {table.name}") for table in INPUT_TABLES
    }


def test_daily_run(result, sample_dir):
    connection = connect_duckdb(sample_dir)
    plain_inbox.load_accepted_files(connection)
    assert (
        assert_matches_sql(
            result(operations.daily_run, sample_dir),
            connection,
            with_refreshed_dimensions(FRAUD_REPORT),
        )
        > 0
    )


def test_first_run(result, hostile_dir):
    connection = connect_duckdb(hostile_dir)
    for table in INPUT_TABLES:
        connection.execute(f"DELETE FROM {table.name}")
    plain_inbox.load_accepted_files(connection)
    assert (
        assert_matches_sql(
            result(operations.first_run, hostile_dir),
            connection,
            with_refreshed_dimensions(FRAUD_REPORT),
        )
        > 0
    )


def test_inbox_stream_produces_full_report(result, hostile_dir):
    connection = connect_duckdb(hostile_dir)
    plain_inbox.load_accepted_files(connection)
    assert (
        assert_matches_sql(
            result(streams.stream_inbox, hostile_dir), connection, FRAUD_REPORT
        )
        > 0
    )


def test_process_inbox_records_load_metadata(result, hostile_dir):
    connection = connect_duckdb(hostile_dir)
    files = plain_inbox.load_accepted_files(connection)
    alerts_by_day = dict(
        connection.execute(
            f"SELECT event_dt::DATE, count(*) FROM ({FRAUD_REPORT}) GROUP BY 1"
        ).fetchall()
    )
    existing_loads_sql = "SELECT source_name, filename, file_dt, processed_at, status, NULL, NULL, NULL FROM meta_load_files"
    expected = set(connection.execute(existing_loads_sql).fetchall())
    for file in files:
        staged_count = sum(
            len(other.staged) for other in files if other.name == file.name
        )
        watermark = max(other.day for other in files if other.feed is file.feed)
        alert_count = (
            alerts_by_day.get(file.day, 0) if file.feed is TRANSACTIONS else None
        )
        expected.add(
            (
                file.feed.name,
                file.name,
                file.day,
                RUN_TIME,
                "DONE",
                staged_count,
                watermark,
                alert_count,
            )
        )
    assert_same_rows(result(operations.process_inbox, hostile_dir), expected)


def test_resumed_run_matches_uninterrupted_row_counts(result, hostile_dir):
    connection = connect_duckdb(hostile_dir)
    files = [file for file in plain_inbox.parse_new_files(connection) if file.accepted]
    filenames = sorted({file.name for file in files})
    expected = {
        "meta_load_files": count(connection, "FROM meta_load_files") + len(filenames),
        "meta_last_dates": 3,
    }
    for feed, table in tables.STAGING_TABLES.items():
        retained_count = count(
            connection, f"FROM {table.name} WHERE filename NOT IN {filenames}"
        )
        expected[table.name] = retained_count + sum(
            len(file.staged) for file in files if file.feed is feed
        )
    plain_inbox.load(connection, files)
    sql_by_table = DERIVED_TABLE_SQL | {
        table.name: f"FROM {table.name}" for table in tables.DIMENSION_TABLES.values()
    }
    expected |= {
        name: count(connection, with_refreshed_dimensions(sql))
        for name, sql in sql_by_table.items()
    }
    assert dict(result(operations.resume_stopped_run, hostile_dir)) == expected


def test_resumed_run_matches_uninterrupted_table_contents(spark, hostile_dir):
    def run_and_snapshot(*checkpoints):
        dataset = Dataset(spark, hostile_dir)
        warehouse = dataset.full_warehouse()
        for checkpoint in checkpoints:
            DailyRun(
                warehouse, RUN_TIME, dataset.sources, dataset.inbox, days_per_write=3
            ).run(until=checkpoint)
        DailyRun(warehouse, RUN_TIME, dataset.sources, dataset.inbox).run()
        return snapshot_tables(warehouse, tables.ALL_TABLES)

    uninterrupted, resumed = run_concurrently(
        spark,
        [
            run_and_snapshot,
            lambda: run_and_snapshot(RunCheckpoint.MERGED, RunCheckpoint.REPORTED),
        ],
    )
    assert [
        name for name in uninterrupted if uninterrupted[name] != resumed[name]
    ] == []


def test_init_warehouse_is_idempotent(result, hostile_dir):
    input_counts = count_input_table_rows(connect_duckdb(hostile_dir))
    expected = [
        (table.name, table.layer, "table", input_counts.get(table.name, 0))
        for table in tables.CORE_TABLES
    ]
    assert len(expected) == 12
    assert_same_rows(
        result(operations.init_warehouse, hostile_dir),
        [*expected, ("v_term_current", "dwh", "view", 0)],
    )


def test_reset_truncates_all_tables(result, hostile_dir):
    connection = connect_duckdb(hostile_dir)
    counts_before = count_input_table_rows(connection) | {
        name: count(connection, sql) for name, sql in DERIVED_TABLE_SQL.items()
    }
    expected = [
        (table.name, counts_before.get(table.name, 0), 0)
        for table in tables.CORE_TABLES
    ]
    assert_same_rows(result(operations.reset_warehouse, hostile_dir), expected)
