"""Tests for warehouse tables under reruns, write failures and restarts."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_same_rows,
    march_datetime,
    bag,
    create_df,
    inbox,
    march_date,
    build_sheet_xml,
    build_workbook,
)
from tillwatch.jobs import maintenance, merging
from tillwatch.jobs.dimensions import land_sources, refresh_dimensions
from tillwatch.jobs.loading import InboxLoad
from tillwatch.jobs.reporting import write_report
from tillwatch.plans.dataset import Dataset
from tillwatch.schemas import CARDS, CLIENTS, TERMINALS, TRANSACTIONS
from tillwatch.warehouse import Warehouse, tables

NOW = datetime(2024, 4, 2, 6)


def create_alerts_df(spark, event_type, *days):
    return create_df(
        spark,
        [(march_datetime("12:00", day), None, None, None, event_type) for day in days],
        tables.REPORT.columns,
    )


def read_stored_alerts(warehouse):
    return sorted(
        (row.event_dt.day, row.event_type)
        for row in warehouse.rows(tables.REPORT).collect()
    )


def snapshot(spark, day, *terminals):
    rows = [
        (terminal, "POS", city, None, march_date(day), "file")
        for terminal, city in terminals
    ]
    return create_df(spark, rows, tables.STAGING_TABLES[TERMINALS].columns)


def build_transaction_file(*lines):
    return "\n".join([";".join(TRANSACTIONS.columns), *lines]).encode()


def test_partition_overwrite_drops_emptied_days_and_preserves_others(spark, warehouse):
    write_report(warehouse, create_alerts_df(spark, "old", 1, 2, 3, 3, 4))
    write_report(
        warehouse,
        create_alerts_df(spark, "new", 1, 5),
        [march_date(1), march_date(2), march_date(5), march_date(6)],
    )
    assert read_stored_alerts(warehouse) == [
        (1, "new"),
        (3, "old"),
        (3, "old"),
        (4, "old"),
        (5, "new"),
    ]
    write_report(warehouse, create_alerts_df(spark, "new"), [march_date(3)])
    assert warehouse.days(tables.REPORT) == [
        march_date(1),
        march_date(4),
        march_date(5),
    ]


def test_failed_write_leaves_table_unchanged(spark, warehouse):
    write_report(warehouse, create_alerts_df(spark, "old", 1, 2))
    failing_df = warehouse.rows(tables.REPORT).withColumn(
        "event_type", F.expr("IF(day(event_dt) = 2, raise_error('lost'), 'new')")
    )
    with pytest.raises(Exception, match="lost"):
        write_report(warehouse, failing_df)
    assert read_stored_alerts(warehouse) == [(1, "old"), (2, "old")]


def test_new_catalog_reads_existing_data(spark, warehouse):
    write_report(warehouse, create_alerts_df(spark, "kept", 1, 2))
    assert read_stored_alerts(
        Warehouse(spark, warehouse.root, "reattached").create()
    ) == [(1, "kept"), (2, "kept")]


def test_create_rejects_name_used_by_another_warehouse(spark, warehouse, tmp_path):
    with pytest.raises(ValueError, match="another warehouse"):
        Warehouse(spark, str(tmp_path / "elsewhere"), warehouse.name).create()


def test_reset_is_idempotent_and_allows_reload(spark, warehouse):
    staged_df = create_df(
        spark,
        [("1", march_datetime("10:00")), ("2", None), (None, march_datetime("10:00"))],
        tables.STAGING_TABLES[TRANSACTIONS].columns,
    )
    merging.merge_transactions(warehouse, staged_df)
    maintenance.reset(warehouse)
    maintenance.reset(warehouse)
    assert warehouse.create().read(tables.TRANSACTION_FACT).isEmpty()
    merging.merge_transactions(warehouse, staged_df)
    assert_same_rows(
        warehouse.read(tables.TRANSACTION_FACT).select("trans_id", "event_day"),
        [("1", march_date(10)), ("2", None)],
    )
    assert [row.reason for row in warehouse.read(tables.MERGE_REJECTS).collect()] == [
        "missing_key"
    ]


@pytest.mark.parametrize("lost", [tables.TRANSACTION_FACT, tables.TRANSACTION_IDS])
def test_merge_can_be_retried_after_fact_or_index_write_fails(
    spark, warehouse, monkeypatch, lost
):
    def create_staged_df(*ids):
        return create_df(
            spark,
            [(trans_id, march_datetime("10:00")) for trans_id in ids],
            tables.STAGING_TABLES[TRANSACTIONS].columns,
        )

    def failing_append(table, df):
        if table is lost:
            raise OSError("disk full")
        Warehouse.append(warehouse, table, df)

    merging.merge_transactions(warehouse, create_staged_df("1"))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(warehouse, "append", failing_append)
        merging.merge_transactions(warehouse, create_staged_df("1", "2"))
    restarted = Warehouse(spark, warehouse.root, f"without_{lost.name}").create()
    merging.merge_transactions(restarted, create_staged_df("1", "2", "3"))
    assert_same_rows(
        restarted.read(tables.TRANSACTION_FACT).select("trans_id"),
        [("1",), ("2",), ("3",)],
    )


def test_terminal_merge_is_idempotent_and_rejects_stale_snapshots(spark, warehouse):
    merging.merge_terminals(
        warehouse,
        snapshot(spark, 1, ("a", "X"), ("a", "Y"), ("b", "X"), (None, "X")),
        "first",
    )
    merging.merge_terminals(warehouse, snapshot(spark, 5, ("a", "X")), "second")
    history = bag(warehouse.rows(tables.TERMINAL_HISTORY))
    merging.merge_terminals(warehouse, snapshot(spark, 5, ("a", "X")), "again")
    for day in (1, 3):
        with pytest.raises(merging.StaleSnapshotError):
            merging.merge_terminals(warehouse, snapshot(spark, day, ("a", "Z")), "late")
    assert bag(warehouse.rows(tables.TERMINAL_HISTORY)) == history
    assert_same_rows(
        spark.table(warehouse.view_name).select("terminal_id", "terminal_city"),
        [("a", "X")],
    )
    assert sorted(
        row.reason for row in warehouse.read(tables.MERGE_REJECTS).collect()
    ) == ["conflicting_rows", "missing_key"]


def test_dimension_refresh_is_atomic_and_idempotent(
    spark, warehouse, hostile_dir, monkeypatch
):
    data = Dataset(spark, hostile_dir)
    maintenance.migrate_warehouse(
        warehouse,
        {table: data.table(table) for table in tables.DIMENSION_TABLES.values()},
    )

    def read_dimensions():
        return [
            bag(warehouse.rows(table)) for table in tables.DIMENSION_TABLES.values()
        ]

    def failing_replace(table, *args):
        if table is tables.DIMENSION_TABLES[CLIENTS]:
            raise OSError("disk full")
        Warehouse.replace(warehouse, table, *args)

    before = read_dimensions()
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(warehouse, "replace", failing_replace)
        refresh_dimensions(warehouse, data.sources, NOW)
    assert read_dimensions() == before

    refresh_dimensions(warehouse, data.sources, NOW)
    after = read_dimensions()
    refresh_dimensions(warehouse, data.sources, datetime(2024, 4, 3))
    assert read_dimensions() == after != before
    assert {row.reason for row in warehouse.read(tables.MERGE_REJECTS).collect()} >= {
        "missing_key",
        "too_long",
        "conflicting_rows",
    }


def test_land_sources_overwrites_previous_data(spark, warehouse):
    land_sources(
        warehouse, {CARDS: create_df(spark, [("1", "a"), ("1", "a")], CARDS.columns)}
    )
    assert land_sources(warehouse, {CARDS: create_df(spark, [], CARDS.columns)})[
        CARDS
    ].isEmpty()


def test_successive_loads(spark, warehouse):
    files = {
        "a/transactions_10032024.txt": build_transaction_file("1;;;;10", ";;;;7"),
        "a/transactions_09032024.txt": build_transaction_file("1;;;;99", "2;;;;20"),
        "b/transactions_09032024.txt": b"",
    }
    InboxLoad.begin(warehouse, inbox(spark, files), "first", [TRANSACTIONS]).run(NOW)
    expected_rejects = [
        ("a/transactions_09032024.txt", "other_office_refused"),
        ("b/transactions_09032024.txt", "unreadable"),
    ]
    assert_same_rows(
        warehouse.read(tables.REJECTED_FILES).select("path", "reason"), expected_rejects
    )
    assert_same_rows(
        warehouse.read(tables.FEED_REJECTS).select("row_no", "reason", "raw"),
        [(3, "missing_key", '{"amt":"7"}')],
    )

    files["b/transactions_09032024.txt"] = build_transaction_file()
    expected_archive = {f"{path}.backup": content for path, content in files.items()}
    files["a/transactions_10032024.txt"] = build_transaction_file("3;;;;30")
    InboxLoad.begin(warehouse, inbox(spark, files), "second", [TRANSACTIONS]).run(NOW)
    assert_same_rows(
        warehouse.read(tables.TRANSACTION_FACT).select("trans_id", "amt"),
        [("1", 10), ("2", 20)],
    )
    assert_same_rows(
        warehouse.rows(tables.LAST_LOAD_DATES), [("transactions", march_date(9))]
    )
    assert_same_rows(
        warehouse.read(tables.ARCHIVED_FILES).select("path", "content"),
        expected_archive.items(),
    )

    maintenance.reset(warehouse)
    InboxLoad.begin(warehouse, inbox(spark, files), "third", [TRANSACTIONS]).run(NOW)
    assert_same_rows(
        warehouse.read(tables.ARCHIVED_FILES).select("path", "content"),
        expected_archive.items(),
    )


def test_out_of_order_snapshot_is_marked_stale(spark, warehouse):
    content = build_workbook(
        build_sheet_xml(list(TERMINALS.columns), ["T", "POS", "Буй", "д. 1"])
    )
    InboxLoad.begin(
        warehouse,
        inbox(spark, {"a/terminals_10032024.xlsx": content}),
        "first",
        [TERMINALS],
    ).run(NOW)
    late_load = InboxLoad.begin(
        warehouse,
        inbox(spark, {"a/terminals_09032024.xlsx": content}),
        "second",
        [TERMINALS],
    )
    assert [name.stale for name in late_load.names] == [True] and not late_load.accepted
