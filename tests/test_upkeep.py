"""Tests for recovery, rollback, compaction and delivery, including reruns and simulated crashes."""

from collections import Counter
from dataclasses import replace
from functools import partial
from unittest.mock import Mock

import pytest

from tests import plain_inbox
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    march_datetime,
    connect_duckdb,
    snapshot_tables,
    march_date,
    run_queries_concurrently,
    write_dataset,
)
from tillwatch.jobs import compaction, delivery, merging, recovery, rollback
from tillwatch.jobs.reporting import rebuild_report
from tillwatch.plans import upkeep
from tillwatch.plans.dataset import RUN_TIME, Dataset, with_effective_to_as_string
from tillwatch.plans.facts_sql import BLACKLIST_FACT, TERMINAL_HISTORY, TRANSACTION_FACT
from tillwatch.plans.reports_sql import FLAGGED_TRANSACTIONS, FRAUD_REPORT
from tillwatch.schemas import BLACKLIST, TRANSACTIONS
from tillwatch.warehouse import Warehouse, tables

ROLLED_BACK_FILES = [
    "transactions_10032024.txt",
    "passport_blacklist_11032024.xlsx",
    "unknown.txt",
]
ROLLED_BACK_FILES += ["terminals_07032024.xlsx", "terminals_11032024.xlsx"]
STAGING_TABLE_NAMES = [table.name for table in tables.STAGING_TABLES.values()]

ROLLBACK_JOB = partial(upkeep.roll_back_loads, filenames=ROLLED_BACK_FILES)
COMPACTION_JOB = partial(upkeep.compact_warehouse, before=march_date(14))
EXPORT_JOB = partial(upkeep.export_staging, first_until=march_date(10))


@pytest.fixture(scope="module")
def result(spark, hostile_dir):
    queries = [
        upkeep.recover_skipped_deliveries,
        ROLLBACK_JOB,
        COMPACTION_JOB,
        EXPORT_JOB,
    ]
    return partial(
        run_queries_concurrently(spark, [(query, hostile_dir) for query in queries]),
        folder=hostile_dir,
    )


@pytest.fixture
def data(spark, hostile_dir):
    return Dataset(spark, hostile_dir)


@pytest.fixture
def connection(hostile_dir):
    return connect_duckdb(hostile_dir)


def crash_before_write(failing_table, warehouse, job):
    def failing_replace(table, *args, **kwargs):
        if table is failing_table:
            raise OSError("made-up crash")
        Warehouse.replace(warehouse, table, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="made-up crash"
    ):
        patch.setattr(warehouse, "replace", failing_replace)
        job()


def assert_consistent_with_staging(warehouse, connection):
    for table in tables.STAGING_TABLES.values():
        assert_matches_sql(warehouse.rows(table), connection, f"FROM {table.name}")
    assert_matches_sql(
        warehouse.rows(tables.FILE_LOAD_LOG), connection, "FROM meta_load_files"
    )
    assert_matches_sql(
        with_effective_to_as_string(warehouse.rows(tables.TERMINAL_HISTORY)),
        connection,
        TERMINAL_HISTORY,
    )
    assert_matches_sql(warehouse.rows(tables.REPORT), connection, FRAUD_REPORT)


def reference_recovery(connection):
    """Stage the missing rows of the skipped files, and return every row's outcome and first value."""
    loaded_names = {
        name
        for (name,) in connection.execute(
            "SELECT filename FROM meta_load_files"
        ).fetchall()
    }
    connection.execute("BEGIN; DELETE FROM meta_load_files")
    files = [
        file
        for file in plain_inbox.parse_new_files(connection)
        if file.name in loaded_names
    ]
    connection.execute("ROLLBACK")
    staged_rows = {
        (*row[:-2], row[-1])
        for name in STAGING_TABLE_NAMES
        for row in connection.execute(f"FROM {name}").fetchall()
    }
    deltas = [
        replace(
            f,
            lines=[
                line for line in f.lines if (*line.values, f.name) not in staged_rows
            ],
        )
        for f in files
    ]
    plain_inbox.load(connection, deltas)
    connection.execute("DELETE FROM stg_terminals WHERE filename IS NULL")
    return [
        (
            file.path,
            line.number,
            file.feed.name,
            "quarantined" if line.reason else outcome,
            line.values[0],
        )
        for file, delta in zip(files, deltas)
        for line in file.lines
        for outcome in ["recovered" if line in delta.lines else "known"]
    ]


def test_recovery_reports_row_outcomes_and_alert_counts(result, connection):
    actual = result(upkeep.recover_skipped_deliveries)
    outcomes = reference_recovery(connection)
    alerts = f"""SELECT trans_id, coalesce(passport_alerts + account_alerts + city_alerts + guessing_alerts, 0)
                 FROM ({TRANSACTION_FACT}) ANTI JOIN earlier_fact USING (trans_id)
                 LEFT JOIN ({FLAGGED_TRANSACTIONS}) USING (trans_id)"""
    alerts = dict(connection.execute(alerts).fetchall())
    assert any(alerts.values())
    assert_same_rows(
        actual,
        [
            (*row, alerts.get(key) if row[3] == "recovered" else None)
            for *row, key in outcomes
        ],
    )


def test_recovery_resumes_after_crash_and_is_idempotent(data, connection):
    warehouse = data.full_warehouse()
    rebuild_report(warehouse, RUN_TIME)
    skipped_files = data.inbox.filter("path NOT LIKE '%transactions%'")
    connection.execute("DELETE FROM inbox_files WHERE path LIKE '%transactions%'")
    job = partial(recovery.recover_skipped_files, warehouse, skipped_files, RUN_TIME)
    crash_before_write(tables.REPORT, warehouse, job)
    job()
    assert reference_recovery(connection)
    assert_consistent_with_staging(warehouse, connection)
    before_rerun = snapshot_tables(
        warehouse, [*tables.ALL_TABLES, recovery.RECOVERY_OUTCOMES]
    )
    job()
    assert (
        snapshot_tables(warehouse, [*tables.ALL_TABLES, recovery.RECOVERY_OUTCOMES])
        == before_rerun
    )


def reference_rollback(connection):
    for name in [*STAGING_TABLE_NAMES, "meta_load_files"]:
        connection.execute(f"DELETE FROM {name} WHERE filename IN {ROLLED_BACK_FILES}")


def test_rollback_diff_matches_reference(result, connection):
    queries_by_table = {
        **{
            name: f"SELECT file_dt, * FROM {name}"
            for name in [*STAGING_TABLE_NAMES, "meta_load_files"]
        },
        "fact_transactions": f"SELECT trans_date::DATE, * EXCLUDE (file_dt) FROM ({TRANSACTION_FACT})",
        "fact_passport_blacklist": f"SELECT entry_dt, passport_num FROM ({BLACKLIST_FACT})",
        "dim_terminals_hist": f"SELECT effective_from::DATE, * FROM ({TERMINAL_HISTORY})",
        "rep_fraud": f"SELECT event_dt::DATE, * FROM ({FRAUD_REPORT})",
    }

    def snapshot_rows():
        return Counter(
            (name, *row)
            for name, query in queries_by_table.items()
            for row in connection.execute(query).fetchall()
        )

    before = snapshot_rows()
    reference_rollback(connection)
    after = snapshot_rows()
    removed, added = (
        Counter(row[:2] for row in rows.elements())
        for rows in (before - after, after - before)
    )
    assert_same_rows(
        result(ROLLBACK_JOB),
        [(*key, removed[key], added[key]) for key in removed | added],
    )


def test_rollback_diff_handles_duplicates_null_dates_and_changed_dates(spark, tmp_path):
    def make_row(trans_id, trans_date, file_day, filename):
        return (
            trans_id,
            trans_date,
            "K",
            None,
            None,
            None,
            None,
            march_date(file_day),
            filename,
        )

    bad_filename = "it's 100% wrong.txt"
    bad_rows = [
        ("moved", march_datetime("10:00", 1)),
        ("moved", march_datetime("10:00", 1)),
        ("undated", None),
        (None, None),
    ]
    bad_rows += [("late", march_datetime("11:00", 1))]
    good_rows = [
        ("moved", march_datetime("10:00", 2)),
        ("late", march_datetime("11:00", 3)),
        ("other", march_datetime("12:00", 2)),
        ("alone", march_datetime("12:00", 4)),
    ]
    rows = [make_row(*row, 5, bad_filename) for row in bad_rows] + [
        make_row(*row, 6, "right.txt") for row in good_rows
    ]
    folder = write_dataset(tmp_path, stg_transactions=rows)
    fact_changes = [
        (None, 1, 0),
        (march_date(1), 2, 0),
        (march_date(2), 0, 1),
        (march_date(3), 0, 1),
    ]
    expected = [
        ("stg_transactions", march_date(5), 5, 0),
        *(("fact_transactions", *change) for change in fact_changes),
    ]
    assert_same_rows(upkeep.roll_back_loads(spark, folder, [bad_filename]), expected)
    assert upkeep.roll_back_loads(spark, folder, ["unknown.txt"]).collect() == []


def test_rollback_resumes_after_crash_and_allows_reloading_ids(data, connection):
    warehouse = data.full_warehouse()
    rebuild_report(warehouse, RUN_TIME)
    job = partial(rollback.roll_back, warehouse, ROLLED_BACK_FILES, RUN_TIME)
    crash_before_write(tables.MERGED_SNAPSHOTS, warehouse, job)
    job()
    reference_rollback(connection)
    assert_consistent_with_staging(warehouse, connection)
    merging.merge_transactions(warehouse, data.staged(TRANSACTIONS))
    assert_same_rows(
        warehouse.read(tables.TRANSACTION_FACT).select("trans_id"),
        data.transactions.select("trans_id"),
    )


def test_rollback_preserves_snapshot_rows_from_other_files(spark, tmp_path):
    files = {
        (1, "first"): "AB",
        (2, "wrong"): "A",
        (2, "right"): "B",
        (3, "wrong"): "C",
        (4, "last"): "AB",
    }
    rows = [
        (terminal, None, None, None, march_date(day), name)
        for (day, name), ids in files.items()
        for terminal in ids
    ]
    folder = write_dataset(tmp_path, stg_terminals=rows)
    warehouse = Dataset(spark, folder).full_warehouse()
    connection = connect_duckdb(folder)
    rollback.roll_back(warehouse, ["wrong"], RUN_TIME)
    connection.execute("DELETE FROM stg_terminals WHERE filename = 'wrong'")
    assert_consistent_with_staging(warehouse, connection)


def test_compaction_reports_row_and_file_counts(result, connection):
    is_recorded = "filename IN (SELECT filename FROM meta_load_files)"
    count_exprs = f"count_if(NOT {is_recorded}), count_if({is_recorded})"
    queries = [
        f"SELECT '{name}', file_dt, {count_exprs} FROM {name}"
        for name in STAGING_TABLE_NAMES
    ]
    queries.append(
        f"SELECT 'fact_transactions', trans_date::DATE, count(*), 0 FROM ({TRANSACTION_FACT})"
    )
    actual = result(COMPACTION_JOB)
    expected = [
        row
        for query in queries
        for row in connection.execute(f"{query} GROUP BY 2").fetchall()
    ]
    assert_same_rows([row[:4] for row in actual], expected)
    assert all(row.files_after == (row.rows_kept > 0) for row in actual)
    loads_per_day_sql = f"SELECT trans_date::DATE, count(DISTINCT file_dt) FROM ({TRANSACTION_FACT}) GROUP BY 1"
    initial_file_counts = [
        (row.row_day, row.files_before)
        for row in actual
        if row.table_name == "fact_transactions"
    ]
    assert_same_rows(
        initial_file_counts, connection.execute(loads_per_day_sql).fetchall()
    )


def test_compaction_resumes_after_crash_without_data_loss_or_duplicates(
    spark, data, tmp_path
):
    staging = tables.STAGING_TABLES[TRANSACTIONS]
    cold_store = delivery.FolderTarget(spark, str(tmp_path))
    warehouse = data.warehouse(
        [staging, tables.FILE_LOAD_LOG], [TRANSACTIONS], tables.STAGING_TABLES.values()
    )
    fact_files = warehouse.read(tables.TRANSACTION_FACT).inputFiles()
    job = partial(compaction.compact, warehouse, march_date(11), cold_store)
    crash_before_write(staging, warehouse, job)
    job()
    assert_same_rows(
        cold_store.read(staging), data.staged(TRANSACTIONS).filter("day(file_dt) < 11")
    )
    assert_same_rows(
        warehouse.rows(staging), data.staged(TRANSACTIONS).filter("day(file_dt) >= 11")
    )
    assert sorted(warehouse.read(tables.TRANSACTION_FACT).inputFiles()) == sorted(
        fact_files
    )


def test_export_totals_match_reference(result, connection):
    queries = [
        f"""SELECT '{table.name}' AS table_name, filename, file_dt, IF(day(file_dt) <= 10, 1, 2) AS export_no,
                   count(*) AS total_rows,
                   {" + ".join(f"count_if({name} IS NULL)" for name in table.columns)} AS null_cells,
                   {"coalesce(sum(amt), 0)" if "amt" in table.columns else "NULL"} AS total_amt
            FROM {table.name} GROUP BY ALL"""
        for table in tables.STAGING_TABLES.values()
    ]
    assert (
        assert_matches_sql(result(EXPORT_JOB), connection, " UNION ALL ".join(queries))
        > 0
    )


def test_delivery_completes_partial_file_and_rejects_mismatched_file(spark, data):
    staged_df, db_tables = data.staged(BLACKLIST), {}
    database = Mock(spark=spark)
    database.select = lambda statement: db_tables[statement.split()[-1]]
    database.insert = lambda name, df: db_tables.update(
        {name: df.union(db_tables.get(name, df.limit(0))).checkpoint()}
    )
    target = delivery.DatabaseTarget(database)
    target.append(
        tables.STAGING_TABLES[BLACKLIST], staged_df.filter("passport_num = 'P0'")
    )
    delivery.deliver_pending_files(
        spark, {BLACKLIST: staged_df.filter("day(file_dt) < 13")}, target
    )
    assert_same_rows(
        db_tables["stg.stg_passport_blacklist"],
        staged_df.filter("day(file_dt) < 13 OR passport_num = 'P0'"),
    )

    target.append(
        tables.STAGING_TABLES[BLACKLIST], staged_df.filter("day(file_dt) = 13")
    )
    with pytest.raises(delivery.DeliveryError, match="13032024"):
        delivery.deliver_pending_files(spark, {BLACKLIST: staged_df}, target)
    assert sorted(
        row.file_dt.day for row in target.read(delivery.DELIVERED_FILES).collect()
    ) == [9, 11, 12]
