"""Test streaming jobs with late-arriving data, crashes and replayed micro-batches."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import StreamingQueryException

from tests import plain_inbox
from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    march_datetime,
    connect_duckdb,
    snapshot_tables,
    create_df,
    inbox,
    march_date,
    build_sheet_xml,
    build_workbook,
    write_dataset,
)
from tillwatch.jobs.reporting import rebuild_report
from tillwatch.plans import facts_sql, reports_sql, streams_sql
from tillwatch.plans.dataset import RUN_TIME, Dataset, with_effective_to_as_string
from tillwatch.schemas import BLACKLIST, TERMINALS, TRANSACTIONS
from tillwatch.sources.inbox import file_date_from_path
from tillwatch.streaming.loads import (
    InboxStream,
    TerminalHistoryStream,
    TransactionFactStream,
)
from tillwatch.streaming.monitors import (
    CityHopMonitor,
    DocumentMonitor,
    AmountGuessingMonitor,
    RejectionBurstMonitor,
)
from tillwatch.warehouse import Warehouse, tables


@pytest.fixture
def data(spark, hostile_dir):
    return Dataset(spark, hostile_dir)


@pytest.fixture
def run_with_crashes(spark, tmp_path, monkeypatch):
    """Stream rows in two micro-batches. The second fails midway, fails again after all its writes, then succeeds."""

    def crash(*_):
        raise OSError("made-up crash")

    def run(job, df):
        def run_stream():
            stream_df = spark.readStream.schema(df.schema).parquet(
                f"{tmp_path}/landing"
            )
            job.start(stream_df, f"{tmp_path}/checkpoint").awaitTermination()

        df.filter("day(file_dt) <= 10").write.parquet(f"{tmp_path}/landing")
        run_stream()
        df.filter("day(file_dt) > 10").write.mode("append").parquet(
            f"{tmp_path}/landing"
        )
        original_apply = job.apply
        for fault in [
            (job.warehouse, "replace", crash),
            (job, "apply", lambda *args: crash(original_apply(*args))),
        ]:
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="made-up crash"
            ):
                patch.setattr(*fault)
                run_stream()
        run_stream()
        return job.result()

    return run


def test_transaction_fact_stream_recovers_from_crashes(spark, data, run_with_crashes):
    actual_df = run_with_crashes(
        TransactionFactStream(Warehouse.scratch(spark)), data.staged(TRANSACTIONS)
    )
    assert_matches_sql(
        actual_df, connect_duckdb(data.folder), streams_sql.FACT_WITH_DELIVERIES
    )


def test_terminal_history_stream_recovers_from_crashes(spark, data, run_with_crashes):
    actual_df = run_with_crashes(
        TerminalHistoryStream(Warehouse.scratch(spark)), data.staged(TERMINALS)
    )
    assert_matches_sql(
        with_effective_to_as_string(actual_df),
        connect_duckdb(data.folder),
        facts_sql.TERMINAL_HISTORY,
    )


def test_rejection_burst_monitor_recovers_from_crashes(spark, data, run_with_crashes):
    actual_df = run_with_crashes(
        RejectionBurstMonitor(Warehouse.scratch(spark)), data.staged(TRANSACTIONS)
    )
    assert_matches_sql(
        actual_df, connect_duckdb(data.folder), streams_sql.REJECTION_BURSTS
    )


def test_document_monitor_recovers_from_crashes(spark, data, run_with_crashes):
    events_df = DocumentMonitor.interleave(
        data.staged(TRANSACTIONS), data.staged(BLACKLIST)
    )
    actual_df = run_with_crashes(
        DocumentMonitor(Warehouse.scratch(spark), data.holders), events_df
    )
    assert_matches_sql(
        actual_df, connect_duckdb(data.folder), streams_sql.DOCUMENT_ALERTS
    )


def test_city_hop_monitor_recovers_from_crashes(spark, data, run_with_crashes):
    monitor = CityHopMonitor(
        Warehouse.scratch(spark), data.holders, data.terminal_history
    )
    actual_df = run_with_crashes(monitor, data.staged(TRANSACTIONS))
    assert_matches_sql(
        actual_df, connect_duckdb(data.folder), streams_sql.HOPS_WITH_FIRST_PARTNER
    )


def test_amount_guessing_monitor_recovers_from_crashes(spark, data, run_with_crashes):
    actual_df = run_with_crashes(
        AmountGuessingMonitor(Warehouse.scratch(spark), data.holders),
        data.staged(TRANSACTIONS),
    )
    assert_matches_sql(
        actual_df, connect_duckdb(data.folder), streams_sql.GUESSING_RUNS
    )


def test_inbox_stream_recovers_from_crashes(data, run_with_crashes):
    files_df = data.inbox.withColumn("file_dt", file_date_from_path("path"))
    connection = connect_duckdb(data.folder)
    actual_df = run_with_crashes(
        InboxStream(data.full_warehouse(), lambda: RUN_TIME), files_df
    )
    plain_inbox.load_accepted_files(connection)
    assert_matches_sql(actual_df, connection, reports_sql.FRAUD_REPORT)


def test_terminal_deletion_rewrites_only_affected_card_days_and_replay_is_idempotent(
    spark, tmp_path
):
    transaction_rows = [
        (card, day, terminal) for card in "KL" for day in (1, 2, 3) for terminal in "AB"
    ] + [("K", 2, "C")]
    city_by_terminal = {"A": "Арск", "B": "Буй", "C": "Буй"}
    folder = write_dataset(
        tmp_path,
        stg_transactions=[
            (
                str(i),
                march_datetime(f"10:{i:02}", day),
                card,
                None,
                None,
                None,
                terminal,
                march_date(3),
                "given",
            )
            for i, (card, day, terminal) in enumerate(transaction_rows)
        ],
        stg_terminals=[
            (terminal, None, city, None, march_date(1), "given")
            for terminal, city in city_by_terminal.items()
        ],
        dim_cards=[("K", "account"), ("L", "account")],
        dim_accounts=[("account", None, "client")],
        dim_clients=[("client",)],
    )
    warehouse = Dataset(spark, folder).full_warehouse()
    initial_run_time = datetime(2024, 3, 4)
    rebuild_report(warehouse, initial_run_time)
    files_before = set(warehouse.read(tables.REPORT).inputFiles())
    workbook_without_c = build_workbook(
        build_sheet_xml(
            list(TERMINALS.columns), ["A", None, "Арск"], ["B", None, "Буй"]
        )
    )
    files = {f"a/terminals_0{day}032024.xlsx": workbook_without_c for day in (3, 4)} | {
        "b/terminals_03032024.xlsx": b""
    }
    job = InboxStream(warehouse, lambda: RUN_TIME, archive=True)
    job.apply(inbox(spark, files), "batch")

    report_df = warehouse.read(tables.REPORT)
    expected = {
        (card, march_date(day)): (initial_run_time, 1)
        for card in "KL"
        for day in (1, 2, 3)
    }
    expected["K", march_date(2)] = (RUN_TIME, 3)
    assert_same_rows(
        report_df.groupBy("card_num", "event_day", "report_dt").count(),
        [k + v for k, v in expected.items()],
    )
    assert {
        file.split("/")[-2] for file in files_before ^ set(report_df.inputFiles())
    } == {"event_day=2024-03-02"}
    snapshot_before_replay = snapshot_tables(warehouse, tables.ALL_TABLES)
    job.apply(inbox(spark, files), "batch")
    assert snapshot_tables(warehouse, tables.ALL_TABLES) == snapshot_before_replay


def test_late_rows_trigger_then_retract_amount_guessing_alert(spark):
    holders_df = create_df(
        spark, [("K", "C")], {"card_num": "string", "client_id": "string"}
    )
    monitor = AmountGuessingMonitor(Warehouse.scratch(spark), holders_df)
    monitor.warehouse.create(monitor.writes)

    def process_batch(*attempts):
        rows = [
            (trans_id, time, "K", None, Decimal(amount), result, None, march_date(11))
            for trans_id, time, amount, result in attempts
        ]
        monitor.apply(
            create_df(spark, rows, tables.STAGING_TABLES[TRANSACTIONS].columns),
            load_id=attempts[0][0],
        )
        return [(row.trans_id, row.attempts) for row in monitor.result().collect()]

    rejections = [
        ("b", march_datetime("23:55"), 30, "REJECT"),
        ("c", march_datetime("23:58"), 20, "REJECT"),
    ]
    assert (
        process_batch(*rejections, ("d", march_datetime("00:02", 11), 10, "SUCCESS"))
        == []
    )
    assert process_batch(("a", march_datetime("23:50"), 40, "REJECT")) == [("d", 4)]
    assert process_batch(("e", march_datetime("23:56"), 25, "SUCCESS")) == []
