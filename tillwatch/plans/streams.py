"""Streaming jobs run by replaying stored rows in micro-batches, with restarts between batches."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillwatch.plans.dataset import RUN_TIME, Dataset, with_effective_to_as_string
from tillwatch.schemas import BLACKLIST, TERMINALS, TRANSACTIONS
from tillwatch.session import written
from tillwatch.sources.inbox import file_date_from_path
from tillwatch.streaming.job import replay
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
from tillwatch.warehouse import Warehouse


def stream_inbox(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Stream the inbox, updating the facts, terminal history, file load log and report. Returns the report."""
    data = Dataset(spark, data_dir)
    return replay(
        InboxStream(data.full_warehouse(), lambda: now, archive=True),
        data.inbox,
        file_date_from_path("path"),
    )


def stream_transaction_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the deduplicated transaction fact from a stream, with a delivery count per ID."""
    return replay(
        TransactionFactStream(Warehouse.scratch(spark)),
        Dataset(spark, data_dir).staged(TRANSACTIONS),
    )


def stream_terminal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD2 terminal history from a stream of full snapshots."""
    snapshots = Dataset(spark, data_dir).staged(TERMINALS)
    return with_effective_to_as_string(
        replay(TerminalHistoryStream(Warehouse.scratch(spark)), snapshots)
    )


def stream_document_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag streamed transactions with expired accounts or invalid passports, handling late blacklist entries."""
    data = Dataset(spark, data_dir)
    monitor = DocumentMonitor(
        Warehouse.scratch(spark), written(data.holders, "holders")
    )
    return replay(
        monitor, monitor.interleave(data.staged(TRANSACTIONS), data.staged(BLACKLIST))
    )


def stream_city_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect city hops in a transaction stream, including pairs that span micro-batches or involve late rows."""
    data = Dataset(spark, data_dir)
    holders = written(data.holders, "holders")
    history = written(data.terminal_history, "terminal-history")
    return replay(
        CityHopMonitor(Warehouse.scratch(spark), holders, history),
        data.staged(TRANSACTIONS),
    )


def stream_amount_guessing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect amount guessing in a transaction stream, completing or retracting matches as late rows arrive."""
    data = Dataset(spark, data_dir)
    return replay(
        AmountGuessingMonitor(
            Warehouse.scratch(spark), written(data.holders, "holders")
        ),
        data.staged(TRANSACTIONS),
    )


def stream_terminal_rejections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 20-minute sliding windows in which a terminal rejected at least three streamed transactions."""
    return replay(
        RejectionBurstMonitor(Warehouse.scratch(spark)),
        Dataset(spark, data_dir).staged(TRANSACTIONS),
    )
