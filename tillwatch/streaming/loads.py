"""Streaming jobs that incrementally load the warehouse tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.fraud import impact
from tillwatch.fraud.rules import CARD_DAY_KEY, Thresholds
from tillwatch.functions.temporal import in_days
from tillwatch.jobs import merging, reporting
from tillwatch.jobs.loading import InboxLoad
from tillwatch.operators.bags import union_all
from tillwatch.operators.sizing import spread, estimate_num_tasks
from tillwatch.schemas import BLACKLIST, TERMINALS, TRANSACTIONS
from tillwatch.session import run_concurrently
from tillwatch.sources.inbox import read_inbox_folder
from tillwatch.streaming.job import StreamJob
from tillwatch.warehouse import Table, Warehouse, tables

DELIVERIES = Table(
    "audit",
    "deliveries",
    {"trans_id": "string", "deliveries": "bigint"},
    {"load_id": "string"},
    "load_id",
)


class TransactionFactStream(StreamJob):
    """Inserts staged transactions with new ids into the fact table, and counts the deliveries of each id.

    Counts are stored per batch, so the fact table stays insert-only and a replayed batch is not double-counted.
    """

    writes = (tables.TRANSACTION_FACT, tables.MERGE_REJECTS, DELIVERIES)

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        ids_df = batch_df.select("trans_id", F.lit(load_id).alias("load_id")).dropna()
        counts_df = (
            spread(ids_df, "trans_id")
            .groupBy("trans_id", "load_id")
            .agg(F.expr("count(*) AS deliveries"))
        )
        tasks = [
            partial(merging.merge_transactions, self.warehouse, batch_df, load_id),
            partial(self.warehouse.replace, DELIVERIES, counts_df, [load_id]),
        ]
        run_concurrently(self.warehouse.spark, tasks)

    def result(self) -> DataFrame:
        fact_df = self.warehouse.read(tables.TRANSACTION_FACT).select(
            *TRANSACTIONS.columns, "file_dt"
        )
        repartition_by = partial(spread, tasks=estimate_num_tasks(fact_df))
        deliveries_df = repartition_by(self.warehouse.read(DELIVERIES), "trans_id")
        counts_df = deliveries_df.groupBy("trans_id").agg(
            F.expr("sum(deliveries) AS deliveries")
        )
        return repartition_by(fact_df, "trans_id").join(
            counts_df.hint("merge"), "trans_id"
        )


class TerminalHistoryStream(StreamJob):
    """Merges staged terminal rows into the SCD2 history. Each snapshot must arrive in a single batch."""

    writes = (tables.TERMINAL_HISTORY, tables.MERGED_SNAPSHOTS, tables.MERGE_REJECTS)

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        merging.merge_terminals(self.warehouse, batch_df, load_id)

    def result(self) -> DataFrame:
        return self.warehouse.rows(tables.TERMINAL_HISTORY)


class InboxStream(StreamJob):
    """Loads a stream of inbox files and keeps the fraud report up to date.

    Files with the same name must arrive in the same batch. Unlike the daily run, which skips days that are
    already reported, this job re-evaluates every (card, day) pair that a batch may have affected.
    """

    writes = tables.ALL_TABLES

    def __init__(
        self,
        warehouse: Warehouse,
        clock: Callable[[], datetime],
        thresholds: Thresholds = Thresholds(),
        time_formats: Sequence[str] = (),
        archive: bool = False,
    ) -> None:
        super().__init__(warehouse)
        self.clock = clock
        self.thresholds = thresholds
        self.time_formats = time_formats
        self.archive = archive

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        now = self.clock()
        load = InboxLoad.begin(self.warehouse, batch_df, load_id)
        load.stage(self.time_formats)
        load.merge()
        self._revise_report(load, now)
        load.finish(now, archive=self.archive)

    def result(self) -> DataFrame:
        return self.warehouse.rows(tables.REPORT)

    def _revise_report(self, load: InboxLoad, now: datetime) -> None:
        fraud_inputs = reporting.read_fraud_inputs(self.warehouse, days=())
        impact_tasks = [
            partial(impact.of_transactions, load.staged(TRANSACTIONS), self.thresholds)
        ]
        if BLACKLIST in load.feeds:
            new_entries_df = fraud_inputs.blacklist.filter(
                in_days("first_file_dt", load.dates(BLACKLIST))
            )
            impact_tasks.append(
                partial(impact.of_blacklist_entries, new_entries_df, fraud_inputs)
            )
        if TERMINALS in load.feeds:
            impact_tasks.append(
                partial(impact.of_snapshots, load.dates(TERMINALS)[0], fraud_inputs)
            )
        card_days_df = union_all(
            df.select(*CARD_DAY_KEY)
            for df in run_concurrently(self.warehouse.spark, impact_tasks)
        )
        missing_days = reporting.find_missing_report_days(self.warehouse)
        reporting.revise_report(
            self.warehouse,
            now,
            card_days_df,
            self.thresholds,
            fraud_inputs,
            whole_days=missing_days,
        )


class InboxPoller(StreamJob):
    """Polls an inbox folder on every trigger, and passes the listing to an ``InboxStream`` if it has changed.

    Listing the whole folder ensures that files with the same name are validated together. A file stream source
    would omit previously seen, empty and hidden files.
    """

    def __init__(self, loader: InboxStream, folder: str, flat: bool = False) -> None:
        super().__init__(loader.warehouse)
        self.writes = loader.writes
        self.loader = loader
        self.folder = folder
        self.flat = flat
        self._last_seen = None

    def ticks(self) -> DataFrame:
        """Return the rate stream to start this job on. It emits one batch per trigger."""
        return (
            self.warehouse.spark.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        files_df = read_inbox_folder(self.warehouse.spark, self.folder, self.flat)
        fingerprint = files_df.selectExpr(
            "count(*)", "bit_xor(xxhash64(path, modified_at, size_bytes))"
        ).first()
        if fingerprint != self._last_seen:
            self.loader.apply(files_df, load_id)
            self._last_seen = fingerprint

    def result(self) -> DataFrame:
        return self.loader.result()
