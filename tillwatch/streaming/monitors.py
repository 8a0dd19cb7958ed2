"""Streaming jobs that raise alerts on staged transactions and update them when late rows arrive."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Collection
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.fraud.evidence import join_card_holders, join_terminal_history
from tillwatch.fraud.rules import (
    CARD_DAY_KEY,
    EvaluationScope,
    Thresholds,
    find_document_violations,
    evaluate_guessing_runs,
)
from tillwatch.functions.rows import sum_amount
from tillwatch.functions.temporal import in_days
from tillwatch.jobs import merging
from tillwatch.operators.bags import collect_distinct_dates, union_all
from tillwatch.operators.hops import find_hops_with_first_partner
from tillwatch.operators.screen import KeyBloomFilter
from tillwatch.operators.skew import heavy_keys, hot_key_predicate, lookup_join
from tillwatch.schemas import BLACKLIST, REJECT, TRANSACTIONS, Feed
from tillwatch.session import run_concurrently, written
from tillwatch.streaming.job import StreamJob
from tillwatch.warehouse import Table, Warehouse, tables


def _alert_table(name: str, **columns: str) -> Table:
    return Table("rep", name, columns, {"report_day": "date"}, "report_day")


CITY_HOPS = _alert_table(
    "rep_city_hops",
    trans_id="string",
    card_num="string",
    event_dt="timestamp_ntz",
    city="string",
    client_id="string",
    partners="bigint",
    first_partner_dt="timestamp_ntz",
)
GUESSING_RUNS = _alert_table(
    "rep_guessing_runs",
    trans_id="string",
    card_num="string",
    client_id="string",
    run_start="timestamp_ntz",
    run_end="timestamp_ntz",
    attempts="bigint",
    first_amt="decimal(18,2)",
    last_amt="decimal(18,2)",
)
REJECTION_BURSTS = _alert_table(
    "rep_rejection_bursts",
    terminal="string",
    window_start="timestamp_ntz",
    transactions="bigint",
    rejects="bigint",
    rejected_amt="decimal(38,2)",
)
DOCUMENT_ALERTS = _alert_table(
    "rep_document_alerts",
    trans_id="string",
    event_dt="timestamp_ntz",
    client_id="string",
    account_expired="boolean",
    passport_expired="boolean",
    blacklist_entries="bigint",
)


def _is_inserted_by_batch(batch_df: DataFrame, load_id: str) -> Column:
    """Return a predicate for the fact rows inserted from ``batch_df``. It prunes partitions to the batch's days."""
    days = collect_distinct_dates(
        batch_df.selectExpr("to_date(trans_date) AS event_day"), "event_day"
    )
    return in_days("event_day", days) & (F.col("load_id") == load_id)


class KeyedDailyMonitor(StreamJob):
    """Base class for monitors whose alerts for a ``key`` and ``report_day`` depend only on that pair's rows.

    Each batch is first merged into the fact table. Only the affected (key, day) pairs are then re-evaluated
    from it and their stored alerts overwritten, which covers inserted, updated and retracted alerts.
    """

    key: str
    output: Table

    @property
    def writes(self) -> Collection[Table]:
        return (tables.TRANSACTION_FACT, tables.MERGE_REJECTS, self.output)

    @abstractmethod
    def assign(
        self, transactions: DataFrame, days: Collection[date] | None = None
    ) -> DataFrame:
        """Return one row per transaction and ``report_day`` it affects. Only ``days`` need to be covered."""

    @abstractmethod
    def judge(self, assigned_df: DataFrame, days: Collection[date]) -> DataFrame:
        """Compute the alerts for the transactions assigned to ``days``."""

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        merging.merge_transactions(self.warehouse, batch_df, load_id)
        fact_df = self.warehouse.read(tables.TRANSACTION_FACT)
        key_cols = [self.key, "report_day"]
        affected_keys_df = written(
            self.assign(fact_df.filter(_is_inserted_by_batch(batch_df, load_id)))
            .select(*key_cols)
            .distinct(),
            "touched",
        )
        days = collect_distinct_dates(affected_keys_df, "report_day")
        if days:
            alerts_df = self.judge(
                KeyBloomFilter.of(affected_keys_df, key_cols).possible(
                    self.assign(fact_df, days)
                ),
                days,
            )
            # Avoid a semi join: Spark would push it below the rule evaluation and shuffle transactions, not alerts.
            flagged_df = lookup_join(
                alerts_df,
                affected_keys_df.withColumn("is_touched", F.lit(True)),
                key_cols,
                "left",
            )
            new_alerts_df = flagged_df.filter("is_touched IS TRUE")
            existing_df = self.warehouse.read(self.output).filter(
                in_days("report_day", days)
            )
            unchanged_df = lookup_join(
                existing_df, affected_keys_df, key_cols, "left_anti"
            )
            self.warehouse.replace(
                self.output,
                unchanged_df.unionByName(new_alerts_df.select(*unchanged_df.columns)),
                days,
            )

    def result(self) -> DataFrame:
        return self.warehouse.rows(self.output)

    def _hot_keys(self, days: Collection[date]) -> Column | None:
        fact_df = self.warehouse.read(tables.TRANSACTION_FACT).filter(
            in_days("event_day", days)
        )
        return hot_key_predicate(fact_df, self.key, "event_day")


class CityHopMonitor(KeyedDailyMonitor):
    """Maintains one alert per city-hop transaction, with the count and earliest time of its partner transactions."""

    key, output = "card_num", CITY_HOPS

    def __init__(
        self,
        warehouse: Warehouse,
        holders: DataFrame,
        history_df: DataFrame,
        thresholds: Thresholds = Thresholds(),
    ) -> None:
        super().__init__(warehouse)
        self.holders = holders
        self.history = history_df
        self.thresholds = thresholds

    def assign(
        self, transactions: DataFrame, days: Collection[date] | None = None
    ) -> DataFrame:
        return (
            EvaluationScope(days)
            .attempts(transactions)
            .withColumn("report_day", F.col("event_day"))
        )

    def judge(self, assigned_df: DataFrame, days: Collection[date]) -> DataFrame:
        with_city_df = join_terminal_history(assigned_df, self.history).select(
            *CARD_DAY_KEY, "trans_id", "trans_date", "city"
        )
        hops_df = find_hops_with_first_partner(
            with_city_df,
            CARD_DAY_KEY,
            self.thresholds.hop_within,
            hot=self._hot_keys(days),
        )
        with_holders_df = join_card_holders(hops_df, self.holders, assigned_df)
        return with_holders_df.withColumnsRenamed(
            {"trans_date": "event_dt", "event_day": "report_day"}
        )


class AmountGuessingMonitor(KeyedDailyMonitor):
    """Maintains one alert per amount-guessing run, keyed by the id of the successful transaction that ends it."""

    key, output = "card_num", GUESSING_RUNS

    def __init__(
        self,
        warehouse: Warehouse,
        holders: DataFrame,
        thresholds: Thresholds = Thresholds(),
    ) -> None:
        super().__init__(warehouse)
        self.holders = holders
        self.thresholds = thresholds

    def assign(
        self, transactions: DataFrame, days: Collection[date] | None = None
    ) -> DataFrame:
        return EvaluationScope(days).attempts(
            transactions, self.thresholds.guessing_within
        )

    def judge(self, assigned_df: DataFrame, days: Collection[date]) -> DataFrame:
        triggered_df = evaluate_guessing_runs(
            assigned_df, self._hot_keys(days), self.thresholds
        ).filter("fires")
        runs_df = triggered_df.selectExpr(
            "*", "trans_date AS run_end", "opening.amt AS first_amt", "amt AS last_amt"
        )
        return join_card_holders(runs_df, self.holders, assigned_df)


class RejectionBurstMonitor(KeyedDailyMonitor):
    """Maintains one alert per sliding window in which a terminal rejected at least ``min_rejects`` operations."""

    key, output = "terminal", REJECTION_BURSTS

    def __init__(
        self,
        warehouse: Warehouse,
        minutes: int = 20,
        slide_minutes: int = 10,
        min_rejects: int = 3,
    ) -> None:
        super().__init__(warehouse)
        self.minutes = minutes
        self.slide_minutes = slide_minutes
        self.min_rejects = min_rejects

    def assign(
        self, transactions: DataFrame, days: Collection[date] | None = None
    ) -> DataFrame:
        df = transactions.dropna(subset=["terminal", "trans_date"])
        if days is not None:
            day_offsets = range(timedelta(minutes=self.minutes).days + 2)
            df = df.filter(in_days("event_day", days, day_offsets))
        window = F.window(
            "trans_date", f"{self.minutes} minutes", f"{self.slide_minutes} minutes"
        )
        # Clamp the report day to date.min for windows that start before 0001-01-01.
        report_day = F.expr(f"greatest(to_date(window_start), DATE '{date.min}')")
        return df.withColumn("window_start", window["start"]).withColumn(
            "report_day", report_day
        )

    def judge(self, assigned_df: DataFrame, days: Collection[date]) -> DataFrame:
        return (
            assigned_df.groupBy("terminal", "report_day", "window_start")
            .agg(
                F.expr("count(*) AS transactions"),
                F.expr(f"count_if(oper_result = '{REJECT}') AS rejects"),
                sum_amount(f"IF(oper_result = '{REJECT}', amt, NULL)").alias(
                    "rejected_amt"
                ),
            )
            .filter(F.col("rejects") >= self.min_rejects)
        )


class DocumentMonitor(StreamJob):
    """Maintains one alert per transaction made with an expired account or an expired or blacklisted passport.

    The input stream is the union of both feeds, as returned by ``interleave``. A backdated blacklist entry
    triggers re-evaluation of the stored transactions for that passport's cards.
    """

    writes = (
        tables.TRANSACTION_FACT,
        tables.BLACKLIST_FACT,
        tables.MERGE_REJECTS,
        DOCUMENT_ALERTS,
    )

    def __init__(self, warehouse: Warehouse, holders: DataFrame) -> None:
        super().__init__(warehouse)
        self.holders = holders

    @staticmethod
    def interleave(transactions: DataFrame, blacklist: DataFrame) -> DataFrame:
        """Union staged transactions and blacklist rows, batch or streaming, tagged with their ``source_name``."""
        dfs_by_feed = {TRANSACTIONS: transactions, BLACKLIST: blacklist}
        return union_all(
            df.withColumn("source_name", F.lit(feed.name))
            for feed, df in dfs_by_feed.items()
        )

    def apply(self, batch_df: DataFrame, load_id: str) -> None:
        def select_feed(feed: Feed) -> DataFrame:
            return batch_df.filter(F.col("source_name") == feed.name).select(
                *tables.STAGING_TABLES[feed].columns
            )

        merge_tasks = [
            partial(
                merging.merge_transactions,
                self.warehouse,
                select_feed(TRANSACTIONS),
                load_id,
            ),
            partial(
                merging.merge_blacklist, self.warehouse, select_feed(BLACKLIST), load_id
            ),
        ]
        run_concurrently(self.warehouse.spark, merge_tasks)
        new_alerts_df = written(
            self._findings(_is_inserted_by_batch(batch_df, load_id), load_id),
            "findings",
        )
        days = collect_distinct_dates(new_alerts_df, "report_day")
        unchanged_df = (
            self.warehouse.read(DOCUMENT_ALERTS)
            .filter(in_days("report_day", days))
            .join(new_alerts_df, "trans_id", "left_anti")
        )
        self.warehouse.replace(
            DOCUMENT_ALERTS, unchanged_df.unionByName(new_alerts_df), days
        )

    def result(self) -> DataFrame:
        return self.warehouse.rows(DOCUMENT_ALERTS)

    def _findings(self, is_new: Column, load_id: str) -> DataFrame:
        """Find violations in the new transactions and in existing ones covered by a new blacklist entry."""
        fact_df = self.warehouse.read(tables.TRANSACTION_FACT)
        blacklist_df = self.warehouse.read(tables.BLACKLIST_FACT)
        new_entries_df = (
            blacklist_df.filter(F.col("load_id") == load_id)
            .groupBy(F.expr("passport_num AS passport"))
            .agg(F.expr("min(entry_dt) AS since"))
        )
        cards_df = lookup_join(
            self.holders, new_entries_df, "passport", selective=True
        ).select("card_num", "since")
        candidates_df = fact_df.filter(is_new)
        min_entry_date = cards_df.agg(F.min("since")).first()[0]
        if min_entry_date is not None:
            existing_df = fact_df.filter(~is_new).filter(
                f"event_day >= DATE '{min_entry_date}'"
            )
            candidates_df = candidates_df.unionByName(
                lookup_join(
                    existing_df,
                    cards_df,
                    "card_num",
                    "left_semi",
                    where=F.expr("event_day >= since"),
                )
            )
        violations_df = find_document_violations(
            candidates_df,
            self.holders,
            blacklist_df,
            heavy_keys(fact_df.filter(is_new), "card_num"),
        )
        return violations_df.withColumnRenamed("trans_date", "event_dt").selectExpr(
            *DOCUMENT_ALERTS.columns, "event_day AS report_day"
        )
