"""Read warehouse inputs from a directory of Parquet tables and build the tables derived from them."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime, timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.analytics.chargebacks import with_fraud_label
from tillwatch.fraud.evidence import Dimensions, FraudInputs, build_card_holders
from tillwatch.fraud.rules import CARD_DAY_KEY, lookback_day_offsets
from tillwatch.functions.temporal import in_days
from tillwatch.jobs.maintenance import migrate_warehouse
from tillwatch.operators import scd1
from tillwatch.operators.bags import collect_distinct_dates
from tillwatch.operators.skew import (
    broadcast_if_small,
    heavy_keys,
    hot_key_predicate,
    lookup_join,
)
from tillwatch.schemas import (
    BLACKLIST,
    DIMENSIONS,
    FEEDS,
    TERMINALS,
    TRANSACTIONS,
    Dimension,
    Feed,
    to_ddl,
)
from tillwatch.session import run_concurrently, written
from tillwatch.sources.inbox import INBOX_SCHEMA
from tillwatch.sources.operational import Sources, conform_schema
from tillwatch.warehouse import Table, Warehouse, facts, tables

# Default run timestamp for queries that are not passed one.
RUN_TIME = datetime(2024, 4, 2, 6)

# Warehouse tables that have a copy in the input directory.
INPUT_TABLES = (
    *tables.STAGING_TABLES.values(),
    *tables.DIMENSION_TABLES.values(),
    tables.FILE_LOAD_LOG,
)

_MERGE_TARGETS = {
    TRANSACTIONS: (tables.TRANSACTION_FACT, tables.MERGE_REJECTS),
    BLACKLIST: (tables.BLACKLIST_FACT, tables.MERGE_REJECTS),
    TERMINALS: (tables.TERMINAL_HISTORY, tables.MERGED_SNAPSHOTS, tables.MERGE_REJECTS),
}


class Dataset:
    """Lazily reads tables from ``<folder>/<table>.parquet``.

    The tables are the three ``stg_`` and ``dim_`` tables, ``meta_load_files``, the operational
    ``src_`` tables, ``inbox_files`` and ``chargebacks``. Facts and history are derived from staging.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def table(self, table: Table) -> DataFrame:
        return self._read(table.name, to_ddl(table.columns))

    def staged(self, feed: Feed) -> DataFrame:
        return self.table(tables.STAGING_TABLES[feed])

    def source(self, dimension: Dimension) -> DataFrame:
        """Read a source table, validating its stored schema so that a missing column is not read as nulls."""
        return conform_schema(
            self.spark.read.parquet(self._path(tables.LANDING_TABLES[dimension].name)),
            dimension,
        )

    @cached_property
    def sources(self) -> Sources:
        return {dimension: self.source(dimension) for dimension in DIMENSIONS}

    @cached_property
    def dimensions(self) -> Dimensions:
        return {
            dimension: self.table(table)
            for dimension, table in tables.DIMENSION_TABLES.items()
        }

    @cached_property
    def inbox(self) -> DataFrame:
        return self._read("inbox_files", INBOX_SCHEMA)

    @cached_property
    def transactions(self) -> DataFrame:
        return facts.first_deliveries(self.staged(TRANSACTIONS))

    @cached_property
    def chargebacks(self) -> DataFrame:
        return self._read("chargebacks", "trans_id string, reported_dt date")

    @cached_property
    def labelled_transactions(self) -> DataFrame:
        return with_fraud_label(self.transactions, self.chargebacks)

    @cached_property
    def terminal_history(self) -> DataFrame:
        return facts.build_terminal_history(self.staged(TERMINALS))

    @cached_property
    def blacklist(self) -> DataFrame:
        return facts.blacklist_entries(self.staged(BLACKLIST))

    @cached_property
    def holders(self) -> DataFrame:
        return build_card_holders(self.dimensions)

    @cached_property
    def hot_cards(self) -> Column | None:
        """Predicate for cards that are hot keys within a single day, matching how the fraud rules group rows."""
        return hot_key_predicate(
            self.staged(TRANSACTIONS).withColumn("event_day", F.to_date("trans_date")),
            *CARD_DAY_KEY,
        )

    @cached_property
    def hot_cards_overall(self) -> Column | None:
        """Predicate for cards that are hot keys in operations over a card's full history."""
        return hot_key_predicate(self.staged(TRANSACTIONS), "card_num")

    @cached_property
    def heavy_cards(self) -> dict[str, float]:
        """Estimated row counts of the cards in ``hot_cards_overall``, for joins on ``card_num`` alone."""
        return heavy_keys(self.staged(TRANSACTIONS), "card_num")

    @cached_property
    def run_days(self) -> list[date]:
        """Dates of the daily runs, taken from the staged transaction files."""
        return collect_distinct_dates(self.staged(TRANSACTIONS), "file_dt")

    @cached_property
    def evidence(self) -> FraudInputs:
        """Fraud rule inputs, materialized because each is read by several rules."""
        return self._evidence_with(self.transactions)

    def evidence_for(self, days: Collection[date], lookback: timedelta) -> FraudInputs:
        """Return fraud rule inputs limited to ``days`` and their lookback, to avoid sorting or writing other rows.

        Each ID in range is still deduplicated across all dates, since its first delivery may be out of range.
        """
        staged = self.staged(TRANSACTIONS)
        day_offsets = lookback_day_offsets(lookback)
        in_range = staged.where(in_days("to_date(trans_date)", days, day_offsets))
        trans_ids = broadcast_if_small(
            written(in_range.select("trans_id").distinct(), "seen-ids")
        )
        deduplicated = facts.first_deliveries(
            lookup_join(staged, trans_ids, "trans_id", "left_semi")
        )
        return self._evidence_with(
            deduplicated.where(in_days("event_day", days, day_offsets))
        )

    def _evidence_with(self, transactions: DataFrame) -> FraudInputs:
        input_builders = [
            lambda: written(transactions, "transactions"),
            lambda: written(self.terminal_history, "terminal-history"),
            lambda: written(self.blacklist, "blacklist"),
            lambda: written(self.holders, "holders"),
            lambda: self.hot_cards,
            lambda: self.heavy_cards,
        ]
        return FraudInputs(*run_concurrently(self.spark, input_builders))

    def comparison(self, dimension: Dimension) -> DataFrame:
        return scd1.compare_with_source(
            self.dimensions[dimension], self.sources[dimension], dimension
        )

    def refreshed_holders(self, now: datetime = RUN_TIME) -> DataFrame:
        """Return the card holders as they would be after a dimension refresh."""
        return build_card_holders(
            {
                dimension: scd1.apply_upserts(
                    self.comparison(dimension), dimension, now
                )
                for dimension in DIMENSIONS
            }
        )

    def warehouse(
        self,
        copied: Collection[Table] = (),
        merged: Collection[Feed] = (),
        empty: Collection[Table] = (),
    ) -> Warehouse:
        """Create a scratch warehouse with the ``copied`` tables, the facts of ``merged`` feeds and ``empty`` tables."""
        targets = [table for feed in merged for table in _MERGE_TARGETS[feed]]
        warehouse = Warehouse.scratch(self.spark).create({*copied, *targets, *empty})
        migrate_warehouse(
            warehouse,
            {table: self.table(table) for table in copied},
            {feed: self.staged(feed) for feed in merged},
        )
        return warehouse

    def full_warehouse(self) -> Warehouse:
        """Create a scratch warehouse in its state before the next daily run, with no report yet."""
        return self.warehouse(INPUT_TABLES, FEEDS, tables.ALL_TABLES)

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(name))

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"


def with_effective_to_as_string(history: DataFrame) -> DataFrame:
    """Cast ``effective_to`` to string, because the year 5999 is out of range for pandas timestamps."""
    return history.withColumn("effective_to", F.col("effective_to").cast("string"))
