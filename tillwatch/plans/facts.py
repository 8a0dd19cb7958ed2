"""Queries for the two fact tables, the SCD2 terminal history and transaction enrichment."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.fraud.evidence import join_card_holders, join_terminal_history
from tillwatch.functions.temporal import instant, in_days
from tillwatch.jobs.merging import merge_terminals
from tillwatch.operators import scd2
from tillwatch.operators.bags import collect_distinct_dates
from tillwatch.plans.dataset import RUN_TIME, Dataset, with_effective_to_as_string
from tillwatch.schemas import BLACKLIST, TERMINALS, TRANSACTIONS
from tillwatch.warehouse import tables


def merge_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the transaction fact partitioned by event day, keeping the first delivered row per ID."""
    warehouse = Dataset(spark, data_dir).warehouse(merged=[TRANSACTIONS])
    return warehouse.read(tables.TRANSACTION_FACT).select(
        *TRANSACTIONS.columns, "file_dt"
    )


def merge_blacklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the blacklist fact, deduplicated by passport and entry date, with the earliest file date."""
    warehouse = Dataset(spark, data_dir).warehouse(merged=[BLACKLIST])
    return warehouse.read(tables.BLACKLIST_FACT).select(
        *BLACKLIST.columns, "first_file_dt"
    )


def terminal_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the SCD2 terminal history, with validity ranges and deletion flags, from all staged snapshots."""
    return with_effective_to_as_string(
        Dataset(spark, data_dir)
        .warehouse(merged=[TERMINALS])
        .rows(tables.TERMINAL_HISTORY)
    )


def apply_terminal_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest snapshot into the history built from earlier ones and return the affected versions."""
    data = Dataset(spark, data_dir)
    staged = data.staged(TERMINALS)
    snapshot_dates = collect_distinct_dates(staged, "file_dt")
    earlier_dates = snapshot_dates[:-1]
    latest_dates = snapshot_dates[-1:]
    warehouse = data.warehouse(
        empty=[tables.TERMINAL_HISTORY, tables.MERGED_SNAPSHOTS, tables.MERGE_REJECTS]
    )
    merge_terminals(
        warehouse, staged.filter(~in_days("file_dt", latest_dates)), dates=earlier_dates
    )
    merge_terminals(
        warehouse,
        staged.filter(in_days("file_dt", latest_dates)),
        "latest",
        latest_dates,
    )
    close_action = F.expr("IF(deleted_flg = 1, 'deleted', 'closed')")
    action = F.when(in_days("since", latest_dates), "opened").when(
        in_days("until", latest_dates), close_action
    )
    versions = scd2.with_validity_dates(
        warehouse.rows(tables.TERMINAL_HISTORY)
    ).withColumn("action", action)
    return with_effective_to_as_string(
        versions.filter("action IS NOT NULL").drop("since", "until")
    )


def terminal_snapshot_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a change feed of terminals added, updated, deleted or restored between snapshots."""
    changes = scd2.build_change_feed(
        Dataset(spark, data_dir).terminal_history, "terminal_id", TERMINALS.values
    )
    value_exprs = [
        f"{side}.{name} AS {name.replace('terminal', side)}"
        for side in ("old", "new")
        for name in TERMINALS.values
    ]
    return changes.selectExpr("terminal_id", "file_dt", "change_type", *value_exprs)


def current_terminals(
    spark: SparkSession,
    data_dir: str,
    as_of_times: Sequence[datetime] = (RUN_TIME, datetime(2024, 3, 15, 12)),
) -> DataFrame:
    """Return the terminal versions valid at each timestamp in ``as_of_times``."""
    versions = Dataset(spark, data_dir).terminal_history.select(
        F.explode(F.array(*map(instant, as_of_times))).alias("as_of"), "*"
    )
    return with_effective_to_as_string(
        versions.filter(scd2.valid_at_sql("as_of")).drop("deleted_flg")
    )


def transactions_with_holder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich transactions with cardholder details, dropping rows with no matching card, account or client."""
    data = Dataset(spark, data_dir)
    holder_cols = [
        "account_num",
        "valid_to",
        "client_id",
        "passport",
        "passport_valid_to",
        "fio",
        "phone",
    ]
    enriched = join_card_holders(
        data.transactions, data.holders, data.transactions, spread_by="trans_id"
    )
    return enriched.select("trans_id", "trans_date", "card_num", *holder_cols)


def transactions_with_terminal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each transaction to the terminal version valid at the transaction time."""
    data = Dataset(spark, data_dir)
    return join_terminal_history(data.transactions, data.terminal_history).select(
        "trans_id",
        "trans_date",
        "card_num",
        "terminal",
        "terminal_type",
        "terminal_city",
        "effective_from",
    )
