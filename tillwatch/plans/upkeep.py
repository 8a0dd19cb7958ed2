"""Warehouse maintenance jobs: recovery, rollback, compaction and export."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.fraud.rules import EvaluationScope, find_all_hits
from tillwatch.jobs import compaction, delivery, recovery, rollback
from tillwatch.jobs.reporting import rebuild_report, read_fraud_inputs
from tillwatch.operators.bags import collect_distinct_dates, union_all
from tillwatch.operators.sizing import spread, estimate_num_tasks
from tillwatch.plans.dataset import RUN_TIME, Dataset
from tillwatch.schemas import FEEDS
from tillwatch.session import scratch_path, scratch_scope, written
from tillwatch.warehouse import Table, Warehouse, tables
from tillwatch.warehouse.tracking import ChangeTrackingWarehouse

WITHDRAWN_FILES = (
    "transactions_09032024.txt",
    "terminals_20032024.xlsx",
    "passport_blacklist_28032024.xlsx",
)

# Tables that a rollback can modify, mapped to their date columns.
_DATE_COLUMN_BY_TABLE = {
    **dict.fromkeys([*tables.STAGING_TABLES.values(), tables.FILE_LOAD_LOG], "file_dt"),
    tables.TRANSACTION_FACT: "trans_date",
    tables.BLACKLIST_FACT: "entry_dt",
    tables.TERMINAL_HISTORY: "effective_from",
    tables.REPORT: "event_dt",
}

# Rows are compared as serialized text, which is several times their size on disk.
_TEXT_SIZE_FACTOR = 4


def recover_skipped_deliveries(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Recover files skipped by name. Return each row's outcome, with alert counts for recovered transactions."""
    dataset = Dataset(spark, data_dir)
    warehouse = _reported_warehouse(dataset, now)
    recovery.recover_skipped_files(warehouse, dataset.inbox, now)
    recovered_df = warehouse.read(tables.TRANSACTION_FACT).filter(
        F.col("load_id").startswith(recovery.RECOVERY_LOAD_ID)
    )
    event_days = collect_distinct_dates(recovered_df, "event_day")
    hits_df = find_all_hits(
        read_fraud_inputs(warehouse, event_days), EvaluationScope(event_days)
    ).select("trans_id", "alerts")
    alerts_df = (
        recovered_df.join(hits_df, "trans_id", "left")
        .groupBy("trans_id")
        .agg(F.expr("zeroifnull(sum(alerts)) AS alerts"))
    )
    outcomes_df = warehouse.read(recovery.RECOVERY_OUTCOMES).join(
        alerts_df, "trans_id", "left"
    )
    return outcomes_df.selectExpr(
        *recovery.RECOVERY_OUTCOMES.columns,
        "IF(outcome = 'recovered', alerts, NULL) AS alerts",
    )


def roll_back_loads(
    spark: SparkSession,
    data_dir: str,
    filenames: Collection[str] = WITHDRAWN_FILES,
    now: datetime = RUN_TIME,
) -> DataFrame:
    """Roll back file loads after the report is built. Return counts of removed and added rows per table and day."""
    warehouse = _reported_warehouse(Dataset(spark, data_dir), now)
    with scratch_scope(spark) as materialize:
        tracked_warehouse = ChangeTrackingWarehouse(
            warehouse, _DATE_COLUMN_BY_TABLE, materialize
        )
        rollback.roll_back(tracked_warehouse, filenames, now)
    changes_df = union_all(
        _read_changed_file_rows(tracked_warehouse, table)
        for table in _DATE_COLUMN_BY_TABLE
    )
    return (
        spread(
            changes_df,
            "table_name",
            "row_day",
            "cells",
            tasks=estimate_num_tasks(changes_df, weight=_TEXT_SIZE_FACTOR),
        )
        .groupBy("table_name", "row_day", "cells")
        .agg(F.sum("change").alias("change"))
        .filter("change != 0")
        .groupBy("table_name", "row_day")
        .agg(
            F.expr("sum(greatest(-change, 0)) AS rows_removed"),
            F.expr("sum(greatest(change, 0)) AS rows_added"),
        )
    )


def compact_warehouse(
    spark: SparkSession,
    data_dir: str,
    before: date = date(2024, 3, 19),
    cold_folder: str | None = None,
) -> DataFrame:
    """Compact a warehouse whose fact table has files per load day. Return row and file counts per table and day."""
    dataset = Dataset(spark, data_dir)
    fact_table = tables.TRANSACTION_FACT
    staging_tables = tables.STAGING_TABLES.values()
    warehouse = dataset.warehouse(
        [*staging_tables, tables.FILE_LOAD_LOG], empty=[fact_table]
    )
    load_number = F.array_position(
        F.lit(dataset.run_days).cast("array<date>"), F.col("file_dt")
    ).cast("int")
    warehouse.append(
        fact_table,
        dataset.transactions.repartitionById(len(dataset.run_days) + 1, load_number),
        regroup=False,
    )

    def get_storage_stats(*columns: str) -> DataFrame:
        return union_all(
            compaction.compute_storage_stats(warehouse, table).selectExpr(
                f"'{table.name}' AS table_name", "row_day", *columns
            )
            for table in (*staging_tables, fact_table)
        )

    initial_stats_df = written(get_storage_stats("files AS files_before"), "footprints")
    cold_store = delivery.FolderTarget(
        spark, cold_folder or scratch_path(spark, "cold-store")
    )
    compaction.compact(warehouse, before, cold_store)
    archived_dfs = [
        cold_store.read(table).selectExpr(
            f"'{table.name}' AS table_name", "file_dt AS row_day", "1L AS rows_moved"
        )
        for table in staging_tables
    ]
    metrics_df = union_all(
        [
            initial_stats_df,
            get_storage_stats("rows AS rows_kept", "files AS files_after"),
            *archived_dfs,
        ]
    )
    metric_names = ("rows_kept", "rows_moved", "files_before", "files_after")
    return metrics_df.groupBy("table_name", "row_day").agg(
        *[F.zeroifnull(F.sum(name)).alias(name) for name in metric_names]
    )


def export_staging(
    spark: SparkSession, data_dir: str, first_until: date = date(2024, 3, 20)
) -> DataFrame:
    """Export staging data to a folder through ``first_until``, then the remainder. Return exported totals per file."""
    dataset = Dataset(spark, data_dir)
    target = delivery.FolderTarget(spark, scratch_path(spark, "export"))
    for predicate in (f"file_dt <= DATE '{first_until}'", "true"):
        delivery.deliver_pending_files(
            spark,
            {feed: dataset.staged(feed).filter(predicate) for feed in FEEDS},
            target,
        )
    totals_df = union_all(
        delivery.compute_file_totals(target.read(table), table)
        for table in tables.STAGING_TABLES.values()
    )
    return target.read(delivery.DELIVERED_FILES).join(
        totals_df.drop("checksum"), ["table_name", *delivery.FILE]
    )


def _read_changed_file_rows(
    warehouse: ChangeTrackingWarehouse, table: Table
) -> DataFrame:
    """Read rows from a table's removed and added files. Data files are immutable, so all other rows cancel out."""
    snapshots = ((warehouse.before(table), -1), (warehouse.after(table), 1))
    return union_all(
        df.withColumn("change", F.lit(sign)) for df, sign in snapshots
    ).selectExpr(
        f"'{table.name}' AS table_name",
        f"date({_DATE_COLUMN_BY_TABLE[table]}) AS row_day",
        f"to_json(array({', '.join(f'string({name})' for name in table.columns)})) AS cells",
        "change",
    )


def _reported_warehouse(dataset: Dataset, now: datetime) -> Warehouse:
    with scratch_scope(dataset.spark):
        warehouse = dataset.full_warehouse()
        rebuild_report(warehouse, now)
    return warehouse
