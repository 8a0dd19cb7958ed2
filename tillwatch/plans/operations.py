"""Warehouse-level jobs: initialisation, the daily run, recovery and reset."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.jobs import maintenance
from tillwatch.jobs.daily import DailyRun, RunCheckpoint
from tillwatch.jobs.reporting import rebuild_report
from tillwatch.plans.dataset import INPUT_TABLES, RUN_TIME, Dataset
from tillwatch.schemas import TRANSACTIONS
from tillwatch.session import written
from tillwatch.warehouse import Warehouse, tables


def daily_run(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Refresh the dimensions, load new inbox files, then build and backfill the report. Returns the report table."""
    data = Dataset(spark, data_dir)
    warehouse = data.full_warehouse()
    DailyRun(warehouse, now, data.sources, data.inbox).run()
    return warehouse.rows(tables.REPORT)


def first_run(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Bootstrap an empty warehouse from the source tables and the inbox. Returns the report table."""
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    DailyRun(warehouse, now, data.sources, data.inbox).run()
    return warehouse.rows(tables.REPORT)


def process_inbox(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Run the daily job without a dimension refresh and return the file load log.

    New entries include the staged row count, the feed's last load date and, for transactions, the day's alert count.
    """
    data = Dataset(spark, data_dir)
    warehouse = data.full_warehouse()
    DailyRun(warehouse, now, inbox=data.inbox).run()
    alert_counts = (
        warehouse.read(tables.REPORT).groupBy(F.expr("event_day AS file_dt")).count()
    )
    return (
        warehouse.read(tables.FILE_LOAD_LOG)
        .join(warehouse.read(tables.LAST_LOAD_DATES), "source_name", "left")
        .join(alert_counts, "file_dt", "left")
        .selectExpr(
            "source_name",
            "filename",
            "file_dt",
            "processed_at",
            "status",
            "rows_staged",
            "IF(rows_staged IS NOT NULL, last_dt, NULL) AS last_dt",
            f"IF(rows_staged IS NOT NULL AND source_name = '{TRANSACTIONS.name}', zeroifnull(count), NULL) AS alerts",
        )
    )


def init_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and seed the warehouse, then rerun creation to exercise idempotency. Returns the table inventory."""
    warehouse = Dataset(spark, data_dir).warehouse(
        copied=INPUT_TABLES, empty=tables.CORE_TABLES
    )
    return maintenance.build_table_inventory(warehouse.create())


def resume_stopped_run(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Simulate failure recovery. Returns per-table row counts, which must match an uninterrupted run.

    The run is interrupted after staging, after the merges and after its first report day. It is then
    resumed to completion and rerun once more, which should be a no-op.
    """
    data = Dataset(spark, data_dir)
    warehouse = data.full_warehouse()
    create_run = partial(DailyRun, warehouse, now, data.sources, data.inbox)
    for checkpoint in (
        RunCheckpoint.STAGED,
        RunCheckpoint.MERGED,
        RunCheckpoint.REPORTED,
    ):
        create_run(days_per_write=1).run(until=checkpoint)
    create_run().run()
    create_run().run()
    return _get_row_counts(warehouse, "row_count")


def reset_warehouse(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Populate a warehouse and its report, then reset it. Returns per-table row counts before and after."""
    warehouse = Dataset(spark, data_dir).full_warehouse()
    rebuild_report(warehouse, now)
    counts_before = written(_get_row_counts(warehouse, "rows_before"), "row-counts")
    maintenance.reset(warehouse)
    return counts_before.join(_get_row_counts(warehouse, "rows_after"), "name")


def _get_row_counts(warehouse: Warehouse, count_col: str) -> DataFrame:
    return (
        maintenance.build_table_inventory(warehouse)
        .filter("kind = 'table'")
        .selectExpr("name", f"row_count AS {count_col}")
    )
