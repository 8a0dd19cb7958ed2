"""Move old staged rows to cold storage and compact small files in the transaction fact table.

Both steps derive their remaining work from the tables, so an interrupted run can be completed by rerunning it.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.temporal import in_days
from tillwatch.jobs.delivery import Target, send_files
from tillwatch.schemas import Feed
from tillwatch.session import run_concurrently, written
from tillwatch.sources.inbox import filename_in
from tillwatch.warehouse import Table, Warehouse, tables

ROWS_PER_FILE = 1_000_000


def compact(
    warehouse: Warehouse,
    before: date,
    cold_store: Target,
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Archive staged rows older than ``before`` whose files are in the load log, and compact the fact table."""
    expire_tasks = [
        partial(_expire_staged_rows, warehouse, table, before, cold_store)
        for table in tables.STAGING_TABLES.values()
    ]
    run_concurrently(
        warehouse.spark,
        [*expire_tasks, partial(_compact_small_files, warehouse, rows_per_file)],
    )


def read_staged_with_archive(
    warehouse: Warehouse, cold_store: Target | None
) -> dict[Feed, DataFrame]:
    """Return each feed's staged rows, including those that compaction has moved to ``cold_store``."""
    return {
        feed: (
            warehouse.rows(table).unionByName(cold_store.read(table))
            if cold_store
            else warehouse.rows(table)
        )
        for feed, table in tables.STAGING_TABLES.items()
    }


def compute_storage_stats(warehouse: Warehouse, table: Table) -> DataFrame:
    """Count ``rows`` and data ``files`` per ``row_day`` (event day for the fact table, file date for staging)."""
    date_column = "event_day" if table is tables.TRANSACTION_FACT else "file_dt"
    row_files_df = warehouse.read(table).selectExpr(
        f"{date_column} AS row_day", "input_file_name() AS file"
    )
    return row_files_df.groupBy("row_day").agg(
        F.count("*").alias("rows"), F.countDistinct("file").alias("files")
    )


def _expire_staged_rows(
    warehouse: Warehouse, table: Table, before: date, cold_store: Target
) -> None:
    staged_df = warehouse.read(table)
    is_expired = F.expr(f"file_dt < DATE '{before}'")
    expired_files_df = staged_df.filter(is_expired).select("filename").distinct()
    loaded_files_df = expired_files_df.join(
        warehouse.read(tables.FILE_LOAD_LOG), "filename", "left_semi"
    )
    if filenames := [row.filename for row in loaded_files_df.collect()]:
        send_files(
            cold_store, table, staged_df.filter(filename_in(filenames) & is_expired)
        )
        warehouse.replace(
            table, staged_df.filter(filename_in(filenames) & ~is_expired), filenames
        )


def _compact_small_files(warehouse: Warehouse, rows_per_file: int) -> None:
    fact_table = tables.TRANSACTION_FACT
    stats_df = compute_storage_stats(warehouse, fact_table).withColumn(
        "wanted", F.ceil(F.col("rows") / rows_per_file)
    )
    fragmented_days_df = written(stats_df.filter("files > wanted"), "scattered-days")
    if days := [row.row_day for row in fragmented_days_df.collect()]:
        fact_df = (
            warehouse.read(fact_table)
            .filter(in_days("event_day", days))
            .join(fragmented_days_df, F.expr("event_day <=> row_day"))
        )
        repartitioned_df = fact_df.repartition(
            "event_day", F.pmod(F.xxhash64("trans_id"), F.col("wanted"))
        )
        warehouse.replace(fact_table, repartitioned_df, days, regroup=False)
