"""Inbox ingestion steps: discover, validate, read, stage and load the three feeds."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.jobs.loading import InboxLoad, make_load_id
from tillwatch.jobs.merging import INITIAL_LOAD_ID
from tillwatch.plans.dataset import RUN_TIME, Dataset, with_effective_to_as_string
from tillwatch.schemas import BLACKLIST, FEEDS, TERMINALS, TRANSACTIONS, Feed
from tillwatch.session import ensure_dir, scratch_path
from tillwatch.sources import inbox
from tillwatch.sources.export import export_files
from tillwatch.sources.feeds import FeedFiles
from tillwatch.sources.files import list_folder, with_sha256
from tillwatch.warehouse import Warehouse, tables


def discover_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every inbox file with its feed, date and state (new, loaded, bad_date or ignored)."""
    data = Dataset(spark, data_dir)
    files = inbox.classify_files(data.inbox, data.table(tables.FILE_LOAD_LOG))
    return files.select(
        "path", "filename", "source_name", "file_dt", "state", "size_bytes"
    )


def plan_load_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """List new filenames with their load order, sizes and the report days they trigger (dry run)."""
    return inbox.assign_load_order(_list_new_files(spark, data_dir))


def read_transaction_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw string fields of all valid new transaction files, regardless of layout."""
    rows = FeedFiles.open(_list_new_files(spark, data_dir), [TRANSACTIONS]).raw_rows(
        TRANSACTIONS
    )
    return rows.selectExpr("path", "row_no AS line_no", "raw.*", "surplus_cells")


def read_terminal_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all valid new terminal workbooks, including each row's source file and row number."""
    rows = FeedFiles.open(_list_new_files(spark, data_dir), [TERMINALS]).raw_rows(
        TERMINALS
    )
    return rows.select("path", "row_no", "raw.*", "file_dt", "filename")


def read_blacklist_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all valid new blacklist workbooks, parsing both Excel serial dates and text dates."""
    rows = FeedFiles.open(_list_new_files(spark, data_dir), [BLACKLIST]).checked_rows(
        BLACKLIST
    )
    bad_date_expr = "entry_dt IS NULL AND raw.entry_dt IS NOT NULL AS bad_date"
    return rows.selectExpr(
        "path", "row_no", *BLACKLIST.columns, bad_date_expr, "file_dt", "filename"
    )


def check_feed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each new file's validation result and whether its filename is accepted. Records rejected files."""
    load = _start_staging_load(Dataset(spark, data_dir), FEEDS)
    load.list_refused()
    return load.checks().select(
        "path", "filename", "verdict", "missing", "stale", "accepted"
    )


def stage_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and stage the accepted transaction files. Returns the staged rows."""
    load = _start_staging_load(Dataset(spark, data_dir), [TRANSACTIONS])
    load.stage()
    return load.staged(TRANSACTIONS).selectExpr(
        "path", "row_no AS line_no", *tables.STAGING_TABLES[TRANSACTIONS].columns
    )


def quarantine_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all three feeds. Returns the quarantined rows with their rejection reasons."""
    load = _start_staging_load(Dataset(spark, data_dir), FEEDS)
    load.stage()
    return load.warehouse.read(tables.FEED_REJECTS).select(
        "path", "row_no", "source_name", "reason"
    )


def load_transaction_files(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Load the new transaction files end to end. Returns the rows inserted into the fact table."""
    load = _load_feed(Dataset(spark, data_dir), TRANSACTIONS, now)
    inserted = load.warehouse.read(tables.TRANSACTION_FACT).filter(
        F.col("load_id") == load.load_id
    )
    return inserted.select(*TRANSACTIONS.columns, "file_dt")


def load_terminal_files(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Load the new terminal snapshots end to end. Returns the full terminal history."""
    load = _load_feed(Dataset(spark, data_dir), TERMINALS, now)
    return with_effective_to_as_string(load.warehouse.rows(tables.TERMINAL_HISTORY))


def load_blacklist_files(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Load the new blacklist workbooks end to end. Returns the full fact table with an ``is_new`` flag."""
    load = _load_feed(Dataset(spark, data_dir), BLACKLIST, now)
    is_new = F.col("load_id") == load.load_id
    return load.warehouse.read(tables.BLACKLIST_FACT).select(
        *BLACKLIST.columns, is_new.alias("is_new")
    )


def repair_terminal_history(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Merge late-arriving terminal snapshots from the inbox into the history. Returns the full history."""
    data = Dataset(spark, data_dir)
    warehouse = _create_feed_warehouse(data, TERMINALS)
    InboxLoad.begin_repair(warehouse, data.inbox, make_load_id(now)).run(now)
    return with_effective_to_as_string(warehouse.rows(tables.TERMINAL_HISTORY))


def archive_loaded_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the accepted files and export them to a directory. Returns their paths, sizes and checksums."""
    load = _start_staging_load(Dataset(spark, data_dir), FEEDS)
    load.warehouse.create([tables.ARCHIVED_FILES])
    load.archive()
    export_dir = scratch_path(spark, "archive")
    ensure_dir(spark, export_dir)
    export_files(load.warehouse.rows(tables.ARCHIVED_FILES), export_dir)
    exported_files = list_folder(spark, export_dir).repartition(
        spark.sparkContext.defaultParallelism, "path"
    )
    return with_sha256(exported_files).select("path", "size_bytes", "sha256")


def _list_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    data = Dataset(spark, data_dir)
    return inbox.filter_new_files(data.inbox, data.table(tables.FILE_LOAD_LOG))


def _start_staging_load(data: Dataset, feeds: Sequence[Feed]) -> InboxLoad:
    """Start a staging-only load in a warehouse seeded with only the metadata of previous loads."""
    staging_tables = [tables.STAGING_TABLES[feed] for feed in feeds]
    warehouse = data.warehouse(
        [tables.FILE_LOAD_LOG],
        empty=[
            *staging_tables,
            tables.MERGED_SNAPSHOTS,
            tables.REJECTED_FILES,
            tables.FEED_REJECTS,
        ],
    )
    if TERMINALS in feeds:
        snapshot_dates = (
            data.staged(TERMINALS)
            .select("file_dt", F.lit(INITIAL_LOAD_ID).alias("load_id"))
            .distinct()
        )
        warehouse.append(tables.MERGED_SNAPSHOTS, snapshot_dates)
    return InboxLoad.begin(warehouse, data.inbox, "trial", feeds)


def _create_feed_warehouse(data: Dataset, feed: Feed) -> Warehouse:
    return data.warehouse(
        [tables.FILE_LOAD_LOG],
        [feed],
        [tables.STAGING_TABLES[feed], tables.LAST_LOAD_DATES, *tables.AUDIT_TABLES],
    )


def _load_feed(data: Dataset, feed: Feed, now: datetime) -> InboxLoad:
    load = InboxLoad.begin(
        _create_feed_warehouse(data, feed), data.inbox, make_load_id(now), [feed]
    )
    load.run(now)
    return load
