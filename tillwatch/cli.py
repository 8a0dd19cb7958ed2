"""Run the warehouse's jobs from a command line or a scheduler."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from datetime import date, datetime, timedelta
from pathlib import Path

from pyspark.sql import DataFrame

from tillwatch.fraud.rules import Thresholds
from tillwatch.jobs import (
    compaction,
    delivery,
    maintenance,
    recovery,
    reporting,
    rollback,
)
from tillwatch.jobs.daily import DailyRun
from tillwatch.jobs.dimensions import land_sources
from tillwatch.jobs.loading import InboxLoad, make_load_id
from tillwatch.session import build_session, scratch_scope
from tillwatch.sources.database import Database
from tillwatch.sources.export import export_files
from tillwatch.sources.inbox import INBOX_SCHEMA, read_inbox_folder
from tillwatch.sources.operational import (
    Sources,
    read_source_database,
    read_source_files,
    read_source_tables,
)
from tillwatch.streaming.loads import InboxPoller, InboxStream
from tillwatch.warehouse import Warehouse, tables


def main(arguments: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillwatch").setLevel(logging.INFO)
    spark = build_session()
    with scratch_scope(spark):
        options.command(Warehouse(spark, options.warehouse, options.name), options)


def run(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Set up, refresh the dimensions, load the inbox and report."""
    sources = _read_sources(warehouse, options)
    inbox = _read_inbox(warehouse, options)
    DailyRun(
        warehouse,
        _resolve_run_time(options),
        sources,
        inbox,
        _build_thresholds(options),
        options.time_format,
    ).run()


def init(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Create the tables that are missing."""
    warehouse.create(id_buckets=options.id_buckets)


def refresh(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Refresh the card, account and client dimensions."""
    DailyRun(
        warehouse, _resolve_run_time(options), sources=_read_sources(warehouse, options)
    ).run()


def process(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Load the new inbox files, report their days and backfill."""
    inbox = _read_inbox(warehouse, options)
    DailyRun(
        warehouse,
        _resolve_run_time(options),
        None,
        inbox,
        _build_thresholds(options),
        options.time_format,
    ).run()


def report(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Rebuild the report of the given days, or else of the days that have none."""
    warehouse.create()
    days = options.days or reporting.find_missing_report_days(warehouse)
    reporting.rebuild_report(
        warehouse, _resolve_run_time(options), days, _build_thresholds(options)
    )


def repair(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Fit delayed terminal snapshots from the inbox into the history."""
    now = _resolve_run_time(options)
    InboxLoad.begin_repair(
        warehouse.create(), _read_inbox(warehouse, options), make_load_id(now)
    ).run(now)


def watch(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Consume the inbox as a stream and keep the report current."""
    job = InboxStream(
        warehouse,
        lambda: _resolve_run_time(options),
        _build_thresholds(options),
        options.time_format,
        options.archive,
    )
    if options.inbox_table:
        stream = warehouse.spark.readStream.schema(INBOX_SCHEMA).parquet(
            options.inbox_table
        )
    else:
        job = InboxPoller(job, options.inbox, options.flat)
        stream = job.ticks()
    job.start(stream, options.checkpoint, options.every).awaitTermination()


def recover(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Bring in the missing rows of inbox files whose names were already loaded."""
    inbox = _read_inbox(warehouse, options)
    cold_store = _build_cold_store(warehouse, options)
    recovery.recover_skipped_files(
        warehouse.create(),
        inbox,
        _resolve_run_time(options),
        _build_thresholds(options),
        options.time_format,
        cold_store,
    )


def withdraw(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Roll wrongly loaded files back, so that corrected ones can be loaded."""
    cold_store = _build_cold_store(warehouse, options)
    rollback.roll_back(
        warehouse.create(),
        options.filenames,
        _resolve_run_time(options),
        _build_thresholds(options),
        cold_store,
    )


def compact(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Move old staged rows to a cold store, and merge the transaction fact's small files."""
    compaction.compact(
        warehouse.create(), options.before, _build_cold_store(warehouse, options)
    )


def deliver(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Copy the staged files that a database or folder has not had yet."""
    if options.to_folder:
        target = delivery.FolderTarget(warehouse.spark, options.to_folder)
    else:
        target = delivery.DatabaseTarget(
            _build_database(warehouse, options.to_database, options),
            options.target_tables,
        )
    warehouse.create(tables.STAGING_TABLES.values())
    delivery.deliver_pending_files(
        warehouse.spark,
        {feed: warehouse.rows(table) for feed, table in tables.STAGING_TABLES.items()},
        target,
    )


def export(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Write the archive of loaded files out to a folder, skipping those already there."""
    export_files(
        warehouse.create([tables.ARCHIVED_FILES]).rows(tables.ARCHIVED_FILES),
        options.folder,
    )


def reset(warehouse: Warehouse, options: argparse.Namespace) -> None:
    """Empty the twelve business tables."""
    maintenance.reset(warehouse.create())


def _resolve_run_time(options: argparse.Namespace) -> datetime:
    return options.now or datetime.now().replace(microsecond=0)


def _build_thresholds(options: argparse.Namespace) -> Thresholds:
    return Thresholds(
        options.hop_minutes, options.guessing_attempts, options.guessing_minutes
    )


def _build_cold_store(
    warehouse: Warehouse, options: argparse.Namespace
) -> delivery.Target | None:
    return (
        delivery.FolderTarget(warehouse.spark, options.cold_store)
        if options.cold_store
        else None
    )


def _build_database(
    warehouse: Warehouse, url: str, options: argparse.Namespace
) -> Database:
    lines = (
        options.database_properties.read_text().splitlines()
        if options.database_properties
        else []
    )
    pairs = (
        line.split("=", 1) for line in lines if "=" in line and not line.startswith("#")
    )
    return Database(
        warehouse.spark,
        url,
        {name.strip(): value.strip() for name, value in pairs},
        options.connections,
    )


def _read_sources(warehouse: Warehouse, options: argparse.Namespace) -> Sources:
    if options.source_database:
        database = _build_database(warehouse, options.source_database, options)
        return land_sources(
            warehouse, read_source_database(database, options.database_tables)
        )
    if options.source_tables:
        return read_source_tables(warehouse.spark, options.source_tables)
    return read_source_files(warehouse.spark, options.source_files)


def _read_inbox(warehouse: Warehouse, options: argparse.Namespace) -> DataFrame:
    if options.inbox_table:
        return warehouse.spark.read.schema(INBOX_SCHEMA).parquet(options.inbox_table)
    return read_inbox_folder(warehouse.spark, options.inbox, options.flat)


def _minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def _build_parser() -> argparse.ArgumentParser:
    common, sources, database, inbox, rules = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    common.add_argument(
        "--warehouse", required=True, metavar="FOLDER", help="the warehouse's root"
    )
    common.add_argument(
        "--name",
        help="prefix of its catalog databases (default: derived from the root)",
    )
    common.add_argument(
        "--now",
        type=datetime.fromisoformat,
        help="the run's clock (default: the present time)",
    )

    source = sources.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--source-files",
        metavar="PATTERN",
        help="Parquet paths, such as /export/src_{name}.parquet",
    )
    source.add_argument(
        "--source-tables",
        metavar="PATTERN",
        help="catalog tables, such as bank.public.{name}",
    )
    source.add_argument("--source-database", metavar="URL", help="a JDBC address")
    sources.add_argument(
        "--database-tables",
        default="public.{name}",
        metavar="PATTERN",
        help="the tables there",
    )

    database.add_argument(
        "--database-properties",
        type=Path,
        metavar="FILE",
        help="lines such as user=NAME",
    )
    database.add_argument(
        "--connections",
        type=int,
        default=Database.connections,
        help="how many to use per table",
    )

    place = inbox.add_mutually_exclusive_group(required=True)
    place.add_argument(
        "--inbox",
        metavar="FOLDER",
        help="a folder with one subfolder of files per office",
    )
    place.add_argument(
        "--inbox-table",
        metavar="PATH",
        help="a Parquet table of path, modified_at and content",
    )
    inbox.add_argument(
        "--flat", action="store_true", help="the files lie directly in the inbox folder"
    )
    inbox.add_argument(
        "--time-format",
        action="append",
        default=[],
        help="also accept times like 'dd.MM.yyyy HH:mm'",
    )

    usual = Thresholds()
    rules.add_argument(
        "--hop-minutes",
        type=_minutes,
        default=usual.hop_within,
        help="longest time between two cities",
    )
    rules.add_argument(
        "--guessing-attempts",
        type=int,
        default=usual.guessing_attempts,
        help="shortest guessing run",
    )
    rules.add_argument(
        "--guessing-minutes",
        type=_minutes,
        default=usual.guessing_within,
        help="longest guessing run",
    )

    parser = argparse.ArgumentParser(prog="tillwatch", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command, *parents: argparse.ArgumentParser) -> argparse.ArgumentParser:
        added = commands.add_parser(
            command.__name__, parents=[common, *parents], help=command.__doc__
        )
        added.set_defaults(command=command)
        return added

    add(run, sources, database, inbox, rules)
    add(init).add_argument(
        "--id-buckets",
        type=int,
        help="buckets of a new warehouse's index of transaction ids",
    )
    add(refresh, sources, database)
    add(process, inbox, rules)
    add(report, rules).add_argument(
        "days", nargs="*", type=date.fromisoformat, metavar="DAY"
    )
    add(repair, inbox)
    watcher = add(watch, inbox, rules)
    watcher.add_argument(
        "--checkpoint",
        required=True,
        metavar="FOLDER",
        help="where the stream keeps its position",
    )
    watcher.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '1 minute' (default: catch up and end)",
    )
    watcher.add_argument(
        "--archive", action="store_true", help="keep a copy of each loaded file"
    )
    recoverer = add(recover, inbox, rules)
    withdrawal = add(withdraw, rules)
    withdrawal.add_argument("filenames", nargs="+", metavar="FILENAME")
    for command in (recoverer, withdrawal):
        command.add_argument(
            "--cold-store",
            metavar="FOLDER",
            help="where compact has moved staged rows, if it has",
        )
    housekeeping = add(compact)
    housekeeping.add_argument(
        "--before",
        required=True,
        type=date.fromisoformat,
        help="the first file date to keep",
    )
    housekeeping.add_argument(
        "--cold-store",
        required=True,
        metavar="FOLDER",
        help="where older staged rows go",
    )
    copier = add(deliver, database)
    copier.add_argument(
        "--target-tables",
        default="stg.{name}",
        metavar="PATTERN",
        help="the database's tables",
    )
    target = copier.add_mutually_exclusive_group(required=True)
    target.add_argument(
        "--to-folder", metavar="FOLDER", help="a folder of Parquet tables"
    )
    target.add_argument("--to-database", metavar="URL", help="a JDBC address")
    add(export).add_argument("folder", metavar="FOLDER")
    add(reset).add_argument(
        "--yes",
        action="store_true",
        required=True,
        help="confirm that all rows are to go",
    )
    return parser
