"""Load new inbox files: validate, stage, merge, archive and record them.

The file load log is written last. Until then a file counts as new, and all earlier steps are
idempotent, so an interrupted load can be completed by rerunning it.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.jobs import merging
from tillwatch.operators.bags import collect_distinct_dates, union_all
from tillwatch.operators.sizing import is_small
from tillwatch.schemas import FEEDS, TERMINALS, Feed
from tillwatch.session import run_concurrently, written
from tillwatch.sources.feeds import FeedFiles
from tillwatch.sources.files import split_into_blocks
from tillwatch.sources.inbox import (
    feed_name_from_path,
    file_name,
    filename_in,
    filter_new_files,
)
from tillwatch.warehouse import Warehouse, tables

log = logging.getLogger(__name__)

ARCHIVE_SUFFIX = ".backup"
LOADED_STATUS = "DONE"

_LOAD_PREFIX = "inbox-"


def make_load_id(now: datetime) -> str:
    return f"{now:%Y%m%dT%H%M%S}"


def finished_snapshots(warehouse: Warehouse) -> list[date]:
    """Return the dates of merged terminal snapshots, excluding those from unfinished inbox loads.

    A snapshot that an interrupted load merged but never recorded must not make its own files stale on retry.
    """
    if warehouse.is_empty(tables.MERGED_SNAPSHOTS):
        return []
    direct_merges_df = warehouse.read(tables.MERGED_SNAPSHOTS).filter(
        ~F.col("load_id").startswith(_LOAD_PREFIX)
    )
    logged_loads_df = warehouse.read(tables.FILE_LOAD_LOG).filter(
        f"source_name = '{TERMINALS.name}' AND rows_staged IS NOT NULL"
    )
    return collect_distinct_dates(
        union_all([direct_merges_df, logged_loads_df]), "file_dt"
    )


@dataclass(frozen=True)
class FileStatus:
    """Validation status of a new file name. There is at most one per feed and day, shared by all offices.

    It is ``complete`` if every office's file is valid; a partial terminal snapshot would delete the
    omitted terminals. It is ``stale`` if it is a snapshot that is no newer than the stored history.
    """

    feed: Feed
    filename: str
    file_dt: date
    complete: bool
    stale: bool


@dataclass(frozen=True)
class InboxLoad:
    """A single inbox load, tracking the new file ``names`` and the subset ``accepted`` for loading."""

    warehouse: Warehouse
    inbox: DataFrame
    load_id: str
    files: FeedFiles
    names: Sequence[FileStatus]
    accepted: Sequence[FileStatus]

    @classmethod
    def begin(
        cls,
        warehouse: Warehouse,
        inbox: DataFrame,
        load_id: str,
        feeds: Sequence[Feed] = FEEDS,
    ) -> InboxLoad:
        """Open the new files for ``feeds`` and accept those that are complete and not stale. No tables are written."""

        def open_files() -> FeedFiles:
            return FeedFiles.open(
                filter_new_files(inbox, warehouse.read(tables.FILE_LOAD_LOG)), feeds
            ).pinned()

        files, merged_dates = run_concurrently(
            warehouse.spark, [open_files, partial(finished_snapshots, warehouse)]
        )
        validation_df = (
            files.verdicts()
            .groupBy("source_name", "filename", "file_dt")
            .agg(F.expr("every(verdict = 'ok')"))
        )
        feeds_by_name = {feed.name: feed for feed in feeds}
        statuses = []
        for source_name, filename, file_date, is_complete in validation_df.collect():
            superseding_dates = (
                {day for day in merged_dates if day >= file_date}
                if source_name == TERMINALS.name
                else set()
            )
            if superseding_dates and not is_complete:
                # Ignore this load's own snapshots so that a rerun reports the same rejection reason.
                own_snapshots_df = warehouse.read(tables.MERGED_SNAPSHOTS).filter(
                    F.col("load_id") == _LOAD_PREFIX + load_id
                )
                superseding_dates.difference_update(
                    collect_distinct_dates(own_snapshots_df, "file_dt")
                )
            statuses.append(
                FileStatus(
                    feeds_by_name[source_name],
                    filename,
                    file_date,
                    is_complete,
                    stale=bool(superseding_dates),
                )
            )
        accepted = [
            status for status in statuses if status.complete and not status.stale
        ]
        return cls(warehouse, inbox, _LOAD_PREFIX + load_id, files, statuses, accepted)

    @classmethod
    def begin_repair(
        cls, warehouse: Warehouse, inbox: DataFrame, load_id: str
    ) -> InboxLoad:
        """Begin a load that accepts only complete, late-arriving terminal snapshots for dates not yet merged."""
        load = cls.begin(warehouse, inbox, load_id, [TERMINALS])
        merged_dates = finished_snapshots(warehouse)
        late_files = [status for status in load.names if status.stale]
        return replace(
            load,
            names=late_files,
            accepted=[
                status
                for status in late_files
                if status.complete and status.file_dt not in merged_dates
            ],
        )

    @property
    def feeds(self) -> list[Feed]:
        """The feeds with at least one accepted file."""
        return [feed for feed in FEEDS if self.dates(feed)]

    def dates(self, feed: Feed) -> list[date]:
        """Return the sorted dates of the feed's accepted files."""
        return sorted(status.file_dt for status in self.accepted if status.feed is feed)

    def staged(self, feed: Feed) -> DataFrame:
        """Return the staged rows of the feed's accepted files."""
        return self.warehouse.read(tables.STAGING_TABLES[feed]).filter(
            _matches_file_names(self.accepted)
        )

    def checks(self) -> DataFrame:
        """Return each new file's validation result with ``stale`` and ``accepted`` flags."""
        status_flags = {
            "stale": _matches_file_names(
                status for status in self.names if status.stale
            ),
            "accepted": _matches_file_names(self.accepted),
        }
        return (
            self.files.verdicts()
            .filter(_matches_file_names(self.names))
            .withColumns(status_flags)
        )

    def list_refused(self) -> None:
        """Record the rejected files and their rejection reasons. The files remain in the inbox."""
        rejected_filenames = sorted(
            status.filename for status in self.names if status not in self.accepted
        )
        if rejected_filenames:
            log.warning(
                "Refused %s; see %s.",
                ", ".join(rejected_filenames),
                self.warehouse.full_name(tables.REJECTED_FILES),
            )
        reason_expr = "CASE WHEN verdict != 'ok' THEN verdict WHEN stale THEN 'stale' ELSE 'other_office_refused' END"
        rejected_df = (
            self.checks()
            .filter("NOT accepted")
            .withColumns(
                {"reason": F.expr(reason_expr), "load_id": F.lit(self.load_id)}
            )
        )
        self.warehouse.replace(tables.REJECTED_FILES, rejected_df, [self.load_id])

    def stage(self, time_formats: Sequence[str] = ()) -> None:
        """Write each data row to staging or quarantine, overwriting earlier rows with the same file name."""
        tasks = [partial(self._stage, feed, time_formats) for feed in self.feeds]
        run_concurrently(self.warehouse.spark, [*tasks, self.list_refused])

    def merge(self) -> None:
        """Merge the staged rows into the fact tables and the terminal history."""
        merge_snapshots = partial(
            merging.merge_terminals, dates=self.dates(TERMINALS), allow_delayed=True
        )
        merge_functions = merging.MERGE_FUNCTIONS | {TERMINALS: merge_snapshots}
        tasks = [
            partial(
                merge_functions[feed], self.warehouse, self.staged(feed), self.load_id
            )
            for feed in self.feeds
        ]
        run_concurrently(self.warehouse.spark, tasks)

    def archive(self) -> None:
        """Copy each accepted file to the archive, without overwriting archived files or deleting inbox files."""
        archive_df = (
            self.inbox.withColumn("filename", file_name("path"))
            .filter(
                feed_name_from_path("path").isNotNull()
                & _matches_file_names(self.accepted)
            )
            .withColumns(
                {
                    "path": F.concat("path", F.lit(ARCHIVE_SUFFIX)),
                    "load_id": F.lit(self.load_id),
                }
            )
        )
        if not self.warehouse.is_empty(tables.ARCHIVED_FILES):
            archive_df = archive_df.join(
                self.warehouse.read(tables.ARCHIVED_FILES).select("path").distinct(),
                "path",
                "left_anti",
            )
        self.warehouse.append(
            tables.ARCHIVED_FILES,
            split_into_blocks(archive_df),
            **_get_write_options(self.inbox),
        )

    def finish(self, now: datetime, archive: bool = True) -> None:
        """Archive the loaded files, update each feed's last load date, and then write the file load log."""
        if self.accepted:
            tasks = [
                self._staged_counts,
                self._record_last_dates,
                *([self.archive] if archive else []),
            ]
            row_counts, *_ = run_concurrently(self.warehouse.spark, tasks)
            log_entries = [
                (
                    status.feed.name,
                    status.file_dt,
                    status.filename,
                    now,
                    LOADED_STATUS,
                    row_counts.get(status.filename, 0),
                )
                for status in self.accepted
            ]
            self.warehouse.append(
                tables.FILE_LOAD_LOG,
                self.warehouse.values(tables.FILE_LOAD_LOG, log_entries),
            )

    def run(self, now: datetime) -> None:
        """Run all load steps in order, without building the report."""
        self.stage()
        self.merge()
        self.finish(now)

    def _stage(self, feed: Feed, time_formats: Sequence[str]) -> None:
        filenames = [status.filename for status in self.accepted if status.feed is feed]
        checked_df = self.files.checked_rows(feed, time_formats).filter(
            _matches_file_names(self.accepted)
        )
        checked_df = written(
            checked_df.withColumn(
                "raw", F.expr("IF(reason IS NULL, NULL, to_json(raw))")
            ),
            "checked-rows",
        )
        valid_df = checked_df.filter("reason IS NULL")
        write_tasks = [
            partial(
                self.warehouse.replace,
                tables.STAGING_TABLES[feed],
                valid_df,
                filenames,
                **_get_write_options(valid_df),
            ),
            partial(
                self.warehouse.replace,
                tables.FEED_REJECTS,
                checked_df.filter("reason IS NOT NULL"),
                filenames,
            ),
        ]
        run_concurrently(self.warehouse.spark, write_tasks)

    def _staged_counts(self) -> dict[str, int]:
        return dict(
            union_all(self.staged(feed).select("filename") for feed in self.feeds)
            .groupBy("filename")
            .count()
            .collect()
        )

    def _record_last_dates(self) -> None:
        """Set each feed's last load date from this load, even if an earlier load recorded a later date."""
        latest_dates = {feed.name: self.dates(feed)[-1] for feed in self.feeds}
        other_feeds_df = self.warehouse.read(tables.LAST_LOAD_DATES).filter(
            ~F.col("source_name").isin(list(latest_dates))
        )
        self.warehouse.replace(
            tables.LAST_LOAD_DATES,
            other_feeds_df.unionByName(
                self.warehouse.values(tables.LAST_LOAD_DATES, latest_dates.items())
            ),
        )


def _get_write_options(df: DataFrame) -> dict[str, bool]:
    """Skip the pre-write shuffle for large loads. Small loads keep the default repartitioning into a few files."""
    return {} if is_small(df) else {"regroup": False}


def _matches_file_names(statuses: Iterable[FileStatus]) -> Column:
    return filename_in(status.filename for status in statuses)
