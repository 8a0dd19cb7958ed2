"""Daily pipeline: create tables, refresh dimensions, load the inbox and build the report."""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime
from enum import Enum

from pyspark.sql import DataFrame

from tillwatch.fraud.rules import Thresholds
from tillwatch.jobs.dimensions import refresh_dimensions
from tillwatch.jobs.loading import InboxLoad, make_load_id
from tillwatch.jobs.reporting import find_missing_report_days, rebuild_report
from tillwatch.schemas import TRANSACTIONS
from tillwatch.session import run_concurrently, scratch_scope
from tillwatch.sources.operational import Sources
from tillwatch.warehouse import Warehouse

log = logging.getLogger(__name__)


class RunCheckpoint(Enum):
    """A point in the run at which a step's output has been persisted."""

    CREATED = "tables are in place"
    REFRESHED = "dimensions are refreshed"
    STAGED = "new files are staged"
    MERGED = "facts and terminal history are merged"
    REPORTED = "a group of report days is written"
    RECORDED = "files are archived and recorded"


@dataclass(frozen=True)
class DailyRun:
    """A pipeline run as of ``now``. If ``sources`` or ``inbox`` is omitted, the steps that need it are skipped.

    All state is stored in the warehouse, so a run can be interrupted at any point and restarted. Long
    backfills are written in batches of ``days_per_write`` days, and completed batches survive an interruption.
    """

    warehouse: Warehouse
    now: datetime
    sources: Sources | None = None
    inbox: DataFrame | None = None
    thresholds: Thresholds = Thresholds()
    time_formats: Sequence[str] = ()
    days_per_write: int = 92

    def run(self, until: RunCheckpoint | None = None) -> None:
        """Run all steps, or stop as soon as the ``until`` checkpoint is reached."""
        with scratch_scope(self.warehouse.spark):
            for checkpoint in self._steps():
                log.info("Daily run: %s.", checkpoint.value)
                if checkpoint is until:
                    return

    def _steps(self) -> Iterator[RunCheckpoint]:
        self.warehouse.create()
        yield RunCheckpoint.CREATED
        _, load = run_concurrently(self.warehouse.spark, [self._refresh, self._stage])
        if self.sources is not None:
            yield RunCheckpoint.REFRESHED
        if load is not None:
            yield RunCheckpoint.STAGED
            yield from self._publish(load)

    def _refresh(self) -> None:
        if self.sources is not None:
            refresh_dimensions(self.warehouse, self.sources, self.now)

    def _stage(self) -> InboxLoad | None:
        if self.inbox is None:
            return None
        load = InboxLoad.begin(self.warehouse, self.inbox, make_load_id(self.now))
        load.stage(self.time_formats)
        return load

    def _publish(self, load: InboxLoad) -> Iterator[RunCheckpoint]:
        load.merge()
        yield RunCheckpoint.MERGED
        days = sorted(
            {*load.dates(TRANSACTIONS), *find_missing_report_days(self.warehouse)}
        )
        for start in range(0, len(days), self.days_per_write):
            rebuild_report(
                self.warehouse,
                self.now,
                days[start : start + self.days_per_write],
                self.thresholds,
            )
            yield RunCheckpoint.REPORTED
        load.finish(self.now)
        yield RunCheckpoint.RECORDED
