"""Roll back incorrectly loaded files, leaving the warehouse as if they had never been delivered.

The corrected tables are computed first. The report is written before the tables used to detect changes,
and staging and the file load log are updated last, so an interrupted rollback can be completed by rerunning it.
"""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.fraud import impact
from tillwatch.fraud.rules import Thresholds
from tillwatch.functions.temporal import in_days
from tillwatch.jobs import reporting
from tillwatch.jobs.compaction import read_staged_with_archive
from tillwatch.jobs.delivery import Target
from tillwatch.operators.bags import collect_distinct_dates, union_all
from tillwatch.operators.scd2 import with_validity_dates
from tillwatch.operators.screen import KeyBloomFilter
from tillwatch.operators.sizing import is_large, is_small
from tillwatch.operators.skew import lookup_join
from tillwatch.schemas import BLACKLIST, TERMINALS, TRANSACTIONS, Feed
from tillwatch.session import run_concurrently, scratch_scope, written
from tillwatch.sources.inbox import filename_in
from tillwatch.warehouse import Table, Warehouse, facts, tables

ROLLBACK_LOAD_ID = "rollback"

_FACT_BUILDERS = {
    TRANSACTIONS: facts.first_deliveries,
    BLACKLIST: facts.blacklist_entries,
}


def roll_back(
    warehouse: Warehouse,
    filenames: Collection[str],
    now: datetime,
    thresholds: Thresholds = Thresholds(),
    cold_store: Target | None = None,
) -> None:
    """Remove ``filenames`` from staging, facts, history, the load log and the report. Unknown names are ignored.

    A key that also appears in other files is retained with the values from those files. If staging has been
    compacted, pass ``cold_store``, which is read but not modified.
    """
    is_rolled_back = filename_in(filenames)
    staged = read_staged_with_archive(warehouse, cold_store)

    def build_corrected_fact(
        fact_table: Table, feed: Feed
    ) -> tuple[DataFrame, DataFrame]:
        """Return the fact table without the rolled-back files, and the old and new rows for every key in them."""
        affected_keys = written(
            staged[feed].filter(is_rolled_back).select(*feed.key).distinct(),
            "withdrawn",
        )
        bloom_filter = KeyBloomFilter.of(affected_keys, feed.key)
        other_deliveries = lookup_join(
            bloom_filter.possible(staged[feed].filter(~is_rolled_back)),
            affected_keys,
            feed.key,
            "left_semi",
        )
        if is_large(other_deliveries):
            # Deduplication reads a large input more than once, so materialize it to avoid rescanning all of staging.
            other_deliveries = written(other_deliveries, "other-deliveries")
        replacements = written(
            _FACT_BUILDERS[feed](other_deliveries).withColumn(
                "load_id", F.lit(ROLLBACK_LOAD_ID)
            ),
            "survivors",
        )
        candidates = lookup_join(
            bloom_filter.possible(warehouse.read(fact_table)),
            affected_keys.selectExpr("*", "true AS gone"),
            feed.key,
            "left",
        )
        candidates = written(candidates, "touched")
        removed, false_positives = (
            candidates.filter(f"gone IS {state}").drop("gone")
            for state in ("TRUE", "NULL")
        )
        return union_all(
            [
                bloom_filter.ruled_out(warehouse.read(fact_table)),
                false_positives,
                replacements,
            ]
        ), removed.unionByName(replacements)

    with scratch_scope(warehouse.spark):
        load_log = warehouse.read(tables.FILE_LOAD_LOG)
        snapshots = warehouse.read(tables.MERGED_SNAPSHOTS)
        terminal_deliveries = union_all(
            [
                staged[TERMINALS],
                load_log.filter(
                    f"source_name = '{TERMINALS.name}' AND rows_staged = 0"
                ),
            ]
        )
        affected_dates = set(
            collect_distinct_dates(
                terminal_deliveries.filter(is_rolled_back), "file_dt"
            )
        )
        remaining_rows = staged[TERMINALS].filter(
            ~is_rolled_back & in_days("file_dt", affected_dates)
        )
        removed_dates = affected_dates.difference(
            collect_distinct_dates(remaining_rows, "file_dt")
        )
        (
            (transaction_fact, changed_transactions),
            (blacklist, changed_entries),
            history,
            current_inputs,
        ) = run_concurrently(
            warehouse.spark,
            [
                lambda: build_corrected_fact(tables.TRANSACTION_FACT, TRANSACTIONS),
                lambda: build_corrected_fact(tables.BLACKLIST_FACT, BLACKLIST),
                lambda: written(
                    _rebuild_history_without_snapshots(
                        warehouse,
                        removed_dates,
                        affected_dates - removed_dates,
                        remaining_rows,
                    ),
                    "history",
                ),
                lambda: reporting.read_fraud_inputs(warehouse, days=()),
            ],
        )
        corrected_inputs = replace(
            current_inputs,
            transactions=transaction_fact,
            blacklist=blacklist,
            terminal_history=history,
        )
        changed_versions = history.exceptAll(current_inputs.terminal_history).union(
            current_inputs.terminal_history.exceptAll(history)
        )
        card_days = [
            impact.of_transactions(changed_transactions, thresholds),
            impact.of_blacklist_entries(
                changed_entries.join(blacklist, list(BLACKLIST.key), "left_anti"),
                corrected_inputs,
            ),
            impact.find_card_days_for_terminal_changes(
                changed_versions, transaction_fact
            ),
        ]
        reporting.revise_report(
            warehouse, now, union_all(card_days), thresholds, corrected_inputs
        )

        if days := [
            row.event_day
            for row in changed_transactions.select("event_day").distinct().collect()
        ]:
            warehouse.truncate(tables.TRANSACTION_IDS)
            partition_rows = transaction_fact.filter(in_days("event_day", days))
            warehouse.replace(
                tables.TRANSACTION_FACT,
                partition_rows,
                days,
                regroup=is_small(partition_rows),
            )
        if not changed_entries.isEmpty():
            warehouse.replace(tables.BLACKLIST_FACT, blacklist)
        if affected_dates:
            warehouse.replace(tables.TERMINAL_HISTORY, history)
            warehouse.replace(
                tables.MERGED_SNAPSHOTS,
                snapshots.filter(~in_days("file_dt", removed_dates)),
            )
        for table in (*tables.STAGING_TABLES.values(), tables.FEED_REJECTS):
            warehouse.truncate(table, filenames)
        warehouse.replace(tables.FILE_LOAD_LOG, load_log.filter(~is_rolled_back))


def _rebuild_history_without_snapshots(
    warehouse: Warehouse,
    removed_dates: set[date],
    partial_dates: set[date],
    remaining_rows: DataFrame,
) -> DataFrame:
    """Rebuild the terminal history, extending the preceding snapshot over each snapshot in ``removed_dates``.

    The preceding snapshot is reconstructed from the history, so it does not need to be in staging. Snapshots in
    ``partial_dates``, which other files also contributed to, are merged again from ``remaining_rows``.
    """
    history = warehouse.read(tables.TERMINAL_HISTORY)
    merged_dates = collect_distinct_dates(
        warehouse.read(tables.MERGED_SNAPSHOTS), "file_dt"
    )
    if partial_dates:
        history = facts.build_terminal_history(
            remaining_rows, partial_dates, history, merged_dates
        )
    retained_dates = [day for day in merged_dates if day not in removed_dates]
    previous_dates = {
        day: max(
            (retained for retained in retained_dates if retained < day), default=None
        )
        for day in removed_dates.intersection(merged_dates)
    }
    if not previous_dates:
        return history
    date_literals = ", ".join(
        f"DATE '{day}'" for day in set(previous_dates.values()) - {None}
    )
    versions_by_date = with_validity_dates(history).selectExpr(
        "*", f"explode(CAST(array({date_literals}) AS ARRAY<DATE>)) AS file_dt"
    )
    dates_to_merge = {previous or day for day, previous in previous_dates.items()}
    return facts.build_terminal_history(
        versions_by_date.filter("since <= file_dt AND file_dt < until"),
        dates_to_merge,
        history,
        retained_dates,
    )
