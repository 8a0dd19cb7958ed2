"""Recover rows from inbox files that loads skip because their name is already in the file load log.

Each file is validated independently. A valid row is missing if staging has no identical row with the same file name.
Staging is written last, so a rerun finds the same rows after an interrupted recovery and none after a completed one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.fraud import impact
from tillwatch.fraud.rules import Thresholds
from tillwatch.functions.temporal import in_days
from tillwatch.jobs import merging, reporting
from tillwatch.jobs.compaction import read_staged_with_archive
from tillwatch.jobs.delivery import Target
from tillwatch.jobs.loading import make_load_id
from tillwatch.operators.bags import collect_distinct_dates, union_all
from tillwatch.operators.skew import lookup_join
from tillwatch.schemas import BLACKLIST, FEEDS, TERMINALS, TRANSACTIONS, Feed
from tillwatch.session import run_concurrently, scratch_scope, written
from tillwatch.sources.feeds import FeedFiles
from tillwatch.sources.inbox import classify_files, filename_in
from tillwatch.warehouse import Table, Warehouse, tables

# Outcome of each data row: 'quarantined', 'recovered' or 'known'. A 'refused' file gets a single row with row_no 0.
RECOVERY_OUTCOMES = Table(
    "audit",
    "skipped_file_rows",
    {
        "path": "string",
        "row_no": "bigint",
        "source_name": "string",
        "outcome": "string",
    },
    {"trans_id": "string", "filename": "string"},
    "filename",
)
RECOVERY_LOAD_ID = "recovery"


def recover_skipped_files(
    warehouse: Warehouse,
    inbox: DataFrame,
    now: datetime,
    thresholds: Thresholds = Thresholds(),
    time_formats: Sequence[str] = (),
    cold_store: Target | None = None,
) -> None:
    """Backfill missing rows into staging, facts, history and the report, and write ``RECOVERY_OUTCOMES``.

    The file load log is not modified. If staging has been compacted, pass ``cold_store`` so its rows count as known.
    """
    spark = warehouse.spark
    read_table = warehouse.create([RECOVERY_OUTCOMES]).read
    staged_by_feed = read_staged_with_archive(warehouse, cold_store)

    def classify_rows(feed: Feed) -> DataFrame:
        join_key = F.struct("filename", *feed.columns).alias("cells")
        known_df = (
            staged_by_feed[feed]
            .filter(filename_in(filenames))
            .select(join_key, F.lit("known").alias("outcome"))
        )
        joined_df = lookup_join(
            files.checked_rows(feed, time_formats).select("*", join_key),
            known_df.distinct(),
            "cells",
            "left",
        )
        outcome_columns = {
            "outcome": F.expr(
                "IF(reason IS NULL, coalesce(outcome, 'recovered'), 'quarantined')"
            ),
            "raw": F.expr("IF(reason IS NULL, NULL, to_json(raw))"),
        }
        return written(
            joined_df.withColumns(outcome_columns).drop("cells"), "judged-rows"
        )

    def overwrite_by_path(table: Table, df: DataFrame) -> None:
        other_paths_df = (
            read_table(table)
            .filter(filename_in(filenames))
            .join(validation_df, "path", "left_anti")
        )
        warehouse.replace(table, union_all([other_paths_df, df]), filenames)

    with scratch_scope(spark):
        files = FeedFiles.open(
            classify_files(inbox, read_table(tables.FILE_LOAD_LOG)).filter(
                "state = 'loaded'"
            )
        ).pinned()
        validation_df = written(files.verdicts(), "verdicts")
        filenames = [
            row.filename
            for row in validation_df.select("filename").distinct().collect()
        ]
        classified_by_feed = dict(
            zip(
                FEEDS,
                run_concurrently(
                    spark, [partial(classify_rows, feed) for feed in FEEDS]
                ),
            )
        )
        missing_by_feed = {
            feed: df.filter("outcome = 'recovered'")
            for feed, df in classified_by_feed.items()
        }
        missing_by_feed = {
            feed: df for feed, df in missing_by_feed.items() if not df.isEmpty()
        }
        _merge_and_revise_report(
            warehouse, staged_by_feed, missing_by_feed, now, thresholds
        )

        rejected_files_df = validation_df.filter("verdict != 'ok'").selectExpr(
            "*",
            "verdict AS reason",
            f"'{RECOVERY_LOAD_ID}' AS load_id",
            "0L AS row_no",
            "'refused' AS outcome",
        )
        previously_recovered_df = (
            read_table(RECOVERY_OUTCOMES)
            .filter("outcome = 'recovered'")
            .selectExpr("path", "row_no", "outcome AS before")
        )
        outcomes_df = union_all([*classified_by_feed.values(), rejected_files_df]).join(
            previously_recovered_df, ["path", "row_no"], "left"
        )
        outcomes_df = outcomes_df.withColumn(
            "outcome",
            F.expr("IF(outcome = 'known', coalesce(before, outcome), outcome)"),
        )
        audit_tasks = [
            partial(
                warehouse.replace,
                tables.REJECTED_FILES,
                rejected_files_df,
                [RECOVERY_LOAD_ID],
            ),
            partial(
                overwrite_by_path,
                tables.FEED_REJECTS,
                union_all(classified_by_feed.values()).filter(
                    "outcome = 'quarantined'"
                ),
            ),
            partial(overwrite_by_path, RECOVERY_OUTCOMES, outcomes_df),
        ]
        run_concurrently(spark, audit_tasks)
        run_concurrently(
            spark,
            [
                partial(warehouse.append, tables.STAGING_TABLES[feed], df)
                for feed, df in missing_by_feed.items()
            ],
        )


def _merge_and_revise_report(
    warehouse: Warehouse,
    staged_by_feed: Mapping[Feed, DataFrame],
    missing_by_feed: Mapping[Feed, DataFrame],
    now: datetime,
    thresholds: Thresholds,
) -> None:
    if not missing_by_feed:
        return
    load_id = f"{RECOVERY_LOAD_ID}-{make_load_id(now)}"
    recovered_by_feed = {
        feed: df.select(*tables.STAGING_TABLES[feed].columns)
        for feed, df in missing_by_feed.items()
    }
    merge_inputs = dict(recovered_by_feed)
    if TERMINALS in recovered_by_feed:
        snapshot_dates = collect_distinct_dates(recovered_by_feed[TERMINALS], "file_dt")
        merge_inputs[TERMINALS] = (
            staged_by_feed[TERMINALS]
            .filter(in_days("file_dt", snapshot_dates))
            .unionByName(recovered_by_feed[TERMINALS])
        )
    merge_functions = merging.MERGE_FUNCTIONS | {
        TERMINALS: partial(merging.merge_terminals, allow_delayed=True)
    }
    run_concurrently(
        warehouse.spark,
        [
            partial(merge_functions[feed], warehouse, df, load_id)
            for feed, df in merge_inputs.items()
        ],
    )

    fraud_inputs = reporting.read_fraud_inputs(warehouse, days=())
    affected_card_days = []
    if TRANSACTIONS in recovered_by_feed:
        affected_card_days.append(
            impact.of_transactions(recovered_by_feed[TRANSACTIONS], thresholds)
        )
    if BLACKLIST in recovered_by_feed:
        affected_card_days.append(
            impact.of_blacklist_entries(recovered_by_feed[BLACKLIST], fraud_inputs)
        )
    if TERMINALS in recovered_by_feed:
        terminal_versions_df = fraud_inputs.terminal_history.join(
            recovered_by_feed[TERMINALS], "terminal_id", "left_semi"
        )
        affected_card_days.append(
            impact.find_card_days_for_terminal_changes(
                terminal_versions_df, fraud_inputs.transactions
            )
        )
        affected_card_days.append(impact.of_snapshots(snapshot_dates[0], fraud_inputs))
    reporting.revise_report(
        warehouse, now, union_all(affected_card_days), thresholds, fraud_inputs
    )
