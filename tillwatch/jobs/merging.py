"""Merge staged rows into the fact tables and the terminal history.

Inserted rows are tagged with ``load_id``. Merges are idempotent: a rerun adds nothing, even with another ``load_id``.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillwatch.functions.rows import any_null
from tillwatch.operators.bags import collect_distinct_dates, find_duplicate_keys
from tillwatch.operators.screen import KeyBloomFilter
from tillwatch.operators.sizing import is_small
from tillwatch.schemas import BLACKLIST, TERMINALS, TRANSACTIONS, Feed
from tillwatch.session import run_concurrently, scratch_scope, written
from tillwatch.warehouse import Warehouse, facts, tables

# Load ID for data used to bootstrap the warehouse, as opposed to data loaded from the inbox.
INITIAL_LOAD_ID = "initial"


class StaleSnapshotError(ValueError):
    """Raised when a terminal snapshot is older than one already merged into the history."""


def to_merge_rejects(rows: DataFrame, origin: str) -> DataFrame:
    """Convert rows with a ``reason`` column to the schema of the merge rejects table."""
    payload = F.struct(*rows.drop("reason").columns)
    return rows.select(
        "reason", F.to_json(payload).alias("raw"), F.lit(origin).alias("origin")
    )


def merge_transactions(
    warehouse: Warehouse, staged: DataFrame, load_id: str = INITIAL_LOAD_ID
) -> None:
    """Insert transactions whose ID is not in any partition of the fact table. Existing rows are never updated.

    Lookups use only the ID index. The fact table is scanned only to rebuild the index, if it is empty or
    a merge was interrupted between the two writes. The index is written first: if it gains no IDs,
    as when an interrupted run is retried, there are no rows to deduplicate or insert.
    """
    fact_table = tables.TRANSACTION_FACT
    index_table = tables.TRANSACTION_IDS
    existing_ids_df = None
    ids_df = (
        staged.select("trans_id")
        .dropna()
        .repartition(warehouse.buckets[index_table], "trans_id")
        .distinct()
    )
    with scratch_scope(warehouse.spark), warehouse.step(
        "merge_transactions"
    ) as was_interrupted:
        if warehouse.is_empty(fact_table):
            warehouse.truncate(index_table)
        else:
            if was_interrupted or warehouse.is_empty(index_table):
                warehouse.replace(index_table, warehouse.read(fact_table))
            existing_ids_df = written(
                find_existing_ids(warehouse, ids_df), "resent-ids"
            )
            ids_df = ids_df.join(existing_ids_df, "trans_id", "left_anti")
        if _append_to_index(warehouse, ids_df):
            _insert_new_transactions(warehouse, staged, existing_ids_df, load_id)
        else:
            _quarantine_rows(
                warehouse,
                _select_missing_key_rows(staged, TRANSACTIONS),
                TRANSACTIONS,
                load_id,
            )


def merge_blacklist(
    warehouse: Warehouse, staged: DataFrame, load_id: str = INITIAL_LOAD_ID
) -> None:
    """Insert new entries into the blacklist fact table. Existing entries are never removed."""
    entries_df = facts.blacklist_entries(staged).withColumn("load_id", F.lit(load_id))
    if not warehouse.is_empty(tables.BLACKLIST_FACT):
        entries_df = entries_df.join(
            warehouse.read(tables.BLACKLIST_FACT), list(BLACKLIST.key), "left_anti"
        )
    tasks = [
        partial(warehouse.append, tables.BLACKLIST_FACT, entries_df),
        partial(
            _quarantine_rows,
            warehouse,
            _select_missing_key_rows(staged, BLACKLIST),
            BLACKLIST,
            load_id,
        ),
    ]
    run_concurrently(warehouse.spark, tasks)


def merge_terminals(
    warehouse: Warehouse,
    staged: DataFrame,
    load_id: str = INITIAL_LOAD_ID,
    dates: Collection[date] | None = None,
    allow_delayed: bool = False,
) -> None:
    """Apply full snapshots to the terminal history. Pass their ``dates`` explicitly if any snapshot is empty.

    A snapshot older than the latest merged one is rejected unless ``allow_delayed`` is set, in which
    case it is merged as if it had arrived in order.
    """
    dates = set(collect_distinct_dates(staged, "file_dt") if dates is None else dates)
    if not dates:
        return
    merged_dates = (
        []
        if warehouse.is_empty(tables.MERGED_SNAPSHOTS)
        else collect_distinct_dates(warehouse.read(tables.MERGED_SNAPSHOTS), "file_dt")
    )
    new_dates = sorted(dates.difference(merged_dates))
    # Rerunning the latest merge does not count as stale, even if it contained several snapshots.
    oldest_date = min([*new_dates, max(dates)])
    if merged_dates and oldest_date < merged_dates[-1] and not allow_delayed:
        raise StaleSnapshotError(
            f"The snapshot of {oldest_date} is older than the stored one of {merged_dates[-1]}."
        )

    existing_history_df = (
        None
        if warehouse.is_empty(tables.TERMINAL_HISTORY)
        else warehouse.read(tables.TERMINAL_HISTORY)
    )
    history_df = facts.build_terminal_history(
        staged, dates, existing_history_df, merged_dates
    )
    conflicts_df = facts.get_conflicting_terminal_rows(staged).withColumn(
        "reason", F.lit("conflicting_rows")
    )
    tasks = [
        partial(warehouse.replace, tables.TERMINAL_HISTORY, history_df),
        partial(
            _quarantine_rows,
            warehouse,
            _select_missing_key_rows(staged, TERMINALS).unionByName(conflicts_df),
            TERMINALS,
            load_id,
        ),
    ]
    if new_dates:
        snapshot_log_df = warehouse.values(
            tables.MERGED_SNAPSHOTS, [(day, load_id) for day in new_dates]
        )
        tasks.append(
            partial(warehouse.append, tables.MERGED_SNAPSHOTS, snapshot_log_df)
        )
    run_concurrently(warehouse.spark, tasks)


MERGE_FUNCTIONS = {
    TRANSACTIONS: merge_transactions,
    TERMINALS: merge_terminals,
    BLACKLIST: merge_blacklist,
}


def find_existing_ids(warehouse: Warehouse, ids_df: DataFrame) -> DataFrame:
    """Return the subset of a load's distinct IDs that already exist in the fact table.

    The IDs are repartitioned to match the buckets of the much larger index, which then needs no shuffle or sort.
    """
    lookup_ids_df = ids_df.repartition(
        warehouse.buckets[tables.TRANSACTION_IDS], "trans_id"
    ).hint("shuffle_hash")
    return warehouse.read(tables.TRANSACTION_IDS).join(
        lookup_ids_df, "trans_id", "left_semi"
    )


def _append_to_index(warehouse: Warehouse, ids_df: DataFrame) -> int:
    """Append the IDs to the index and return their count, which is observed during the write."""
    index_table = tables.TRANSACTION_IDS
    observation = Observation()
    bucketed_df = ids_df.repartition(warehouse.buckets[index_table], "trans_id")
    warehouse.append(
        index_table, bucketed_df.observe(observation, F.expr("count(*) AS ids"))
    )
    return observation.get["ids"]


def _insert_new_transactions(
    warehouse: Warehouse,
    staged: DataFrame,
    existing_ids_df: DataFrame | None,
    load_id: str,
) -> None:
    """Insert the first-delivered row for each new ID into the fact table and quarantine rows with a null ID."""
    if is_small(staged):
        new_rows_df = _select_new_rows(staged, existing_ids_df)
        candidates_df = staged
        insert = warehouse.append
    else:
        new_rows_df, candidates_df = _select_new_rows_low_shuffle(
            staged, existing_ids_df
        )
        insert = partial(warehouse.append, regroup=False)
    tasks = [
        partial(
            insert,
            tables.TRANSACTION_FACT,
            new_rows_df.withColumn("load_id", F.lit(load_id)),
        ),
        partial(
            _quarantine_rows,
            warehouse,
            _select_missing_key_rows(candidates_df, TRANSACTIONS),
            TRANSACTIONS,
            load_id,
        ),
    ]
    run_concurrently(warehouse.spark, tasks)


def _select_new_rows(staged: DataFrame, existing_ids_df: DataFrame | None) -> DataFrame:
    deduplicated_df = facts.first_deliveries(staged)
    return (
        deduplicated_df
        if existing_ids_df is None
        else deduplicated_df.join(existing_ids_df, "trans_id", "left_anti")
    )


def _select_new_rows_low_shuffle(
    staged: DataFrame, existing_ids_df: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    """Select the same rows as ``_select_new_rows``, using a Bloom filter so that new, unique IDs skip the shuffle.

    Candidate rows, whose ID may be duplicated, already loaded or null, are materialized once and also returned.
    """
    duplicate_ids_df = written(
        find_duplicate_keys(staged, TRANSACTIONS.key), "repeated-ids"
    )
    filter_keys_df = duplicate_ids_df.unionByName(
        staged.sparkSession.sql("SELECT string(NULL) AS trans_id")
    )
    bloom_filter = KeyBloomFilter.of(
        (
            filter_keys_df
            if existing_ids_df is None
            else filter_keys_df.unionByName(existing_ids_df)
        ),
        TRANSACTIONS.key,
    )
    candidates_df = written(bloom_filter.possible(staged), "doubtful-rows")
    deduplicated_df = _select_new_rows(candidates_df, existing_ids_df).hint(
        "rebalance", "event_day"
    )
    return (
        facts.get_valid_transactions(bloom_filter.ruled_out(staged)).unionByName(
            deduplicated_df
        ),
        candidates_df,
    )


def _select_missing_key_rows(staged: DataFrame, feed: Feed) -> DataFrame:
    return staged.filter(any_null(feed.key)).withColumn("reason", F.lit("missing_key"))


def _quarantine_rows(
    warehouse: Warehouse, rows: DataFrame, feed: Feed, load_id: str
) -> None:
    origin = f"{feed.name}.{load_id}"
    warehouse.replace(tables.MERGE_REJECTS, to_merge_rejects(rows, origin), [origin])
