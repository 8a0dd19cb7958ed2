"""Transformations that derive the fact tables and the terminal history from staged rows."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.operators import scd2
from tillwatch.operators.bags import first_per_key, find_duplicate_keys
from tillwatch.operators.screen import KeyBloomFilter
from tillwatch.operators.sizing import is_small
from tillwatch.operators.skew import lookup_join
from tillwatch.schemas import BLACKLIST, TERMINALS, TRANSACTIONS
from tillwatch.session import written

# Deduplication order for rows with the same id: earliest file first, with ties broken by the lowest values.
DELIVERY_ORDER = ("file_dt", *TRANSACTIONS.values)

_SNAPSHOT_KEY = ["terminal_id", "file_dt"]


def get_valid_transactions(staged: DataFrame) -> DataFrame:
    """Return the staged transactions with a non-null id, projected to the fact table's columns."""
    valid_df = staged.dropna(subset="trans_id")
    return valid_df.select(
        *TRANSACTIONS.columns, "file_dt", F.to_date("trans_date").alias("event_day")
    )


def first_deliveries(staged: DataFrame) -> DataFrame:
    """Deduplicate transactions by id, keeping the first delivery with its ``file_dt`` and ``event_day``."""
    valid_df = staged.dropna(subset="trans_id").select(*TRANSACTIONS.columns, "file_dt")
    return get_valid_transactions(
        first_per_key(valid_df, TRANSACTIONS.key, DELIVERY_ORDER)
    )


def blacklist_entries(staged: DataFrame) -> DataFrame:
    """Return one row per passport and entry date, with the date of the first file that contained it."""
    return (
        staged.dropna(subset=BLACKLIST.key)
        .groupBy(*BLACKLIST.key)
        .agg(F.min("file_dt").alias("first_file_dt"))
    )


def deduplicate_terminal_snapshots(staged: DataFrame, row_count: int = 0) -> DataFrame:
    """Return one row per terminal and snapshot, keeping the row with the lowest values on conflict.

    ``row_count`` is a sizing hint; see ``estimate_num_tasks``.
    """
    valid_df = staged.dropna(subset="terminal_id").select(*TERMINALS.columns, "file_dt")
    return first_per_key(valid_df, _SNAPSHOT_KEY, TERMINALS.values, row_count)


def get_conflicting_terminal_rows(staged: DataFrame) -> DataFrame:
    """Return the staged rows that differ from the row retained for the same terminal and snapshot."""
    if not is_small(staged):
        duplicate_keys_df = written(
            find_duplicate_keys(staged, _SNAPSHOT_KEY), "repeated-terminals"
        )
        staged = KeyBloomFilter.of(duplicate_keys_df, _SNAPSHOT_KEY).possible(staged)
    values_struct = F.struct(*TERMINALS.values)
    deduplicated_df = deduplicate_terminal_snapshots(staged).select(
        *_SNAPSHOT_KEY, values_struct.alias("_winner")
    )
    return lookup_join(
        staged,
        deduplicated_df,
        _SNAPSHOT_KEY,
        "left_semi",
        where=values_struct != F.col("_winner"),
    )


def build_terminal_history(
    staged: DataFrame,
    dates: Collection[date] | None = None,
    history_df: DataFrame | None = None,
    merged_dates: Collection[date] = (),
) -> DataFrame:
    """Build the SCD2 terminal history from the staged snapshots, merging into ``history_df`` if given.

    ``dates`` lists the snapshot dates and is required only if some snapshots are empty. Consecutive snapshots
    are nearly identical and compress very well, so the input is sized by row count rather than by bytes.
    """
    counts_by_date = dict(staged.groupBy("file_dt").count().collect())
    dates = sorted(counts_by_date.keys() - {None}) if dates is None else dates
    row_count = sum(counts_by_date.values())
    return scd2.merge_snapshots(
        history_df,
        deduplicate_terminal_snapshots(staged, row_count),
        "terminal_id",
        TERMINALS.values,
        dates,
        merged_dates,
        row_count,
    )
