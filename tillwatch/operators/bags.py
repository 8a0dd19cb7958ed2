"""Operators for DataFrames that may contain duplicate rows or keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.operators.sizing import is_large, spread, estimate_num_tasks
from tillwatch.operators.skew import hot_key_predicate

_COPIES_PER_ARRAY = 10_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], row_count: int = 0
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the first row by ``order_by`` (ascending, nulls last).

    By default Spark keeps one row per key in each input partition before the shuffle, but this sorts whole
    partitions and then shuffles into a fixed number of tasks. For large inputs only hot keys use that plan,
    so that their duplicates do not all land in one task. Other keys are sorted once, in tasks of bounded size.
    ``row_count`` is passed to ``estimate_num_tasks`` as ``count``.
    """
    if not is_large(df, row_count):
        return _first_by_row_number(df, keys, order_by)
    hot = hot_key_predicate(df, *keys)
    num_tasks = estimate_num_tasks(df, count=row_count)
    if hot is None:
        return _first_by_row_number(spread(df, *keys, tasks=num_tasks), keys, order_by)
    non_hot_df = spread(df.filter(~hot.eqNullSafe(True)), *keys, tasks=num_tasks)
    return _first_by_row_number(non_hot_df, keys, order_by).unionByName(
        _first_by_row_number(df.filter(hot), keys, order_by)
    )


def _first_by_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*map(F.asc_nulls_last, order_by))
    return (
        df.withColumn("_rank", F.row_number().over(window))
        .filter("_rank = 1")
        .drop("_rank")
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the non-null keys that occur more than once. Only the key columns are shuffled."""
    return (
        spread(df.select(*keys).dropna(), *keys)
        .groupBy(*keys)
        .count()
        .filter("count > 1")
        .drop("count")
    )


def split_counts(df: DataFrame, count_col: str, max_count: int) -> DataFrame:
    """Split each row into copies whose counts are at most ``max_count`` and sum to its positive ``count_col``."""
    remaining = F.explode(F.sequence(F.col(count_col), F.lit(1), F.lit(-max_count)))
    return df.withColumn(count_col, remaining).withColumn(
        count_col, F.least(count_col, F.lit(max_count))
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row by its positive ``count_col``, exploding in chunks to avoid building one huge array."""
    copy_index = F.explode(F.sequence(F.lit(1), F.col(count_col)))
    return (
        split_counts(df, count_col, _COPIES_PER_ARRAY)
        .withColumn(count_col, copy_index)
        .drop(count_col)
    )


def collect_distinct_dates(df: DataFrame, column: str) -> list[date]:
    """Return a column's distinct non-null dates, ascending. Safe to collect: there is at most one row per day."""
    return sorted(row[0] for row in df.select(column).dropna().distinct().collect())
