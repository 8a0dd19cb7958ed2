"""Hot key detection and skew-tolerant joins."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.sizing import is_large, spread, estimate_num_tasks
from tillwatch.session import fits_broadcast

HOT_KEY_ROWS_SETTING = "spark.tillwatch.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 50_000
MAX_HOT_KEYS = 10_000

# Approximate cap on the rows that salting adds to a lookup table, so that a small table can still be broadcast.
MAX_SALTED_COPIES = 20_000

# Order-dependent operators split a hot key's rows into time slices of this length, each its own group.
SLICE_DURATION = timedelta(seconds=1)

MAX_BROADCAST_ROWS = 1_000_000

_SAMPLES_PER_HOT_KEY = 200


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Add a broadcast hint if ``df`` has at most ``max_rows`` rows. Triggers a count and assumes narrow rows."""
    return F.broadcast(df) if df.count() <= max_rows else df


def hot_key_predicate(rows: DataFrame, key: str, *per: str) -> Column | None:
    """Return a predicate matching the hot keys found by ``heavy_keys``, or None if there are none."""
    hot_keys = heavy_keys(rows, key, *per)
    return F.col(key).isin(list(hot_keys)) if hot_keys else None


def heavy_keys(
    rows: DataFrame, key: str, *per: str, sample_by: str | None = None
) -> dict[str, float]:
    """Find hot keys by sampling and map each to the estimated row count of its largest group.

    Rows are grouped by ``key`` and ``per``. The result only affects partitioning, never query results,
    so an estimate is enough. Any group omitted because of the ``MAX_HOT_KEYS`` cap holds less than
    ``1 / MAX_HOT_KEYS`` of the rows.

    ``sample_by`` names a row ID column to sample by hash, which lets Spark push the sample below deduplication.
    """
    threshold = int(
        rows.sparkSession.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS))
    )
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / threshold)
    if sample_by is None:
        sampled = rows.select(key, *per).sample(fraction, seed=0)
    else:
        sampled = rows.filter(
            f"pmod(xxhash64({sample_by}), {threshold}) < {_SAMPLES_PER_HOT_KEY}"
        ).select(key, *per)
    top_key_counts = (
        sampled.groupBy(*sampled.columns)
        .count()
        .filter(f"{key} IS NOT NULL AND count >= {threshold * fraction}")
        .groupBy(key)
        .agg(F.expr("max(count) AS count"))
        .orderBy(F.desc("count"))
        .take(MAX_HOT_KEYS)
    )
    return {row[key]: row["count"] / fraction for row in top_key_counts}


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    where: Column | None = None,
    selective: bool = False,
    tasks: int | None = None,
) -> DataFrame:
    """Join skewed ``rows`` to a lookup table with few rows per key, with an optional extra join condition.

    Adaptive query execution (AQE) broadcasts the lookup table if it is small at runtime, and otherwise splits
    skewed partitions of ``rows``. However, it only splits joins that have their own shuffles. Adding the
    key's hash to the join keys prevents adjacent aggregations and windows from reusing those shuffles.

    Set ``selective`` for an inner join in which few rows match, so that Spark can filter out the rest
    before the shuffle. An explicit number of ``tasks`` disables skew splitting, so it requires no hot keys.
    """
    keys = [on] if isinstance(on, str) else list(on)
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    equalities = [
        f"xxhash64({', '.join(keys)}) = xxhash64({', '.join(key_aliases.values())})"
    ]
    equalities += [f"{key} = {alias}" for key, alias in key_aliases.items()]
    condition = F.expr(" AND ".join(equalities))
    if where is not None:
        condition &= where
    renamed = lookup_df.withColumnsRenamed(key_aliases)
    if tasks:
        rows = spread(rows, F.xxhash64(*keys), *keys, tasks=tasks)
        renamed = spread(
            renamed,
            F.xxhash64(*key_aliases.values()),
            *key_aliases.values(),
            tasks=tasks,
        )
    if how != "inner" or selective:
        return rows.join(renamed, condition, how).drop(*key_aliases.values())
    # Use a left join and filter: in an inner join, Spark may broadcast the well-compressed left side
    # if it overestimates the size of the lookup table.
    return (
        rows.join(renamed, condition, "left")
        .filter(f"({equalities[-1]}) IS TRUE")
        .drop(*key_aliases.values())
    )


def salted_lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    hot_key_counts: Mapping[str, float] | None,
    salt_by: str,
    where: Column | None = None,
) -> DataFrame:
    """Run a selective ``lookup_join``, salting hot keys by ``salt_by`` and replicating their lookup rows.

    Keys with more rows get more salt buckets. AQE measures skew in bytes, so it can miss
    a hot key whose rows compress very well.
    """
    if not hot_key_counts:
        return lookup_join(rows, lookup_df, key, where=where, selective=True)
    salted_rows, salted_lookup = _add_salt(
        rows, lookup_df, key, hot_key_counts, salt_by
    )
    return lookup_join(
        salted_rows, salted_lookup, [key, "_salt"], where=where, selective=True
    ).drop("_salt")


def sized_lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    row_id_col: str,
    where: Column | None = None,
    how: str = "left",
    find_heavy: Callable[[], Mapping[str, float]] | None = None,
) -> DataFrame:
    """Run a ``lookup_join`` whose task count scales with input size, even if most keys are identical or null.

    AQE only splits partitions several times the median size, so it does not help when all are oversized.
    A large join samples ``rows`` for hot keys. If ``rows`` is expensive to compute, pass ``find_heavy`` to supply them.
    """
    if not (is_large(rows) or is_large(lookup_df)) or fits_broadcast(lookup_df):
        return lookup_join(rows, lookup_df, key, how, where)
    hot_key_counts = (
        find_heavy() if find_heavy else heavy_keys(rows, key, sample_by=row_id_col)
    )
    salted_rows, salted_lookup = _add_salt(
        rows, lookup_df, key, hot_key_counts, row_id_col
    )
    return lookup_join(
        salted_rows,
        salted_lookup,
        [key, "_salt"],
        how,
        where,
        tasks=estimate_num_tasks(rows) + estimate_num_tasks(lookup_df),
    ).drop("_salt")


def _add_salt(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: str,
    hot_key_counts: Mapping[str, float],
    salt_by: str,
) -> tuple[DataFrame, DataFrame]:
    """Add a ``_salt`` join column to both sides. Null keys never match, so those rows can go to any partition."""
    rows_per_salt = sum(hot_key_counts.values()) / MAX_SALTED_COPIES
    keys_by_num_salts = defaultdict(list)
    for key_value, row_count in hot_key_counts.items():
        keys_by_num_salts[
            2 ** max(0, math.floor(math.log2(row_count / rows_per_salt)))
        ].append(key_value)
    num_salts = F.coalesce(
        *[
            F.when(F.col(key).isin(keys), count)
            for count, keys in keys_by_num_salts.items()
        ],
        F.lit(1),
    )
    row_hash = F.hash(salt_by)
    salted_rows = rows.withColumn(
        "_salt", F.when(F.isnull(key), row_hash).otherwise(F.pmod(row_hash, num_salts))
    )
    return salted_rows, lookup_df.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
