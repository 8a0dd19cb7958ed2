"""Resample sources to target sizes, favouring high-quality documents in partial epochs.

A source is first repeated for as many complete epochs as fit its target. The remainder is a weighted sample
without replacement (Efraimidis and Spirakis, "Weighted Random Sampling with a Reservoir", 2006): each document
gets an exponential key divided by its weight, and documents are selected in key order until the budget is reached.

To avoid sorting a whole source in one task, sizes are aggregated per key range, and only the range in which the
budget runs out is sorted by key; both steps scale with the square root of the source size. The result is one
cutoff key per source, so the texts do not need to be shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.llm.expressions import (
    SYMBOL_PATTERN,
    WORD_PATTERN,
    unique_column_name,
    text_or_empty,
)
from tillwatch.operators.skew import broadcast_if_small
from tillwatch.session import written

_MIN_WEIGHT, _MAX_WEIGHT = 1e-12, 1e12

# A source with this many words gets one key range per unit of ln(key); a source four times as large gets two.
_WORDS_FOR_ONE_RANGE = 1000


def with_size_and_weight(docs: DataFrame) -> DataFrame:
    """Add ``size`` (word count, 0 for null ``text``) and a quality ``weight`` that drops from 1 with symbol density."""
    n_symbols = F.regexp_count(text_or_empty(), F.lit(SYMBOL_PATTERN))
    sized_docs = docs.withColumn(
        "size", F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long")
    )
    return sized_docs.withColumn("weight", 1 / (1 + n_symbols / (F.col("size") + 1)))


def compute_source_sizes(docs: DataFrame) -> DataFrame:
    """Sum document sizes into ``source_size`` for each ``source``, including the null source."""
    return docs.groupBy("source").agg(F.zeroifnull(F.sum("size")).alias("source_size"))


def with_cycled_shares(sources: DataFrame, shares: Sequence[float]) -> DataFrame:
    """Add ``share`` by assigning ``shares`` round-robin to the sources, sorted by code point with nulls last.

    There can be as many sources as web hosts, so rows are numbered within each sorted partition and then offset
    by the row count of the preceding partitions.
    """
    # The upper bits of this ID hold the partition ID, and the lower 33 bits the row index within the partition.
    row_index = F.monotonically_increasing_id() % (1 << 33)
    indexed = sources.orderBy(F.asc_nulls_last("source")).select(
        F.struct("*").alias("row"),
        F.spark_partition_id().alias("part"),
        row_index.alias("within"),
    )
    indexed = written(indexed, "sorted-sources")
    offset = F.sum("count").over(Window.orderBy("part")) - F.col("count")
    partition_offsets = (
        indexed.groupBy("part").count().select("part", offset.alias("earlier"))
    )
    share = F.lit([float(share) for share in shares])[
        (F.col("earlier") + F.col("within")) % len(shares)
    ]
    with_offsets = indexed.join(broadcast_if_small(partition_offsets), "part")
    return with_offsets.select(
        F.col("row").withField("share", share).alias("row")
    ).select("row.*")


def allocate_targets(
    sources: DataFrame, total_epochs: float, max_epochs: float
) -> DataFrame:
    """Add each source's ``target``: its ``share`` of ``total_epochs`` times the sum of all ``source_size``.

    Each target is capped at ``max_epochs`` times its source's size, and the excess is redistributed by share to
    the uncapped sources until no target exceeds its cap. Any budget left after that stays unallocated. A null or
    zero share gets a target of 0.
    """
    sources = written(sources, "sources")
    share = F.zeroifnull("share")
    cap = F.col("source_size") * float(max_epochs)
    scale = 0.0
    while True:
        is_capped = share * scale >= cap
        total_size, capped_size, uncapped_shares = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, share)),
        ).first()
        if (
            not uncapped_shares
            or (
                next_scale := (total_epochs * total_size - capped_size)
                / uncapped_shares
            )
            <= scale
        ):
            return sources.withColumn("target", F.least(cap, share * scale))
        scale = next_scale


def _sampling_key(seed: Column) -> Column:
    """Return an exponential variate with rate ``weight``, determined by the seed, ``doc_id`` and ``size``."""
    hash_bits = F.shiftrightunsigned(F.xxhash64(seed, "doc_id", "size"), 12)
    weight = F.least(
        F.greatest(F.nanvl("weight", F.lit(0.0)), F.lit(_MIN_WEIGHT)),
        F.lit(_MAX_WEIGHT),
    )
    return -F.log((hash_bits + 0.5) / float(1 << 52)) / weight


def _join_on_source(rows: DataFrame, per_source: DataFrame, name: str) -> DataFrame:
    """Left join ``per_source`` on ``source`` (null-safe), adding the matched row as the struct column ``name``."""
    lookup = broadcast_if_small(
        written(per_source.select(F.struct("*").alias(name)), "sources")
    )
    return rows.join(lookup, F.col("source").eqNullSafe(F.col(name)["source"]), "left")


def _compute_cutoffs(docs: DataFrame, targets: DataFrame, seed: Column) -> DataFrame:
    """Return the highest key sampled in each source's partial epoch. Sources with no partial epoch are omitted."""

    def cumulative_size_before(order_col: str) -> Column:
        return F.sum("size").over(
            Window.partitionBy("source").orderBy(order_col)
        ) - F.col("size")

    keyed = docs.filter(F.col("size") > 0).select(
        "source", "size", _sampling_key(seed).alias("key")
    )
    bucketed = _join_on_source(written(keyed, "keys"), targets, "plan").select(
        "source",
        "size",
        "key",
        F.floor(
            F.log("key")
            * F.ceil(F.sqrt(F.col("plan.source_size") / _WORDS_FOR_ONE_RANGE))
        ).alias("range"),
        F.try_mod("plan.target", "plan.source_size").alias("budget"),
    )
    cutoff_ranges = (
        bucketed.groupBy("source", "range", "budget")
        .agg(F.sum("size").alias("size"), F.max("key").alias("key"))
        .withColumn("left", F.col("budget") - cumulative_size_before("range"))
        .withColumn(
            "key_before",
            F.lag("key").over(Window.partitionBy("source").orderBy("range")),
        )
        .filter((F.col("left") > 0) & (F.col("left") <= F.col("size")))
    )
    return (
        _join_on_source(bucketed, cutoff_ranges, "last")
        .filter(F.col("range") == F.col("last.range"))
        .groupBy("source", "key", "last.left", "last.key_before")
        .agg(F.sum("size").alias("size"))
        .withColumn(
            "fits", cumulative_size_before("key") + F.col("size") / 2 <= F.col("left")
        )
        .groupBy("source")
        .agg(
            F.max(
                F.when(F.col("fits"), F.col("key")).otherwise(F.col("key_before"))
            ).alias("cutoff")
        )
    )


def plan_mix(docs: DataFrame, targets: DataFrame, seed: int = 0) -> DataFrame:
    """Add the ``seed`` and ``cutoff`` that define each source's sample to ``targets`` (source, source_size, target).

    ``docs`` must have doc_id, source, size and weight. Documents are never split, so a source misses its target
    by at most half a document. The plan is deterministic for a given ``seed``, regardless of partitioning.

    Null is treated as a separate source. A null size counts as 0, and documents with a null or non-positive weight
    are sampled last. Rows with equal keys, such as duplicates, are included or excluded together. Other columns
    are ignored.
    """
    with_cutoffs = _join_on_source(
        targets, _compute_cutoffs(docs, targets, F.lit(seed)), "cut"
    )
    return with_cutoffs.select(
        "source", "source_size", "target", "cut.cutoff", F.lit(seed).alias("seed")
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``copies`` (how many times ``plan`` samples each document), ``source_size`` and ``target``.

    Documents whose source is not in the plan get 0 copies, and empty input gives an empty result. Other columns
    pass through unless they share a name with an output column.
    """
    plan_col = unique_column_name(docs, "plan")
    source_size, target, cutoff, seed = (
        F.col(plan_col)[field] for field in ("source_size", "target", "cutoff", "seed")
    )
    full_epochs = F.zeroifnull(F.floor(F.try_divide(target, source_size)))
    extra_copy = F.when(_sampling_key(seed) <= cutoff, 1).otherwise(0)
    new_columns = {
        "source_size": source_size,
        "target": target,
        "copies": full_epochs + extra_copy,
    }
    return _join_on_source(docs, plan, plan_col).withColumns(new_columns).drop(plan_col)
