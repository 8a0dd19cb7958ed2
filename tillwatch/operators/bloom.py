"""A distributed Bloom filter, stored as a table so that it need not fit on a single machine.

An id hashes to one block of eight 64-bit words and sets one bit in each (Putze, Sanders and Singler,
"Cache-, Hash- and Space-Efficient Bloom Filters", 2007). Each block is a row, so building the filter
is a grouped ``bit_or`` and probing it is a join.

The index is append-only. When a tier of blocks reaches capacity, a larger tier with more bits per id
is added, which keeps the combined false positive rate below 0.5% (Almeida et al.,
"Scalable Bloom Filters", 2007).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tillwatch.session import path_exists

BITS_PER_ID = 16
EXTRA_BITS_PER_TIER = 2

_WORD_COLUMNS = [f"word_{i}" for i in range(8)]
_BLOCK_BITS = 64 * len(_WORD_COLUMNS)
_SCHEMA = "tier int, blocks bigint, block bigint, ids bigint, " + ", ".join(
    f"{word} bigint" for word in _WORD_COLUMNS
)


def _bit_mask_sql(word: str) -> str:
    return f"shiftleft(1L, CAST(shiftright(pattern, {6 * _WORD_COLUMNS.index(word)}) & 63 AS INT))"


def _ids_per_block(tier: int) -> int:
    return _BLOCK_BITS // (BITS_PER_ID + EXTRA_BITS_PER_TIER * tier)


def _hash_columns(column: str) -> dict[str, Column]:
    """Return expressions for an id's ``block`` within a tier and an independent hash that selects its bits."""
    return {
        "block": F.expr(f"pmod(xxhash64('block', tier, {column}), blocks)"),
        "pattern": F.expr(f"xxhash64('bits', tier, {column})"),
    }


@dataclass(frozen=True)
class BloomIndex:
    """A persistent Bloom filter that uses about two bytes per id and has no false negatives."""

    spark: SparkSession
    path: str

    def add(self, df: DataFrame, column: str) -> None:
        """Add the non-null values of ``column``."""
        ids_df = df.select(column).dropna()
        incoming_count = ids_df.count()
        tier, num_blocks, stored_count = max(self._tiers(), default=(-1, 0, 0))
        if (
            not num_blocks
            or stored_count + incoming_count > num_blocks * _ids_per_block(tier)
        ):
            tier += 1
            num_blocks = max(2 * num_blocks, incoming_count // _ids_per_block(tier) + 1)
        hashed_df = ids_df.selectExpr(
            column, f"{tier} AS tier", f"{num_blocks}L AS blocks"
        ).withColumns(_hash_columns(column))
        word_aggs = [
            F.expr(f"bit_or({_bit_mask_sql(word)}) AS {word}") for word in _WORD_COLUMNS
        ]
        blocks_df = hashed_df.groupBy("tier", "blocks", "block").agg(
            F.count("*").alias("ids"), *word_aggs
        )
        blocks_df.write.mode("append").parquet(self.path)

    def screen(self, df: DataFrame, column: str) -> DataFrame:
        """Return each distinct non-null value of ``column`` with ``maybe_seen``, where false means never added."""
        ids_df = df.select(column).dropna().distinct()
        tiers_sql = ", ".join(
            f"struct({tier} AS tier, {num_blocks}L AS blocks)"
            for tier, num_blocks, _ in self._tiers()
        )
        if not tiers_sql:
            return ids_df.withColumn("maybe_seen", F.lit(False))
        probes_df = ids_df.selectExpr(
            column, f"inline(array({tiers_sql}))"
        ).withColumns(_hash_columns(column))
        blocks_df = (
            self._read()
            .groupBy("tier", "block")
            .agg(*[F.bit_or(word).alias(word) for word in _WORD_COLUMNS])
        )
        all_bits_set_sql = " AND ".join(
            f"({word} & {_bit_mask_sql(word)}) != 0" for word in _WORD_COLUMNS
        )
        joined_df = probes_df.join(blocks_df, ["tier", "block"], "left")
        return joined_df.groupBy(column).agg(
            F.expr(f"count_if({all_bits_set_sql}) > 0 AS maybe_seen")
        )

    def _read(self) -> DataFrame:
        return self.spark.read.schema(_SCHEMA).parquet(self.path)

    def _tiers(self) -> list[Row]:
        """Collect each tier's number, block count and id count. Sizes at least double, so there are few tiers."""
        if not path_exists(self.spark, self.path):
            return []
        return self._read().groupBy("tier", "blocks").sum("ids").collect()
