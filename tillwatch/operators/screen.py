"""Pre-filter rows with a Bloom filter so that only those that may match a set of keys are shuffled."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.skew import MAX_BROADCAST_ROWS
from tillwatch.session import written

_KEYS_PER_WORD = 4


@dataclass(frozen=True)
class KeyBloomFilter:
    """A Bloom filter of ``size`` 64-bit ``words``. A key's bits share one word, so one broadcast join tests them.

    Rows with equal keys always get the same result. The size is capped, so very many keys raise the false positive
    rate, which costs time but never drops a match. Key column types must match when building and probing the filter.
    """

    keys: Sequence[str]
    size: int
    words: DataFrame

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str]) -> KeyBloomFilter:
        """Build a Bloom filter from the keys in ``df``, which is scanned twice."""
        size = min(MAX_BROADCAST_ROWS, df.count() // _KEYS_PER_WORD + 1)
        word_index, bitmask = _place(keys, size)
        words = df.groupBy(F.expr(f"{word_index} AS _word")).agg(
            F.expr(f"bit_or({bitmask}) AS _bits")
        )
        return cls(keys, size, written(words, "screen"))

    def possible(self, rows: DataFrame) -> DataFrame:
        """Return all rows whose key is in the filter, plus any false positives."""
        return self._join(rows, "left_semi")

    def ruled_out(self, rows: DataFrame) -> DataFrame:
        """Return the rows that definitely do not match, the exact complement of ``possible``."""
        return self._join(rows, "left_anti")

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        word_index, bitmask = _place(self.keys, self.size)
        return rows.join(
            F.broadcast(self.words),
            F.expr(f"{word_index} = _word AND ({bitmask} & ~_bits) = 0"),
            how,
        )


def _place(keys: Sequence[str], size: int) -> tuple[str, str]:
    """Return SQL expressions for a key's word index and the mask of its three bits within that word."""
    key_hash = f"xxhash64({', '.join(keys)})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    return f"shiftrightunsigned({key_hash}, 18) % {size}", f"({bitmask})"
