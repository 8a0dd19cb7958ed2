"""Find benchmark passages in training documents, and remove the passages or the documents.

Texts are lower-cased (A-Z) and split at ASCII punctuation and white space. The hashes of the benchmark's
word windows are broadcast, every window of every document is probed against them, and each hit is verified
on the words themselves. Documents are never shuffled.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tillwatch.llm.expressions import spare_name
from tillwatch.llm.words import (
    SPLIT_AT_PUNCTUATION,
    hash_windows,
    hash_words,
    pieces,
    ranges,
    utf8,
)
from tillwatch.session import written

_OVERLAP_IN_ARROW = pa.struct(
    {
        "n_words": pa.int64(),
        "n_hit": pa.int64(),
        "spans": pa.list_(pa.list_(pa.int64())),
        "item_ids": pa.list_(pa.string()),
    }
)
_OVERLAP = from_arrow_type(_OVERLAP_IN_ARROW)


class _WindowSet(NamedTuple):
    """Benchmark items with their ``texts`` normalised, and about 20 bytes for each of their windows.

    A bit ``screen`` and the sorted ``hashes`` are there to be probed. ``places`` has the item and the first byte
    that go with each hash, so that a hit can be verified on the words themselves.
    """

    item_ids: list[str | None]
    texts: list[bytes]
    widths: np.ndarray
    screen: np.ndarray
    hashes: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, benchmark: pa.Table, width: int) -> _WindowSet:
        texts = []
        widths = np.zeros(len(benchmark), np.int32)
        hashes = [np.empty(0, np.uint64)]
        places = [np.empty((0, 2), np.uint32)]
        for rows, piece in pieces(benchmark["text"]):
            texts += [
                b" ".join([*text.translate(SPLIT_AT_PUNCTUATION).split(), b""])
                for text in piece
            ]
            first_bytes = np.flatnonzero(
                np.frombuffer(b"".join([b" ", *texts[rows]]), np.uint8) == ord(" ")
            )
            words = hash_words(piece, SPLIT_AT_PUNCTUATION)
            widths[rows] = np.minimum(words.counts, width)
            for size in set(widths[rows].tolist()) - {0}:
                starts = ranges(
                    words.offsets[:-1],
                    np.where(widths[rows] == size, words.counts - size + 1, 0),
                )
                owners = words.owners(starts)
                within = first_bytes[starts] - first_bytes[words.offsets[owners]]
                hashes.append(hash_windows(words.hashes, size)[starts])
                places.append(
                    np.column_stack([rows.start + owners, within]).astype(np.uint32)
                )
        hashes = np.concatenate(hashes)
        places = np.concatenate(places)
        screen = np.zeros(1 << (2 * len(hashes)).bit_length(), np.uint8)
        order = np.argsort(hashes)
        np.bitwise_or.at(screen, *_screen_bits(hashes, len(screen)))
        return cls(
            benchmark["item_id"].to_pylist(),
            texts,
            widths,
            screen,
            hashes[order],
            places[order],
        )

    def probe(self, windows: np.ndarray) -> np.ndarray:
        """The places of the window hashes that are in the set."""
        slots, bits = _screen_bits(windows, len(self.screen))
        places = np.flatnonzero(self.screen[slots] & bits)
        return places[
            self.hashes.take(np.searchsorted(self.hashes, windows[places]), mode="clip")
            == windows[places]
        ]

    def items_with(self, window: bytes, hashed: np.uint64) -> list[str | None]:
        """The ids of the items that really have this ``window``, in which a space follows each word."""
        places = self.places[
            self.hashes.searchsorted(hashed) : self.hashes.searchsorted(hashed, "right")
        ]
        return [
            self.item_ids[item]
            for item, first_byte in places.tolist()
            if self.texts[item].startswith(window, first_byte)
            and self.widths[item] == window.count(b" ")
        ]

    def scan(
        self, texts: Sequence[bytes], earlier: Sequence[dict | None]
    ) -> Iterator[dict]:
        """Each text's overlap with these windows, added to its overlap with ``earlier`` blocks of the benchmark."""
        words = hash_words(texts, SPLIT_AT_PUNCTUATION)
        items_with = cache(self.items_with)
        suspects = defaultdict(list)
        for width in np.flatnonzero(np.bincount(self.widths[self.widths > 0])).tolist():
            windows = hash_windows(words.hashes, width)
            places = self.probe(windows)
            places = places[places + width <= words.offsets[words.owners(places) + 1]]
            owners = words.owners(places)
            starts = places - words.offsets[owners]
            for owner, start, hashed in zip(
                owners.tolist(), starts.tolist(), windows[places]
            ):
                suspects[owner].append((start, start + width, hashed))

        for index, (count, before) in enumerate(zip(words.counts.tolist(), earlier)):
            spans, item_ids = (
                (before["spans"], set(before["item_ids"])) if before else ([], set())
            )
            if index in suspects:
                spelt = texts[index].translate(SPLIT_AT_PUNCTUATION).split()
                found = {}
                for start, end, hashed in suspects[index]:
                    window = b" ".join([*spelt[start:end], b""])
                    if items := items_with(window, hashed):
                        spans.append([start, end])
                        found[window] = items
                item_ids.update(*found.values())
                spans = _merged(spans)
            n_hit = sum(end - start for start, end in spans)
            yield {
                "n_words": count,
                "n_hit": n_hit,
                "spans": spans,
                "item_ids": sorted(item_ids - {None}),
            }


def _screen_bits(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The byte and the bit of each hash in a screen of ``size`` bytes, a power of two."""
    return hashes.view(np.int64) & (size - 1), np.uint8(1) << (
        hashes >> np.uint64(61)
    ).astype(np.uint8)


def _merged(spans: list[list[int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _overlap(block: Broadcast, earlier: Column) -> Column:
    @F.arrow_udf(_OVERLAP)
    def scan(texts: pa.Array, before: pa.Array) -> pa.Array:
        windows = _WindowSet(*block.value)
        found = [
            each
            for rows, piece in pieces(texts)
            for each in windows.scan(piece, before[rows].to_pylist())
        ]
        return pa.array(found, _OVERLAP_IN_ARROW)

    # The mark only keeps the optimizer from copying the scan into every filter on its result.
    return scan.asNondeterministic()(utf8(), earlier)


def find_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 13,
    block_bytes: int = 32 << 20,
    name: str = "overlap",
) -> DataFrame:
    """Add the struct ``name``, which tells where each whole ``text`` repeats the ``benchmark`` (item_id, text).

    A window is ``width`` consecutive words of an item, or all words of a shorter one. The struct holds the
    document's ``n_words``, the ``spans`` [first word, end word) that occurring windows cover, their size
    ``n_hit``, and the ``item_ids`` concerned, as sorted distinct strings. About ``block_bytes`` of the
    benchmark are broadcast at a time, and a larger one takes a pass over the documents per block.

    A null or empty text has no words, in either table. An item without an id hits words but is not listed.
    Repeated documents repeat, repeated items count once, and an empty benchmark hits nothing. Other columns
    pass through, except one called ``name``.
    """
    items = benchmark.select(
        F.col("item_id").cast("string").alias("item_id"), utf8().alias("text")
    ).distinct()
    size = (
        items.agg(F.sum(F.length("text") + F.zeroifnull(F.length("item_id")))).first()[
            0
        ]
        or 0
    )
    blocks = max(1, math.ceil(size / block_bytes))
    docs = docs.withColumn(name, F.lit(None).cast(_OVERLAP))
    for number in range(blocks):
        block = items.where(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == number
        )
        windows = docs.sparkSession.sparkContext.broadcast(
            tuple(_WindowSet.of(block.toArrow(), width))
        )
        docs = docs.withColumn(name, _overlap(windows, F.col(name)))
        if number < blocks - 1:
            docs = written(docs, "overlap")
            windows.unpersist()
    return docs


def is_contaminated(overlap: Column, min_percent: int = 5) -> Column:
    """Whether benchmark windows cover any words, and at least ``min_percent`` of them."""
    return (overlap["n_hit"] > 0) & (
        100 * overlap["n_hit"] >= min_percent * overlap["n_words"]
    )


def remove_documents(
    docs: DataFrame, benchmark: DataFrame, width: int = 13, min_percent: int = 5
) -> DataFrame:
    """The rows that are not contaminated, unchanged. Those without words stay."""
    name = spare_name(docs, "overlap")
    return (
        find_overlap(docs, benchmark, width, name=name)
        .where(~is_contaminated(F.col(name), min_percent))
        .drop(name)
    )


def remove_spans(docs: DataFrame, benchmark: DataFrame, width: int = 13) -> DataFrame:
    """All rows, with every benchmark passage cut out of ``text`` from its first word to its last. Null stays null."""

    def without(text: bytes, spans: list[list[int]]) -> bytes:
        words = [
            word.span()
            for word in re.finditer(rb"[^ ]+", text.translate(SPLIT_AT_PUNCTUATION))
        ]
        cuts = [
            0,
            *(
                place
                for start, end in spans
                for place in (words[start][0], words[end - 1][1])
            ),
            len(text),
        ]
        return b"".join(text[start:end] for start, end in zip(cuts[::2], cuts[1::2]))

    @F.arrow_udf("binary")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        pairs = zip(texts.to_pylist(), spans.to_pylist())
        return pa.array(
            [without(text, found) if found else text for text, found in pairs],
            pa.binary(),
        )

    name = spare_name(docs, "overlap")
    cleaned = cut(F.col("text").cast("binary"), F.col(name)["spans"]).cast("string")
    return (
        find_overlap(docs, benchmark, width, name=name)
        .withColumn("text", cleaned)
        .drop(name)
    )
