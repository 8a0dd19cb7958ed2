"""Tokenize and hash batches of UTF-8 texts without allocating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from tillwatch.llm.expressions import text_or_empty

_BYTES = [bytes([code]) for code in range(256)]

# Tables for ``bytes.translate`` that lowercase A-Z and map word delimiters to spaces.
WHITESPACE_SPLIT_TABLE = b"".join(
    b" " if byte.isspace() else byte.lower() for byte in _BYTES
)
PUNCTUATION_SPLIT_TABLE = b"".join(
    byte.lower() if byte.isalnum() or not byte.isascii() else b" " for byte in _BYTES
)

_CHUNK_BYTES = 1 << 19
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class TokenizedBatch(NamedTuple):
    """The words of a batch of texts as flat arrays. Text ``i`` covers the slice ``offsets[i]:offsets[i + 1]``."""

    hashes: np.ndarray
    first_bytes: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.searchsorted(self.offsets, word_indices, "right") - 1


def encode_utf8(column: str = "text") -> Column:
    """Encode a text column as UTF-8 bytes, treating null as empty."""
    return text_or_empty(column).cast("binary")


def iter_text_chunks(texts: pa.Array) -> Iterator[tuple[slice, list[bytes]]]:
    """Split a batch into chunks sized for the CPU cache, without splitting individual texts."""
    chunk_ids = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // _CHUNK_BYTES
    )
    boundaries = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(texts)]
    for start, stop in zip(boundaries, boundaries[1:]):
        yield slice(start, stop), texts[start:stop].to_pylist()


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each pair of start and count."""
    return np.arange(counts.sum()) + np.repeat(
        starts - (np.cumsum(counts) - counts), counts
    )


def hash_words(texts: Sequence[bytes], translation_table: bytes) -> TokenizedBatch:
    """Tokenize ``texts`` and compute a 64-bit hash of each full word, reading eight bytes at a time."""
    buffer = b" ".join([b"", *texts, b" " * 8]).translate(translation_table)
    is_word_byte = np.frombuffer(buffer, np.uint8) != ord(" ")
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
    starts = boundaries[::2]
    lengths = boundaries[1::2] - boundaries[::2]
    uint64_view = np.ndarray(len(buffer) - 7, "<u8", buffer, strides=(1,))

    first_bytes = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(first_bytes + lengths.astype(np.uint64) * _HASH_MULTIPLIER)
    long_indices = np.flatnonzero(lengths > 8)
    if len(long_indices):
        block_counts = (lengths[long_indices] - 1) // 8
        word_indices = np.repeat(long_indices, block_counts)
        byte_offsets = 8 * concat_ranges(1, block_counts)
        tail_blocks = (
            uint64_view[starts[word_indices] + byte_offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[word_indices] - byte_offsets, 8)]
        )
        hashes[long_indices] += np.add.reduceat(
            mix64(
                mix64(tail_blocks) + byte_offsets.astype(np.uint64) * _HASH_MULTIPLIER
            ),
            np.cumsum(block_counts) - block_counts,
        )

    text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
    return TokenizedBatch(hashes, first_bytes, np.searchsorted(starts, text_starts))


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window (n-gram) of ``width`` consecutive words."""
    num_windows = max(len(hashes) - width + 1, 0)
    windows = hashes[:num_windows].copy()
    for offset in range(1, width):
        windows *= _HASH_MULTIPLIER
        windows += hashes[offset : offset + num_windows]
    return mix64(windows)
