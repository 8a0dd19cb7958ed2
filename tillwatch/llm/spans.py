"""Locate regular expression matches using only Spark SQL functions.

A span is a struct of ``start``, ``end``, ``kind`` and ``score``. Offsets are zero-based and measured in code
points, and ``end`` is exclusive.
"""

from __future__ import annotations

import codecs
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.llm.expressions import let, extract_matches, running_totals

SPANS_TYPE = "array<struct<start:int,end:int,kind:string,score:double>>"


class Match(NamedTuple):
    """A regex match and its surrounding text, bounded by the previous and next matches."""

    value: Column
    before: Column
    after: Column


def find_spans(
    text: Column, kind: str, pattern: str, score_fn: Callable[[Match], Column]
) -> Column:
    """Return the spans of the leftmost non-overlapping matches of ``pattern``, dropping those with a null score.

    Spark does not expose match offsets, so they are computed as a cumulative sum of match and gap lengths.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(ends: Column, value: Column, index: Column) -> Column:
            return F.struct(
                (ends[index + 1] - F.length(value)).alias("start"),
                ends[index + 1].alias("end"),
                F.lit(kind).alias("kind"),
                score_fn(Match(value, gaps[index], gaps[index + 1]))
                .cast("double")
                .alias("score"),
            )

        offset_deltas = F.transform(
            matches, lambda value, index: F.length(gaps[index]) + F.length(value)
        )
        spans = let(
            let(offset_deltas, running_totals),
            lambda ends: F.transform(matches, lambda v, i: build_span(ends, v, i)),
        )
        return F.filter(spans, lambda span: span["score"].isNotNull())

    def build_spans_or_empty(matches: Column) -> Column:
        match_spans = let(
            F.split(text, pattern, -1), lambda gaps: build_spans(matches, gaps)
        )
        return F.when(F.size(matches) > 0, match_spans).otherwise(
            F.array().cast(SPANS_TYPE)
        )

    return let(extract_matches(text, pattern), build_spans_or_empty)


def merge_sorted_spans(spans_by_kind: Sequence[Column]) -> Column:
    """Merge span arrays and sort by start offset. Ties keep their order in ``spans_by_kind``."""
    indexed_spans = F.transform(
        F.concat(*spans_by_kind),
        lambda span, index: F.struct(
            span["start"].alias("start"), index.alias("index"), span.alias("span")
        ),
    )
    return F.transform(F.sort_array(indexed_spans), lambda entry: entry["span"])


def filter_spans_by_kind(spans: Column, kinds: Sequence[str]) -> Column:
    return F.filter(spans, lambda span: span["kind"].isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end``."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])),
        ",",
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each of the sorted ``spans`` in ``text`` with ``[kind]``. Overlapping spans merge under the first kind.

    Substrings are taken from a fixed-width UTF-32 copy, because slicing a string scans it from the beginning.
    """

    def slice_utf32(utf32_bytes: Column, start: Column, end: Column) -> Column:
        # Decoding strips one leading byte order mark, so prepend one to preserve any BOM in the text itself.
        with_bom = F.concat(
            F.lit(codecs.BOM_UTF32_BE),
            F.substring(utf32_bytes, 4 * start + 1, 4 * (end - start)),
        )
        return F.decode(with_bom, "UTF-32")

    def replace_spans(utf32_bytes: Column, ends: Column) -> Column:
        def render_gap_and_label(span: Column, index: Column) -> Column:
            """Return the preceding text and the span's label, or null if it overlaps an earlier span.

            There is no overlap if ``index`` spans end at or before this span's start.
            """
            label = F.concat(F.lit("["), span["kind"], F.lit("]"))
            return F.when(
                ends[index] <= span["start"],
                F.concat(slice_utf32(utf32_bytes, ends[index], span["start"]), label),
            )

        suffix = slice_utf32(
            utf32_bytes, F.element_at(ends, -1), F.shiftright(F.length(utf32_bytes), 2)
        )
        return F.concat(
            F.array_join(F.transform(spans, render_gap_and_label), ""), suffix
        )

    sorted_ends = F.array_prepend(F.sort_array(spans["end"]), 0)
    redacted = let(
        F.encode(text, "UTF-32"),
        lambda utf32_bytes: let(
            sorted_ends, lambda ends: replace_spans(utf32_bytes, ends)
        ),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)
