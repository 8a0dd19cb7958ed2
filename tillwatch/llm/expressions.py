"""Column expressions shared by the text operators. All of them run in the JVM, without Python UDFs."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"

_TOTALS_PER_STEP = 256


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def extract_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern``, in order."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if a lambda in ``body`` uses it for every element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def constant_array(values: Sequence[float]) -> Column:
    """Build a large array of doubles that is sent to the JVM as one JSON string and constant-folded there.

    Bind it with ``let`` before using it in a lambda: Spark evaluates local relations before constant folding.
    """
    return F.from_json(F.lit(json.dumps(list(values))), "array<double>")


def index_range(count: Column, step: int = 1) -> Column:
    """Return the array equivalent of ``range(0, count, step)``, which is empty unless ``count`` is positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1, F.lit(step))).otherwise(
        F.array()
    )


def running_totals(numbers: Column) -> Column:
    """Return the prefix sums of ``numbers``, starting with 0. Appending copies the array, so sums are built in chunks."""

    def append_chunk(prefix_sums: Column, offset: Column) -> Column:
        chunk_sums = F.aggregate(
            F.slice(numbers, offset + 1, _TOTALS_PER_STEP),
            F.array(F.element_at(prefix_sums, -1)),
            lambda acc, x: F.array_append(acc, F.element_at(acc, -1) + x),
        )
        return F.concat(prefix_sums, F.slice(chunk_sums, 2, _TOTALS_PER_STEP))

    return F.aggregate(
        index_range(F.size(numbers), _TOTALS_PER_STEP),
        F.array(F.lit(0)).cast("array<int>"),
        append_chunk,
    )
