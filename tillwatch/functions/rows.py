"""Column expression helpers for row-level predicates and aggregates."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwatch.schemas import MAX_LENGTHS


def quoted(text: str) -> str:
    """Escape and quote ``text`` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _any_true(conditions: Iterable[str]) -> Column:
    return F.expr(f"coalesce({' OR '.join(conditions) or 'false'}, false)")


def any_null(columns: Iterable[str]) -> Column:
    return _any_true(f"{name} IS NULL" for name in columns)


def any_too_long(columns: Iterable[str]) -> Column:
    """Check whether any of the columns exceeds its maximum length in the warehouse."""
    return _any_true(
        f"length({name}) > {MAX_LENGTHS[name]}"
        for name in columns
        if name in MAX_LENGTHS
    )


def is_distinct_from(old: str, new: str) -> Column:
    """Compare two values or structs for null-safe inequality."""
    return F.expr(f"{old} IS DISTINCT FROM {new}")


def full_name(last: str, first: str, patronymic: str) -> Column:
    """Build the full name used in reports. Only the patronymic may be null, which leaves a trailing space."""
    return F.expr(f"concat({last}, ' ', {first}, ' ', coalesce({patronymic}, ''))")


def to_money(amount: Column) -> Column:
    """Cast an amount to the decimal type used by all reports, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast("decimal(38,2)")


def sum_amount(amount: str) -> Column:
    """Sum an amount expression at maximum decimal precision to avoid overflow."""
    return to_money(F.expr(f"sum(CAST({amount} AS DECIMAL(38, 2)))"))
