"""Date and ``timestamp_ntz`` arithmetic that is independent of the session time zone."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)


def instant(timestamp: datetime) -> Column:
    """Convert a naive datetime to a ``timestamp_ntz`` literal."""
    return F.expr(f"TIMESTAMP_NTZ '{timestamp.isoformat(sep=' ')}'")


def in_days(
    column: str, days: Iterable[date | None], offsets: Sequence[int] = (0,)
) -> Column:
    """Check whether a date equals any of ``days`` plus any of ``offsets``. Supports partition pruning by date.

    Offsets are applied to epoch days, since Spark's date range exceeds Python's at both ends. None matches null.
    """
    days = set(days)
    epoch_days = sorted(
        {
            (day - EPOCH.date()).days + offset
            for day in days - {None}
            for offset in offsets
        }
    )
    dates_sql = ", ".join(
        f"date_from_unix_date({epoch_day})" for epoch_day in epoch_days
    )
    condition = F.expr(f"{column} IN ({dates_sql})" if dates_sql else "false")
    return condition | F.isnull(column) if None in days else condition


def to_epoch_micros(column: str) -> Column:
    """Convert a ``timestamp_ntz`` column to exact microseconds since the epoch."""
    return F.expr(
        f"({column} - TIMESTAMP_NTZ '{EPOCH}') DIV INTERVAL '0.000001' SECOND"
    )


def span_micros(span: timedelta) -> int:
    return span // timedelta(microseconds=1)


def floor_to_multiple(value: Column, step: int) -> Column:
    """Round ``value`` down to a multiple of ``step`` using integer arithmetic."""
    return value - F.pmod(value, F.lit(step))


def is_expired_on(day: str, valid_to: str) -> Column:
    """Whether ``day`` lies after the last valid day. A document without an end never expires."""
    return F.expr(f"coalesce({day} > {valid_to}, false)")
