"""Build slowly changing dimension (SCD Type 2) history from dated full snapshots.

A version is valid from ``effective_from`` through ``effective_to``, which is one second before the
snapshot that closed it. ``deleted_flg`` is 1 on a version closed because its key was missing from that snapshot.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date
from itertools import groupby, pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.operators.sizing import spread, estimate_num_tasks
from tillwatch.operators.skew import sized_lookup_join

# An open version ends one second before this day, at 5999-12-31 23:59:59.
END_OF_TIME = date(6000, 1, 1)
IS_OPEN = "effective_to = TIMESTAMP_NTZ '5999-12-31 23:59:59'"

_SINCE_EXPR = "CAST(effective_from AS DATE) AS since"
_UNTIL_EXPR = "CAST(effective_to + INTERVAL 1 SECOND AS DATE) AS until"


def with_validity_dates(history: DataFrame) -> DataFrame:
    """Add the dates of the snapshots that opened (``since``) and closed (``until``) each version."""
    return history.selectExpr("*", _SINCE_EXPR, _UNTIL_EXPR)


def merge_snapshots(
    history: DataFrame | None,
    snapshots: DataFrame,
    key: str,
    tracked_cols: Sequence[str],
    dates: Collection[date],
    merged_dates: Collection[date] = (),
    row_count: int = 0,
) -> DataFrame:
    """Merge the snapshots for ``dates`` into the history, as if all snapshots had arrived in date order.

    ``snapshots`` has at most one row per key and ``file_dt``; a date without rows is an empty
    snapshot. ``merged_dates`` are the snapshot dates that ``history`` was built from. ``row_count``
    is the number of snapshot rows. It is only used to size the shuffle, so an estimate is enough.

    Each snapshot covers the period up to the next one. That period is removed from the stored versions
    and replaced with the snapshot's rows, then adjacent spans with equal values are merged. New, late
    and replayed snapshots therefore share one code path, and any number can be merged at once.
    """
    periods = list(pairwise([date.min, *sorted({*dates, *merged_dates}), END_OF_TIME]))
    state = F.struct(*tracked_cols).alias("state")
    spans = snapshots.select(
        key,
        state,
        F.col("file_dt").alias("since"),
        _next_snapshot_date(periods[1:]).alias("until"),
    )
    if history is None:
        return _merge_adjacent_spans(spans, key, row_count)

    existing = with_validity_dates(history)
    ends_before_batch = F.expr(f"until < DATE '{min(dates, default=date.max)}'")
    retained_spans = (
        existing.filter(~ends_before_batch)
        .select(
            key, state, "since", "until", F.inline(_unaffected_periods(periods, dates))
        )
        .selectExpr(
            key,
            "state",
            "greatest(since, start) AS since",
            "least(until, stop) AS until",
        )
        .filter("since < until")
    )
    rebuilt = _merge_adjacent_spans(spans.unionByName(retained_spans), key, row_count)
    return rebuilt.unionByName(
        existing.filter(ends_before_batch).select(*rebuilt.columns)
    )


def _next_snapshot_date(periods: Sequence[tuple[date, date]]) -> Column:
    """Return the next snapshot date after ``file_dt``. Only gaps in the daily schedule need a map lookup."""
    gaps = ", ".join(
        f"DATE '{start}', DATE '{stop}'"
        for start, stop in periods
        if (stop - start).days != 1
    )
    return F.expr(
        f"coalesce(CAST(map({gaps}) AS MAP<DATE, DATE>)[file_dt], date_add(file_dt, 1))"
    )


def _unaffected_periods(
    periods: Sequence[tuple[date, date]], dates: Collection[date]
) -> Column:
    """Return an array of the date ranges not covered by the snapshots for ``dates``."""
    period_groups = [
        list(group)
        for is_replaced, group in groupby(periods, lambda period: period[0] in dates)
        if not is_replaced
    ]
    bounds = ", ".join(
        f"struct(DATE '{group[0][0]}' AS start, DATE '{group[-1][1]}' AS stop)"
        for group in period_groups
    )
    return F.expr(f"array({bounds})")


def _merge_adjacent_spans(spans: DataFrame, key: str, row_count: int) -> DataFrame:
    """Merge adjacent spans with equal values into versions. A key has at most one span per snapshot."""
    window = Window.partitionBy(key).orderBy("since")
    span = F.struct("since", "until", "state")
    version_start = F.expr(
        "IF(before.until = since AND before.state = state, NULL, since)"
    )
    return (
        spread(spans, key, tasks=estimate_num_tasks(spans, count=row_count))
        .withColumns(
            {"before": F.lag(span).over(window), "after": F.lead(span).over(window)}
        )
        .withColumn("began", F.max(version_start).over(window))
        .filter("NOT (after.since <=> until AND after.state <=> state)")
        .selectExpr(
            key,
            "state.*",
            "CAST(began AS TIMESTAMP_NTZ) AS effective_from",
            "CAST(until AS TIMESTAMP_NTZ) - INTERVAL 1 SECOND AS effective_to",
            f"IF(until = DATE '{END_OF_TIME}' OR after.since = until, 0, 1) AS deleted_flg",
        )
    )


def build_change_feed(
    history: DataFrame, key: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Return one row per key and snapshot ``file_dt`` that changed it, with ``old`` and ``new`` values.

    ``change_type`` is 'new', 'changed', 'vanished' or 'returned'.
    """
    window = Window.partitionBy(key).orderBy("effective_from")
    state = F.struct(*tracked_cols)
    versions = with_validity_dates(history).withColumns(
        {
            "state": state,
            "before": F.lag(state).over(window),
            "was_gone": F.lag("deleted_flg").over(window),
        }
    )
    return versions.selectExpr(
        key,
        """stack(2,
            since, CASE was_gone WHEN 0 THEN 'changed' WHEN 1 THEN 'returned' ELSE 'new' END,
                IF(was_gone = 0, before, NULL), state,
            until, IF(deleted_flg = 1, 'vanished', NULL), state, NULL
        ) AS (file_dt, change_type, old, new)""",
    ).filter("change_type IS NOT NULL")


def valid_at_sql(timestamp_expr: str) -> str:
    """Return a SQL predicate matching non-deleted versions valid at ``timestamp_expr``, bounds inclusive."""
    return f"deleted_flg = 0 AND effective_from <= {timestamp_expr} AND {timestamp_expr} <= effective_to"


def point_in_time_join(
    events: DataFrame,
    history: DataFrame,
    key: str,
    timestamp_col: str,
    event_id_col: str,
) -> DataFrame:
    """Left join each event to the version valid at its timestamp, with nulls if there is none.

    Hot keys are salted by ``event_id_col`` to distribute their events across tasks.
    """
    return sized_lookup_join(
        events, history, key, event_id_col, where=F.expr(valid_at_sql(timestamp_col))
    )
