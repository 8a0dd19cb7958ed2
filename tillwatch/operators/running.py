"""Running and trailing aggregates per key, computed in linear time with skew handling.

Plain window functions scale poorly for two reasons. Spark recomputes a sliding frame for every row,
so trailing sums are computed here as the difference of two running sums. Spark also processes all
rows of a key in one task, so hot keys are partitioned into time slices. Each slice is seeded with
carry-in values computed from the aggregates of the earlier slices.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.functions.temporal import floor_to_multiple, span_micros
from tillwatch.operators.bags import union_all
from tillwatch.operators.sizing import spread, estimate_num_tasks
from tillwatch.operators.skew import SLICE_DURATION

# Number of aggregate columns that use about as much memory as one input row.
_TOTALS_PER_ROW = 12


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of the SQL expression ``value`` over the preceding rows.

    ``combine`` is ``F.sum``, ``F.min`` or ``F.max``. A sum may be limited to a trailing window of
    length ``within``. ``per`` lists additional columns to partition the window by.
    """

    value: str
    combine: Callable[[str], Column] = F.sum
    within: timedelta | None = None
    per: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if self.within is not None and (
            self.combine is not F.sum or self.within <= timedelta(0)
        ):
            raise ValueError(
                "Only a sum can be limited in time, and its span must be positive."
            )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    event_micros: Column,
    aggregates: Mapping[str, RunningAggregate],
    *,
    hot: Column | None,
    tiebreak: Sequence[str] = (),
    copies: int = 1,
) -> DataFrame:
    """Add one column per aggregate, computed over the strictly earlier rows with the same ``keys``.

    ``event_micros`` is a non-null time in microseconds. Rows with equal times do not precede each other
    unless ``tiebreak`` columns order them. With no preceding rows, a sum is 0 and a minimum or maximum
    is null. ``hot`` is a predicate on the keys, as returned by ``hot_key_predicate``. ``copies`` is the
    number of rows in ``df`` per stored row, and scales the number of tasks.
    """
    if tiebreak and any(agg.within for agg in aggregates.values()):
        raise ValueError(
            "A total that is limited in time cannot order simultaneous rows."
        )
    value_cols = {name: F.expr(agg.value) for name, agg in aggregates.items()}
    tasks = estimate_num_tasks(
        df, weight=copies * (1 + len(aggregates) // _TOTALS_PER_ROW)
    )
    if hot is None:
        events_df = spread(df, *keys, tasks=tasks).withColumns(
            {"_at": event_micros, **value_cols}
        )
        return _apply_window_aggregates(events_df, keys, aggregates, tiebreak).drop(
            "_at"
        )

    window_durations = sorted({agg.within for agg in aggregates.values() if agg.within})
    slice_micros = span_micros(min([SLICE_DURATION, *window_durations]))
    events_df = _with_expiry_events(
        df.withColumns({"_at": event_micros, **value_cols}),
        aggregates,
        window_durations,
        hot,
    )
    events_df = events_df.withColumn(
        "_slice", F.when(hot, floor_to_multiple(F.col("_at"), slice_micros))
    )
    carry_in_df = _slice_carry_in_rows(
        spread(events_df.filter(hot), *keys, "_slice", tasks=tasks),
        keys,
        aggregates,
        tasks,
    )
    sliced_df = spread(
        union_all([events_df, carry_in_df]), *keys, "_slice", tasks=tasks
    )
    aggregated_df = _apply_window_aggregates(
        sliced_df, [*keys, "_slice"], aggregates, tiebreak
    )
    return aggregated_df.filter("_delay = 0").drop("_at", "_delay", "_slice")


def _group_by_grain(
    aggregates: Mapping[str, RunningAggregate],
) -> list[tuple[tuple[str, ...], dict[str, RunningAggregate]]]:
    """Group aggregates by their ``per`` columns, coarsest grain first so that they share one shuffle."""
    grains = sorted({agg.per for agg in aggregates.values()})
    return [
        (grain, {name: agg for name, agg in aggregates.items() if agg.per == grain})
        for grain in grains
    ]


def _apply_window_aggregates(
    events_df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    tiebreak: Sequence[str],
) -> DataFrame:
    for grain, grain_aggs in _group_by_grain(aggregates):
        window = Window.partitionBy(*keys, *grain).orderBy("_at", *tiebreak)
        frame_between = window.rowsBetween if tiebreak else window.rangeBetween
        preceding_window = frame_between(Window.unboundedPreceding, -1)
        result_cols = {}
        for name, agg in grain_aggs.items():
            result = agg.combine(name).over(preceding_window)
            if agg.combine is F.sum:
                result = F.zeroifnull(result)
            if agg.within:
                expired_window = frame_between(
                    Window.unboundedPreceding, -span_micros(agg.within) - 1
                )
                result -= F.zeroifnull(F.sum(name).over(expired_window))
            result_cols[name] = result
        events_df = events_df.withColumns(result_cols)
    return events_df


def _with_expiry_events(
    events_df: DataFrame,
    aggregates: Mapping[str, RunningAggregate],
    window_durations: Sequence[timedelta],
    hot: Column,
) -> DataFrame:
    """For each hot-key row, add one event per window duration that retracts its value when the window expires."""
    delays = F.when(hot, F.lit([0, *map(span_micros, window_durations)])).otherwise(
        F.lit([0])
    )
    event_cols = {"_at": F.expr("_at + _delay")}
    for name, agg in aggregates.items():
        retraction_sql = (
            f"WHEN {span_micros(agg.within)} THEN -{name}" if agg.within else ""
        )
        event_cols[name] = F.expr(
            f"CASE _delay WHEN 0 THEN {name} {retraction_sql} END"
        )
    return events_df.withColumn("_delay", F.explode(delays)).withColumns(event_cols)


def _slice_carry_in_rows(
    events_df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    tasks: int,
) -> DataFrame:
    """Build rows that aggregate all earlier slices, timestamped just before each slice so they never expire within it."""
    grains = [grain for grain, _ in _group_by_grain(aggregates)]
    grain_cols = sorted({column for grain in grains for column in grain})
    # Replicate each event once per grain, keeping only that grain's columns and aggregate values.
    grain_ids_by_col = {
        column: [grain_id for grain_id, grain in enumerate(grains) if column in grain]
        for column in grain_cols
    }
    grain_ids_by_col |= {
        name: [grains.index(agg.per)] for name, agg in aggregates.items()
    }
    partition_cols = [*keys, *grain_cols, "_grain"]
    preceding_window = (
        Window.partitionBy(*partition_cols)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    slice_aggs_df = (
        events_df.withColumn(
            "_grain", F.expr(f"explode(sequence(0, {len(grains) - 1}))")
        )
        .withColumns(
            {
                name: F.when(F.col("_grain").isin(grain_ids), F.col(name))
                for name, grain_ids in grain_ids_by_col.items()
            }
        )
        .groupBy(*partition_cols, "_slice")
        .agg(*[agg.combine(name).alias(name) for name, agg in aggregates.items()])
    )
    return (
        spread(slice_aggs_df, *partition_cols, tasks=tasks)
        .withColumns(
            {
                name: agg.combine(name).over(preceding_window)
                for name, agg in aggregates.items()
            }
        )
        .withColumn("_at", F.expr("_slice - 1"))
        .drop("_grain")
    )
