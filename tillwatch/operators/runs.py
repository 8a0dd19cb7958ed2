"""Detection of decreasing-amount runs, in which each attempt follows a rejected one with a lower amount."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillwatch.functions.temporal import floor_to_multiple, to_epoch_micros, span_micros
from tillwatch.operators.running import RunningAggregate, with_running_aggregates
from tillwatch.operators.sizing import spread
from tillwatch.operators.skew import SLICE_DURATION
from tillwatch.schemas import REJECT

Measure = tuple[Callable[[Column | str], Column], Column]


def continues_run(
    amount_col: str, prev_amount_col: str, prev_result_col: str
) -> Column:
    """Return whether an attempt retries a rejected one with a lower amount. False if either amount is null."""
    return F.expr(
        f"coalesce({prev_result_col} = '{REJECT}' AND {amount_col} < {prev_amount_col}, false)"
    )


def explode_report_days(attempts_df: DataFrame, lookback: timedelta) -> DataFrame:
    """Explode each attempt into one row per ``report_day``: its own day and each later day whose lookback covers it.

    Report days are capped at 9999-12-31, the latest date that can be requested.
    """
    lookback_end_day = F.least(
        (F.col("trans_date") + F.lit(lookback)).cast("date"),
        F.expr(f"DATE '{date.max}'"),
    )
    last_day = F.greatest(lookback_end_day, "event_day")
    return (
        attempts_df.withColumn(
            "_ahead", F.explode(F.sequence(F.lit(0), F.datediff(last_day, "event_day")))
        )
        .withColumn("report_day", F.date_add("event_day", "_ahead"))
        .drop("_ahead")
    )


def number_runs(
    attempts_df: DataFrame, keys: Sequence[str], *, hot: Column | None
) -> DataFrame:
    """Add ``prev_amt``, ``prev_result``, ``starts_run`` and ``run_no``, which starts at 1 for each key."""

    def add_aggregates(df: DataFrame, **aggregates: RunningAggregate) -> DataFrame:
        return with_running_aggregates(
            df, keys, F.col("_time"), aggregates, hot=hot, tiebreak=["trans_id"]
        )

    timestamped_df = attempts_df.withColumn("_time", to_epoch_micros("trans_date"))
    flagged_df = (
        add_aggregates(
            timestamped_df,
            _previous=RunningAggregate(
                "struct(_time, trans_id, amt, oper_result)", F.max
            ),
        )
        .selectExpr(
            "*", "_previous.amt AS prev_amt", "_previous.oper_result AS prev_result"
        )
        .withColumn(
            "starts_run", (~continues_run("amt", "prev_amt", "prev_result")).cast("int")
        )
    )
    numbered_df = add_aggregates(flagged_df, run_no=RunningAggregate("starts_run"))
    return numbered_df.withColumn("run_no", F.expr("run_no + starts_run")).drop(
        "_time", "_previous"
    )


def summarize_runs(
    attempts_df: DataFrame,
    keys: Sequence[str],
    *,
    hot: Column | None,
    measures: Mapping[str, Measure] | None = None,
) -> DataFrame:
    """Return the last attempt of each maximal run of two or more with the same ``keys``, ordered by time and id.

    Each row has the run's number of ``attempts``, its ``opening`` attempt and any additional ``measures``,
    each of which pairs ``F.sum``, ``F.min`` or ``F.max`` with the value to aggregate. Attempts with tied
    timestamps are also kept, with null measures unless they end a run. This lets callers see every
    attempt at a run's end time without joining back to the input.

    ``hot`` keys are partitioned into time slices, and runs that cross slice boundaries are then merged.
    """
    first_attempt = F.struct("trans_date", "trans_id", "amt")
    measures = {
        "opening": (F.min, first_attempt),
        "attempts": (F.sum, F.lit(1)),
        **(measures or {}),
    }
    if hot is None:
        run_ends_df = _scan_runs(
            spread(attempts_df, *keys), keys, measures, keep_edges=F.lit(False)
        )
    else:
        time_slice = F.when(
            hot,
            floor_to_multiple(
                to_epoch_micros("trans_date"), span_micros(SLICE_DURATION)
            ),
        )
        sliced_df = spread(
            attempts_df.withColumn("_slice", time_slice), *keys, "_slice"
        )
        run_ends_df = _merge_boundary_runs(
            _scan_runs(sliced_df, [*keys, "_slice"], measures, keep_edges=hot),
            keys,
            measures,
        )
    measure_exprs = [f"IF(attempts > 1, {name}, NULL) AS {name}" for name in measures]
    return run_ends_df.filter("attempts > 1 OR _tied").selectExpr(
        *attempts_df.columns, *measure_exprs
    )


def _attempt_window(keys: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*keys).orderBy("trans_date", "trans_id")


def _scan_runs(
    attempts_df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, Measure],
    keep_edges: Column,
) -> DataFrame:
    """Find the run ends in each group. Single attempts (most rows) are dropped early unless tied or at a slice boundary."""
    window = _attempt_window(keys)
    lag_lead_cols = {
        "_last_time": F.lag("trans_date").over(window),
        "_last_amt": F.lag("amt").over(window),
        "_last_result": F.lag("oper_result").over(window),
        "_next_time": F.lead("trans_date").over(window),
        "_next_amt": F.lead("amt").over(window),
    }
    derived_cols = {
        "_continues": continues_run("amt", "_last_amt", "_last_result"),
        "_goes_on": continues_run("_next_amt", "amt", "oper_result"),
        "_tied": F.expr("trans_date IN (_last_time, _next_time)"),
        "_edge": keep_edges & F.expr("_last_time IS NULL OR _next_time IS NULL"),
        **{name: value for name, (_, value) in measures.items()},
    }
    flagged_df = (
        attempts_df.withColumns(lag_lead_cols)
        .withColumns(derived_cols)
        .filter("_continues OR _goes_on OR _tied OR _edge")
    )
    return _aggregate_runs(flagged_df, keys, measures)


def _merge_boundary_runs(
    partial_runs_df: DataFrame, keys: Sequence[str], measures: Mapping[str, Measure]
) -> DataFrame:
    """Merge each slice's first run into the preceding run if it continues that run.

    Only each slice's first and last runs are shuffled into a per-key partition. Other rows stay partitioned by slice.
    """
    partition_cols = [*keys, "_inside"]
    window = _attempt_window(partition_cols)
    continues_previous = F.expr("_inside IS NULL AND _run = 1") & continues_run(
        "opening.amt", "_last_amt", "_last_result"
    )
    flagged_df = (
        spread(
            partial_runs_df.withColumn("_inside", F.expr("IF(_edge, NULL, _slice)")),
            *partition_cols,
        )
        .withColumns(
            {
                "_last_amt": F.lag("amt").over(window),
                "_last_result": F.lag("oper_result").over(window),
            }
        )
        .withColumn("_continues", continues_previous)
        .withColumn("_goes_on", F.lead("_continues", default=False).over(window))
    )
    return _aggregate_runs(flagged_df, partition_cols, measures)


def _aggregate_runs(
    flagged_df: DataFrame, keys: Sequence[str], measures: Mapping[str, Measure]
) -> DataFrame:
    """Aggregate each run's measures onto its last row and drop its other rows unless their timestamps are tied."""
    run_window = Window.partitionBy(*keys, "_run")
    is_last = ~F.col("_goes_on")
    agg_funcs = {
        "_edge": F.max,
        **{name: agg_func for name, (agg_func, _) in measures.items()},
    }
    return (
        flagged_df.withColumn(
            "_run", F.count_if(~F.col("_continues")).over(_attempt_window(keys))
        )
        .withColumns(
            {
                name: F.when(is_last, agg_func(name).over(run_window))
                for name, agg_func in agg_funcs.items()
            }
        )
        .filter("NOT _goes_on OR _tied")
    )
