"""City hop detection: two transactions on one card that are close in time but in different cities.

Every function takes ``transactions_df`` with non-null ``trans_date`` and ``city``. A transaction's partners
are the transactions with the same ``keys`` in another city that are strictly earlier, by at most ``within``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.temporal import floor_to_multiple, to_epoch_micros, span_micros
from tillwatch.operators.running import RunningAggregate, with_running_aggregates
from tillwatch.operators.screen import KeyBloomFilter
from tillwatch.operators.skew import lookup_join
from tillwatch.session import written

_VISIT_DURATION = timedelta(minutes=1)

# Width, in lookback windows, of the time buckets used to filter out keys that stay in one city.
_WINDOWS_PER_TIME_BUCKET = 12


def count_partners(
    transactions_df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, RunningAggregate],
    *,
    hot: Column | None,
    copies: int = 1,
) -> DataFrame:
    """Add a column for each trailing sum in ``aggregates``, computed over partners only.

    Avoids a self-join by subtracting the sum over recent same-city transactions from the sum over all
    recent transactions. See ``with_running_aggregates`` for ``hot`` and ``copies``.
    """
    same_city_aggs = {
        f"_home_{name}": RunningAggregate(agg.value, within=agg.within, per=("city",))
        for name, agg in aggregates.items()
    }
    aggregated_df = with_running_aggregates(
        transactions_df,
        keys,
        to_epoch_micros("trans_date"),
        {**aggregates, **same_city_aggs},
        hot=hot,
        copies=copies,
    )
    return aggregated_df.withColumns(
        {name: F.expr(f"{name} - _home_{name}") for name in aggregates}
    ).drop(*same_city_aggs)


def find_hops_with_first_partner(
    transactions_df: DataFrame,
    keys: Sequence[str],
    within: timedelta,
    *,
    hot: Column | None,
) -> DataFrame:
    """Return transactions that have partners, with their count (``partners``) and earliest time (``first_partner_dt``).

    If the card was used in another city at the earliest transaction time in the lookback window, that
    transaction is the first partner. Otherwise it is the card's next change of city. A backward scan
    finds both for a probe row placed at the start of the window, which avoids a self-join.

    Non-hot keys are processed separately so that their forward and backward scans share one shuffle.
    """
    if hot is None:
        return _scan_for_first_partners(transactions_df, keys, within, None)
    non_hot_hops_df = _scan_for_first_partners(
        transactions_df.filter(~hot.eqNullSafe(True)), keys, within, None
    )
    return non_hot_hops_df.unionByName(
        _scan_for_first_partners(transactions_df.filter(hot), keys, within, hot)
    )


def _scan_for_first_partners(
    transactions_df: DataFrame,
    keys: Sequence[str],
    within: timedelta,
    hot: Column | None,
) -> DataFrame:
    forward_aggs = {
        "_recent": RunningAggregate("1", within=within),
        "_at_home": RunningAggregate("1", within=within, per=("city",)),
        "_previous": RunningAggregate("struct(_time, city)", F.max),
    }
    timestamped_df = transactions_df.withColumn("_time", to_epoch_micros("trans_date"))
    aggregated_df = with_running_aggregates(
        timestamped_df, keys, F.col("_time"), forward_aggs, hot=hot
    )
    events_df = aggregated_df.selectExpr(
        "*",
        "_recent - _at_home AS partners",
        f"""stack(3,
            'use', _time,
            'move', IF(_previous.city != city, _previous._time, NULL),
            'probe', IF(_recent > _at_home, _time - {span_micros(within)} - 1, NULL)
        ) AS (_kind, _place)""",
    ).filter("_place IS NOT NULL")
    backward_aggs = {
        "_lowest": RunningAggregate(
            "IF(_kind = 'use', struct(trans_date, city), NULL)", F.min
        ),
        "_highest": RunningAggregate(
            "IF(_kind = 'use', struct(-_time AS earliness, city), NULL)", F.max
        ),
        "_next_move": RunningAggregate("IF(_kind = 'move', trans_date, NULL)", F.min),
    }
    probes_df = with_running_aggregates(
        events_df, keys, -F.col("_place"), backward_aggs, hot=hot
    ).filter("_kind = 'probe'")
    first_partner_sql = "IF(_lowest.city = city AND _highest.city = city, _next_move, _lowest.trans_date)"
    return probes_df.selectExpr(
        *transactions_df.columns, "partners", f"{first_partner_sql} AS first_partner_dt"
    )


def find_partner_pairs(
    transactions_df: DataFrame, keys: Sequence[str], within: timedelta
) -> DataFrame:
    """Return one row per transaction and partner, with the id, time and city of the ``first`` and ``second``.

    Transactions are grouped into visits by key, city and time slice. Visits are joined first, and only matching
    visits are expanded back into transactions, so a high-volume card that stays in one city adds no join output.
    """
    lookback_micros = span_micros(within)
    sliced_df = (
        _prefilter_pair_candidates(transactions_df, keys, lookback_micros)
        .withColumn("_time", to_epoch_micros("trans_date"))
        .withColumn(
            "slice", floor_to_multiple(F.col("_time"), span_micros(_VISIT_DURATION))
        )
    )
    visits_df = sliced_df.groupBy(*keys, "city", "slice").agg(
        F.min("_time").alias("since"), F.max("_time").alias("until")
    )

    # Bucketed range join: a visit's partners start in the same time block or the previous one.
    block_micros = lookback_micros + span_micros(_VISIT_DURATION)
    bucketed_df = visits_df.withColumn(
        "block", floor_to_multiple(F.col("slice"), block_micros)
    )

    def prefix_visit_columns(side: str) -> DataFrame:
        return bucketed_df.withColumnsRenamed(
            {name: f"{side}_{name}" for name in ("city", "slice", "since", "until")}
        )

    def join_transactions(pairs_df: DataFrame, side: str) -> DataFrame:
        aliases = {
            "trans_id": "id",
            "trans_date": "dt",
            "city": "city",
            "slice": "slice",
        }
        side_df = sliced_df.selectExpr(
            *keys, *[f"{column} AS {side}_{alias}" for column, alias in aliases.items()]
        )
        return lookup_join(side_df, pairs_df, [*keys, f"{side}_city", f"{side}_slice"])

    visit_pairs_df = lookup_join(
        prefix_visit_columns("second"),
        prefix_visit_columns("first").withColumn(
            "block", F.expr(f"explode(array(block, block + {block_micros}))")
        ),
        [*keys, "block"],
        where=F.expr(
            f"first_city != second_city AND first_since < second_until AND second_since - first_until <= {lookback_micros}"
        ),
    )
    first_dt = F.col("first_dt")
    second_dt = F.col("second_dt")
    return (
        join_transactions(join_transactions(visit_pairs_df, "first"), "second")
        .filter((first_dt < second_dt) & (second_dt - first_dt <= F.lit(within)))
        .select(
            "first_id",
            "second_id",
            *keys,
            "first_dt",
            "second_dt",
            "first_city",
            "second_city",
        )
    )


def _prefilter_pair_candidates(
    transactions_df: DataFrame, keys: Sequence[str], lookback_micros: int
) -> DataFrame:
    """Filter out most transactions that belong to no pair, with no false negatives.

    A pair lies within the time bucket of its second transaction, extended backwards by ``lookback_micros``.
    Only buckets with multiple cities in that extended range are needed, along with the buckets they overlap.
    """
    bucket_micros = _WINDOWS_PER_TIME_BUCKET * max(
        lookback_micros, span_micros(_VISIT_DURATION)
    )
    event_micros = to_epoch_micros("trans_date")
    materialized_df = written(
        transactions_df.select(*keys, "trans_id", "trans_date", "city"), "uses"
    )
    bucketed_df = materialized_df.withColumn(
        "_stretch", floor_to_multiple(event_micros, bucket_micros)
    )
    candidate_buckets_df = (
        bucketed_df.withColumn(
            "_seen_in",
            F.explode(
                F.array_distinct(
                    F.array(
                        "_stretch",
                        floor_to_multiple(
                            event_micros + lookback_micros, bucket_micros
                        ),
                    )
                )
            ),
        )
        .groupBy(*keys, "_seen_in")
        .agg(
            F.expr("min(city) != max(city) AS _mixed"),
            F.expr("min(_stretch) AS _earliest"),
        )
        .filter("_mixed")
        .selectExpr(
            *keys, "explode(array_distinct(array(_earliest, _seen_in))) AS _stretch"
        )
    )
    bloom_filter = KeyBloomFilter.of(
        written(candidate_buckets_df, "mixed-stretches"), [*keys, "_stretch"]
    )
    return bloom_filter.possible(bucketed_df).drop("_stretch")
