"""Unsupervised detection of days on which a card deviates from its usual behaviour.

Each day is compared with all other days of the same card (leave-one-out), so it cannot bias its own baseline.
Sparse histories are smoothed with a prior from all cards, and new cards are scored against that prior alone.
The anomaly score sums three surprisal terms, each in nats: unusually high amounts, rare hours and rare cities.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.fraud.evidence import UNKNOWN_CITY
from tillwatch.fraud.rules import CARD_DAY_KEY
from tillwatch.functions.rows import sum_amount
from tillwatch.operators.sizing import spread, estimate_num_tasks
from tillwatch.operators.skew import broadcast_if_small, lookup_join
from tillwatch.session import written

HOURS_PER_BAND = 6

# Pseudo-count: each card's history is smoothed with this many transactions from the global distribution.
_PRIOR_WEIGHT = 3

# Keeps the amount surprisal finite when all observed amounts are equal.
_MIN_VARIANCE = 0.01

# Card-days are ranked within narrow score bins, so that no single task has to sort a whole day.
_BINS_PER_NAT = 1000

# Task sizing multiplier: a task holds a card's aggregates in several sort orders at once, one per window spec.
_PROFILE_WEIGHT = 3


def _sum_over_other_days(value_expr: str, *group_cols: str) -> Column:
    """Sum ``value_expr`` per card and ``group_cols``, excluding the current row's day."""
    total = F.sum(F.zeroifnull(F.expr(value_expr)))
    return total.over(Window.partitionBy("card_num", *group_cols)) - total.over(
        Window.partitionBy(*CARD_DAY_KEY, *group_cols)
    )


def score_card_days(transactions: DataFrame) -> DataFrame:
    """Compute an anomaly score for each card-day.

    Transactions are pre-aggregated by card, day, city and hour band, so a card's profile grows with the
    number of days and cities rather than with its transaction volume.
    """
    aggregates = (
        transactions.withColumn("size", F.expr("log1p(abs(double(amt)))"))
        .groupBy(
            *CARD_DAY_KEY,
            "city",
            F.expr(f"hour(trans_date) DIV {HOURS_PER_BAND} AS band"),
        )
        .agg(
            F.expr("count(*) AS uses"),
            F.expr("count(size) AS sized"),
            F.expr("sum(size) AS sizes"),
            F.expr("sum(size * size) AS squares"),
            sum_amount("amt").alias("amt"),
        )
    )
    aggregates = written(aggregates, "card-cells")
    global_mean, global_mean_square, total_transactions = aggregates.selectExpr(
        "zeroifnull(try_divide(sum(sizes), sum(sized)))",
        "zeroifnull(try_divide(sum(squares), sum(sized)))",
        "coalesce(sum(uses), 1)",
    ).first()
    baseline_cols = {
        f"usual_{name}": _sum_over_other_days(name)
        for name in ("uses", "sized", "sizes", "squares")
    }
    baseline_cols["usual_located"] = _sum_over_other_days(
        f"IF(city = '{UNKNOWN_CITY}', 0, uses)"
    )
    by_card = spread(
        aggregates, "card_num", tasks=estimate_num_tasks(aggregates, _PROFILE_WEIGHT)
    )
    profiles = by_card.withColumns(baseline_cols).withColumns(
        {
            "usual_in_band": _sum_over_other_days("uses", "band"),
            "usual_in_city": _sum_over_other_days("uses", "city"),
        }
    )
    for column in ("band", "city"):
        pseudo_count = (_PRIOR_WEIGHT * F.sum("uses") / total_transactions).alias(
            f"imagined_in_{column}"
        )
        priors = written(aggregates.groupBy(column).agg(pseudo_count), "habits")
        profiles = lookup_join(profiles, broadcast_if_small(priors), column)

    smoothed_count = f"(usual_sized + {_PRIOR_WEIGHT})"
    mean = f"(usual_sizes + {_PRIOR_WEIGHT * global_mean}D) / {smoothed_count}"
    variance = f"(usual_squares + {_PRIOR_WEIGHT * global_mean_square}D) / {smoothed_count} - power({mean}, 2) + {_MIN_VARIANCE}"
    excess = f"greatest(0, try_divide(sum(sizes), sum(sized)) - max({mean}))"
    hour_surprisal = (
        f"-ln((usual_in_band + imagined_in_band) / (usual_uses + {_PRIOR_WEIGHT}))"
    )
    city_prob = (
        f"(usual_in_city + imagined_in_city) / (usual_located + {_PRIOR_WEIGHT})"
    )
    city_surprisal = f"IF(city = '{UNKNOWN_CITY}', 0, -ln({city_prob}))"
    return (
        profiles.groupBy(*CARD_DAY_KEY)
        .agg(
            F.expr("sum(uses) AS transactions"),
            sum_amount("amt").alias("total_amt"),
            # Use a Student's t tail with five degrees of freedom, so one outlier amount cannot dominate the score.
            F.expr(
                f"round(3 * log1p(power({excess}, 2) / max({variance}) / 5), 6) AS amount_surprise"
            ),
            F.expr(
                f"round(sum(uses * {hour_surprisal}) / sum(uses), 6) AS hour_surprise"
            ),
            F.expr(
                f"round(sum(uses * {city_surprisal}) / sum(uses), 6) AS city_surprise"
            ),
        )
        .withColumn("score", F.expr("amount_surprise + hour_surprise + city_surprise"))
    )


def rank_anomalous_card_days(
    transactions: DataFrame, rule_hits: DataFrame
) -> DataFrame:
    """Return the card-days that no rule flagged, with their ``main_cause`` and ``day_rank`` by descending score."""
    main_cause = """CASE greatest(amount_surprise, hour_surprise, city_surprise)
               WHEN city_surprise THEN 'city' WHEN amount_surprise THEN 'amount' ELSE 'hour' END AS main_cause"""
    flagged = broadcast_if_small(
        written(rule_hits.select(*CARD_DAY_KEY).distinct(), "flagged")
    )
    unflagged = score_card_days(transactions).join(
        flagged, list(CARD_DAY_KEY), "left_anti"
    )
    unflagged = written(
        unflagged.selectExpr(
            "*", main_cause, f"floor(score * {_BINS_PER_NAT}) AS range"
        ),
        "card-days",
    )

    cumulative_count = F.sum("count").over(
        Window.partitionBy("event_day").orderBy(F.desc("range"))
    )
    bin_offsets = (
        unflagged.groupBy("event_day", "range")
        .count()
        .withColumn("ahead", cumulative_count - F.col("count"))
    )
    rank_in_bin = F.row_number().over(
        Window.partitionBy("event_day", "range").orderBy(F.desc("score"), "card_num")
    )
    by_bin = spread(
        lookup_join(unflagged, bin_offsets, ["event_day", "range"]),
        "event_day",
        "range",
        tasks=estimate_num_tasks(unflagged),
    )
    ranked = by_bin.withColumn("day_rank", F.col("ahead") + rank_in_bin)
    return ranked.drop("range", "count", "ahead")
