"""Approximate aggregations using mergeable sketches, where exact results would require a full shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.operators.skew import lookup_join
from tillwatch.session import written

# 2**14 registers give a standard error of 0.8%, so a 5% error is six standard deviations away.
HLL_PRECISION = 14
QUANTILE_ACCURACY = 5_000

_MAX_EXACT_DOUBLE_AMOUNT = 1e12


def build_daily_card_sketches(transactions: DataFrame) -> DataFrame:
    """Return the transaction count and a HyperLogLog ``sketch`` of cards per ``event_day`` and ``city``."""
    # Hash first so that empty card numbers are counted; the sketch would otherwise skip them.
    sketch = F.hll_sketch_agg(F.xxhash64("card_num"), HLL_PRECISION)
    return transactions.groupBy("event_day", "city").agg(
        F.count("*").alias("transactions"), sketch.alias("sketch")
    )


def estimate_active_cards(sketches: DataFrame, days: int = 7) -> DataFrame:
    """Estimate distinct cards per city for each day with a sketch and for its trailing window of ``days`` days."""
    return (
        sketches.withColumn("age", F.expr(f"explode(sequence(0, {days - 1}))"))
        .groupBy(F.expr("date_add(event_day, age) AS event_day"), "city")
        .agg(
            F.expr("sum(transactions) FILTER (WHERE age = 0) AS transactions"),
            F.expr(
                "max(hll_sketch_estimate(sketch)) FILTER (WHERE age = 0) AS cards_1d"
            ),
            F.expr(f"hll_sketch_estimate(hll_union_agg(sketch)) AS cards_{days}d"),
        )
        .filter("transactions IS NOT NULL")
    )


def estimate_amount_quantiles(
    df: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return the amount count and approximate quantiles per non-null ``keys``. Each estimate is an observed amount.

    Spark's sketch stores doubles, which lose precision for very large amounts. Only groups with such an
    estimate are scanned a second time to recover the exact decimal amount.
    """
    amounts = df.filter("amt IS NOT NULL").selectExpr(
        *keys, "amt", "double(amt) AS coarse"
    )
    sketch = F.percentile_approx("coarse", list(quantiles.values()), QUANTILE_ACCURACY)
    estimates = written(
        amounts.groupBy(*keys).agg(
            F.expr("count(*) AS transactions"), sketch.alias("marks")
        ),
        "marks",
    )
    is_imprecise = F.exists(
        "marks", lambda estimate: F.abs(estimate) >= _MAX_EXACT_DOUBLE_AMOUNT
    )
    decimal_exprs = [
        f"CAST(marks[{index}] AS DECIMAL(18, 2)) AS {name}"
        for index, name in enumerate(quantiles)
    ]
    precise = estimates.filter(~is_imprecise).selectExpr(
        *keys, "transactions", *decimal_exprs
    )
    imprecise = estimates.filter(is_imprecise)
    return (
        precise
        if imprecise.isEmpty()
        else precise.unionByName(
            _refine_quantiles(lookup_join(amounts, imprecise, keys), keys, quantiles)
        )
    )


def _refine_quantiles(
    amounts: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Resolve each estimate to a decimal amount by ranking the few matching amounts exactly and bucketing the rest."""
    bucket_expr = " + ".join(
        f"int(coarse >= marks[{index}])" for index in range(len(quantiles))
    )
    cumulative_window = Window.partitionBy(*keys).orderBy(
        "passed", F.asc_nulls_last("amt")
    )
    ranked = (
        amounts.withColumns(
            {
                "passed": F.expr(bucket_expr),
                "amt": F.expr("IF(array_contains(marks, coarse), amt, NULL)"),
            }
        )
        .groupBy(*keys, "transactions", "marks", "passed", "amt")
        .count()
        .withColumn("reached", F.sum("count").over(cumulative_window))
    )
    quantile_aggs = []
    for index, (name, quantile) in enumerate(quantiles.items()):
        matches_estimate = f"double(amt) = marks[{index}]"
        min_amount_at_rank = f"min(amt) FILTER (WHERE {matches_estimate} AND reached >= {quantile} * transactions)"
        quantile_aggs.append(
            F.expr(
                f"coalesce({min_amount_at_rank}, max(amt) FILTER (WHERE {matches_estimate})) AS {name}"
            )
        )
    return ranked.groupBy(*keys, "transactions").agg(*quantile_aggs)


def find_heavy_hitters(
    df: DataFrame, columns: Mapping[str, str], min_share: float = 0.001
) -> DataFrame:
    """Return the values found in at least ``min_share`` of all rows, for each ``key_type`` and column in ``columns``.

    A frequent-items sketch yields at most ``2 / min_share`` candidates per column, without a shuffle and
    with no false negatives. Only the candidates are then counted.
    """
    sketch = df.freqItems(list(columns.values()), min_share / 2).toDF(*columns)
    candidates = sketch.unpivot([], list(columns), "key_type", "values").selectExpr(
        "key_type", "explode(values) AS key_value"
    )
    keys = (
        df.select(*columns.values())
        .toDF(*columns)
        .unpivot([], list(columns), "key_type", "key_value")
    )
    return (
        keys.join(F.broadcast(candidates), ["key_type", "key_value"], "left_semi")
        .groupBy("key_type", "key_value")
        .agg(F.expr("count(*) AS estimated_rows"))
        .filter(F.col("estimated_rows") >= int(min_share * df.count()))
    )
