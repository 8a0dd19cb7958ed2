"""Dashboards and review queues for alert triage, all built from rule hits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.fraud.evidence import UNKNOWN_CITY
from tillwatch.fraud.report import aggregate_flagged_transactions
from tillwatch.fraud.rules import RULE_NAMES
from tillwatch.functions.rows import to_money, sum_amount
from tillwatch.operators.bags import union_all
from tillwatch.operators.scd2 import IS_OPEN
from tillwatch.operators.skew import lookup_join
from tillwatch.schemas import REJECT
from tillwatch.session import written


def build_daily_summary(transactions: DataFrame, hits: DataFrame) -> DataFrame:
    """Summarize alerts, flagged transactions, cardholders, amount and share per rule and day with transactions."""
    daily_counts = transactions.groupBy("event_day").count().dropna()
    hit_stats = hits.groupBy("event_day", "rule_name").agg(
        F.expr("sum(alerts) AS alerts"),
        F.expr("count(*) AS flagged"),
        F.expr("count(DISTINCT client_id) AS holders"),
        sum_amount("amt").alias("flagged_amt"),
    )
    return (
        daily_counts.withColumn("rule_name", F.explode(F.lit(list(RULE_NAMES))))
        .join(hit_stats, ["event_day", "rule_name"], "left")
        .fillna(0, ["alerts", "flagged", "holders"])
        .withColumns(
            {
                "flagged_amt": to_money(F.col("flagged_amt")),
                "flagged_share": F.expr("flagged / count"),
            }
        )
        .drop("count")
    )


def build_client_review_queue(hits: DataFrame, top_n: int = 20) -> DataFrame:
    """Return the ``top_n`` clients per day, ranked by rules triggered, flagged transactions, then flagged amount."""
    rule_count_expr = " + ".join(f"max(int({name}_alerts > 0))" for name in RULE_NAMES)
    client_stats = (
        aggregate_flagged_transactions(hits, ["client_id", "fio", "phone"])
        .groupBy("event_day", "client_id", "fio", "phone")
        .agg(
            F.expr(f"{rule_count_expr} AS rules_tripped"),
            F.expr("count(*) AS flagged"),
            sum_amount("amt").alias("flagged_amt"),
        )
    )
    priority_columns = ["rules_tripped", "flagged", "flagged_amt"]
    rank = F.row_number().over(
        Window.partitionBy("event_day").orderBy(
            *map(F.desc, priority_columns), "client_id"
        )
    )
    queue = client_stats.select(
        "event_day",
        "client_id",
        rank.alias("queue_rank"),
        "fio",
        "phone",
        *priority_columns,
    )
    return queue.filter(F.col("queue_rank") <= top_n)


def sessionize_cases(hits: DataFrame) -> DataFrame:
    """Sessionize each client's flagged transactions into cases, splitting on gaps of more than 24 hours.

    Such a gap cannot occur within one calendar day, so case boundaries are computed on daily aggregates.
    This keeps the window small regardless of how many transactions a client has.
    """
    total_alerts_expr = " + ".join(f"{name}_alerts" for name in RULE_NAMES)
    card_days = written(
        aggregate_flagged_transactions(hits)
        .groupBy("client_id", "event_day", "card_num")
        .agg(
            F.expr("min(trans_date) AS opened_dt"),
            F.expr("max(trans_date) AS closed_dt"),
            F.expr("count(*) AS flagged"),
            F.expr(f"sum({total_alerts_expr}) AS alerts"),
            sum_amount("amt").alias("amt"),
        ),
        "card-days",
    )
    time_range_aggs = [
        F.expr("min(opened_dt) AS opened_dt"),
        F.expr("max(closed_dt) AS closed_dt"),
    ]
    client_window = Window.partitionBy("client_id").orderBy("event_day")
    case_numbers = (
        card_days.groupBy("client_id", "event_day")
        .agg(*time_range_aggs)
        .withColumn("gap", F.col("opened_dt") - F.lag("closed_dt").over(client_window))
        .withColumn(
            "case_no",
            F.count_if(F.expr("gap IS NULL OR gap > INTERVAL 24 HOURS")).over(
                client_window
            ),
        )
        .select("client_id", "event_day", "case_no")
    )
    return (
        lookup_join(card_days, case_numbers, ["client_id", "event_day"])
        .groupBy("client_id", "case_no")
        .agg(
            *time_range_aggs,
            F.expr("sum(flagged) AS flagged"),
            F.expr("count(DISTINCT card_num) AS cards"),
            F.expr("sum(alerts) AS alerts"),
            sum_amount("amt").alias("flagged_amt"),
        )
    )


def sample_for_review(hits: DataFrame, per_stratum: int = 5) -> DataFrame:
    """Return a deterministic sample stratified by day and rule, selected by ID hash, with sampling weights."""
    stratum_keys = ["event_day", "rule_name"]
    population = written(hits.select(*stratum_keys, "trans_id"), "strata")
    hash_rank = F.row_number().over(
        Window.partitionBy(*stratum_keys).orderBy(F.sha2("trans_id", 256))
    )
    sampled = (
        population.withColumn("draw", hash_rank)
        .filter(F.col("draw") <= per_stratum)
        .drop("draw")
    )
    stratum_sizes = population.groupBy(*stratum_keys).agg(
        F.expr("count(*) AS stratum_size")
    )
    return sampled.join(stratum_sizes, stratum_keys).withColumn(
        "weight", F.expr(f"stratum_size / least(stratum_size, {per_stratum})")
    )


def rank_terminals_by_risk(
    transactions: DataFrame, history: DataFrame, hits: DataFrame
) -> DataFrame:
    """Return each terminal's transaction metrics and its rank by flagged count within its current city.

    Ranks come from a per-city histogram of flagged counts, so no task has to sort all of a city's terminals.
    """
    activity = transactions.selectExpr(
        "terminal", "card_num", f"int(oper_result <=> '{REJECT}') AS rejected"
    )
    flagged = (
        hits.select("terminal", "trans_id")
        .distinct()
        .selectExpr("terminal", "true AS is_flagged")
    )
    terminal_stats = (
        union_all([activity, flagged])
        .filter("terminal IS NOT NULL")
        .groupBy("terminal")
        .agg(
            F.expr("count(rejected) AS transactions"),
            F.expr("count(DISTINCT card_num) AS cards"),
            F.expr("avg(rejected) AS reject_share"),
            F.expr("count(is_flagged) AS flagged"),
        )
    )
    current_cities = history.filter(IS_OPEN).selectExpr(
        "terminal_id AS terminal", "terminal_city AS city"
    )
    profiles = written(
        terminal_stats.join(current_cities, "terminal", "left").fillna(
            UNKNOWN_CITY, "city"
        ),
        "terminals",
    )
    higher_risk_window = (
        Window.partitionBy("city")
        .orderBy(F.desc("flagged"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    histogram = profiles.groupBy("city", "flagged").count()
    ranks = histogram.select(
        "city",
        "flagged",
        (F.zeroifnull(F.sum("count").over(higher_risk_window)) + 1).alias("city_rank"),
    )
    return lookup_join(profiles, ranks, ["city", "flagged"]).select(
        "terminal",
        "city",
        "transactions",
        "cards",
        "reject_share",
        "flagged",
        "city_rank",
    )
