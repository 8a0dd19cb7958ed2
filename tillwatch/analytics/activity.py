"""Card usage metrics, whether or not a fraud rule fires."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.fraud.rules import EvaluationScope, Thresholds, find_daily_run_ends
from tillwatch.functions.rows import to_money, sum_amount
from tillwatch.functions.temporal import to_epoch_micros
from tillwatch.operators.bags import union_all
from tillwatch.operators.running import RunningAggregate, with_running_aggregates
from tillwatch.schemas import REJECT, SUCCESS

_IS_REJECT = f"oper_result <=> '{REJECT}'"
_SUCCESSFUL_AMOUNT = f"IF(oper_result = '{SUCCESS}', amt, NULL)"


def compute_card_velocity(
    transactions: DataFrame, hot_cards: Column | None
) -> DataFrame:
    """For each transaction, aggregate its card's activity over the preceding 20 minutes, hour and 24 hours."""
    one_day = timedelta(hours=24)
    aggregates = {
        "rejects_20m": RunningAggregate(
            f"int({_IS_REJECT})", within=timedelta(minutes=20)
        ),
        "count_1h": RunningAggregate("1", within=timedelta(hours=1)),
        "count_24h": RunningAggregate("1", within=one_day),
        "amt_24h": RunningAggregate(_SUCCESSFUL_AMOUNT, within=one_day),
        "previous_dt": RunningAggregate("trans_date", F.max),
    }
    velocity = with_running_aggregates(
        EvaluationScope().attempts(transactions),
        ["card_num"],
        to_epoch_micros("trans_date"),
        aggregates,
        hot=hot_cards,
    )
    return velocity.select(
        "trans_id", "card_num", "trans_date", *aggregates
    ).withColumn("amt_24h", to_money(F.col("amt_24h")))


def run_summaries(
    transactions: DataFrame,
    hot_cards: Column | None,
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Summarize each run that the guessing rule evaluates. All attempts in a run except the last are rejections."""
    run_ends = find_daily_run_ends(
        EvaluationScope().attempts(transactions, thresholds.guessing_within), hot_cards
    )
    return run_ends.filter("attempts IS NOT NULL").selectExpr(
        "report_day",
        "opening.trans_id AS first_id",
        "card_num",
        "run_start",
        "trans_date AS run_end",
        "attempts",
        f"attempts - IF({_IS_REJECT}, 0, 1) AS rejects",
        f"IF(oper_result = '{SUCCESS}', 1, 0) AS has_success",
        "oper_result AS last_result",
    )


def compute_daily_turnover(transactions_with_city: DataFrame) -> DataFrame:
    """Roll up transaction counts, exact distinct cards and turnover by day and city, by day, and overall.

    Transactions are pre-aggregated to one row per card, day and city before being expanded to the rollup levels.
    """
    per_card = (
        transactions_with_city.filter("event_day IS NOT NULL")
        .groupBy("event_day", "city", "card_num")
        .agg(
            F.expr("count(*) AS transactions"),
            F.expr(f"count_if({_IS_REJECT}) AS rejects"),
            sum_amount(_SUCCESSFUL_AMOUNT).alias("turnover"),
        )
    )
    rollup_levels = per_card.selectExpr(
        "stack(3, 'city', event_day, city, 'day', event_day, NULL, 'all', NULL, NULL) AS (level, event_day, city)",
        "* EXCEPT (event_day, city)",
    )
    # Emit a grand total row even when the input is empty.
    grand_total = transactions_with_city.sparkSession.sql(
        "SELECT 'all' AS level, 0L AS transactions, 0L AS rejects"
    )
    return (
        union_all([rollup_levels, grand_total])
        .groupBy("level", "event_day", "city")
        .agg(
            F.expr("sum(transactions) AS transactions"),
            F.expr("sum(rejects) AS rejects"),
            F.expr("count(DISTINCT card_num) AS cards"),
            sum_amount("turnover").alias("turnover"),
        )
    )


def find_expiring_documents(
    transactions: DataFrame, holders: DataFrame, today: date, days_ahead: int = 30
) -> DataFrame:
    """Return each card's account contract or passport that expires within ``days_ahead`` days, with card usage."""
    documents = holders.selectExpr(
        "card_num",
        "stack(2, 'account', valid_to, 'passport', passport_valid_to) AS (document, valid_to)",
        "client_id",
        "phone",
    ).filter(F.col("valid_to").between(today, today + timedelta(days_ahead)))
    usage = transactions.groupBy("card_num").agg(
        F.expr("count(*) AS transactions"), F.expr("max(trans_date) AS last_used")
    )
    return documents.join(usage, "card_num", "left").fillna(0, "transactions")
