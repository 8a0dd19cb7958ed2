"""Card activity queries: inputs to the fraud rules and daily transaction metrics."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillwatch.analytics import activity
from tillwatch.fraud.evidence import join_terminal_history
from tillwatch.fraud.rules import EvaluationScope, Thresholds
from tillwatch.operators.hops import find_partner_pairs
from tillwatch.operators.runs import number_runs
from tillwatch.plans.dataset import RUN_TIME, Dataset


def city_hop_pairs(
    spark: SparkSession, data_dir: str, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Every two uses of a card in different cities within an hour, also those across midnight."""
    dataset = Dataset(spark, data_dir)
    located_attempts = join_terminal_history(
        EvaluationScope().attempts(dataset.transactions), dataset.terminal_history
    )
    pairs = find_partner_pairs(located_attempts, ["card_num"], thresholds.hop_within)
    return pairs.selectExpr("*", "to_date(first_dt) = to_date(second_dt) AS same_day")


def number_attempt_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with its card's previous attempt and the number of its run of decreasing amounts."""
    dataset = Dataset(spark, data_dir)
    numbered = number_runs(
        EvaluationScope().attempts(dataset.transactions),
        ["card_num"],
        hot=dataset.hot_cards_overall,
    )
    return numbered.select(
        "trans_id",
        "card_num",
        "trans_date",
        "prev_amt",
        "prev_result",
        "starts_run",
        "run_no",
    )


def summarize_attempt_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each day's runs of decreasing amounts, including near misses of the amount-guessing rule."""
    dataset = Dataset(spark, data_dir)
    return activity.run_summaries(dataset.transactions, dataset.hot_cards)


def card_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction with its card's rolling counts and spend, as features for new rules and models."""
    dataset = Dataset(spark, data_dir)
    return activity.compute_card_velocity(
        dataset.transactions, dataset.hot_cards_overall
    )


def daily_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate volume and turnover by day and terminal city at transaction time, with rollup totals."""
    dataset = Dataset(spark, data_dir)
    return activity.compute_daily_turnover(
        join_terminal_history(dataset.transactions, dataset.terminal_history)
    )


def expiring_documents(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Return cards whose account or passport expires within 30 days, before they start triggering alerts."""
    dataset = Dataset(spark, data_dir)
    return activity.find_expiring_documents(
        dataset.transactions, dataset.holders, now.date()
    )
