"""Approximate and ML queries, validated against error bounds rather than exact expected results."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillwatch.analytics import sketches
from tillwatch.fraud.evidence import join_terminal_history
from tillwatch.fraud.rules import EvaluationScope, find_all_hits
from tillwatch.functions.temporal import in_days
from tillwatch.models import anomalies, scoring, segments
from tillwatch.operators.bloom import BloomIndex
from tillwatch.plans.dataset import Dataset
from tillwatch.schemas import TRANSACTIONS
from tillwatch.session import scratch_path, written


def approx_active_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and trailing-week active cards per city from persisted daily sketches."""
    data = Dataset(spark, data_dir)
    attempts = join_terminal_history(
        EvaluationScope().attempts(data.transactions), data.terminal_history
    )
    return sketches.estimate_active_cards(
        written(sketches.build_daily_card_sketches(attempts), "card-sketches")
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 amounts per operation type and result, as a basis for amount limits."""
    group_cols = ["oper_type", "oper_result"]
    transactions = Dataset(spark, data_dir).transactions.fillna("?", group_cols)
    return sketches.estimate_amount_quantiles(
        transactions, group_cols, {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    )


def approx_busiest_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: cards and terminals that each account for at least 0.1% of staged rows."""
    staged = Dataset(spark, data_dir).staged(TRANSACTIONS)
    return sketches.find_heavy_hitters(
        staged, {"card": "card_num", "terminal": "terminal"}
    )


def approx_resent_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the latest file's IDs against a Bloom filter of all earlier IDs to detect possible duplicates."""
    data = Dataset(spark, data_dir)
    staged = data.staged(TRANSACTIONS)
    is_latest = in_days("file_dt", data.run_days[-1:])
    index = BloomIndex(spark, scratch_path(spark, "id-index"))
    index.add(staged.filter(~is_latest), "trans_id")
    return index.screen(staged.filter(is_latest), "trans_id")


def chargeback_scores(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 3, 22)
) -> DataFrame:
    """Train a fraud model on payments before ``cutoff`` and score the payments at or after it."""
    data = Dataset(spark, data_dir)
    examples = scoring.build_examples(
        data.labelled_transactions, data.terminal_history, data.hot_cards_overall
    )
    return scoring.backtest(examples, cutoff, scratch_path(spark, "chargeback-model"))


def card_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cards into four usage segments, so that thresholds can be set per peer group."""
    return segments.segment_cards(
        Dataset(spark, data_dir).transactions, scratch_path(spark, "segment-model")
    )


def card_day_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank card-days with no rule hits by their deviation from typical amounts, hours and cities."""
    evidence = Dataset(spark, data_dir).evidence
    attempts = join_terminal_history(
        EvaluationScope().attempts(evidence.transactions), evidence.terminal_history
    )
    return anomalies.rank_anomalous_card_days(attempts, find_all_hits(evidence))
