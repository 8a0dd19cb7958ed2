"""Queries for each of the four fraud rules and for the combined fraud report."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillwatch.fraud import report, rules
from tillwatch.fraud.evidence import join_card_holders
from tillwatch.fraud.rules import Thresholds
from tillwatch.functions.temporal import instant
from tillwatch.jobs import reporting
from tillwatch.plans.dataset import RUN_TIME, Dataset
from tillwatch.schemas import FEEDS
from tillwatch.session import scratch_scope
from tillwatch.warehouse import tables


def fraud_report(
    spark: SparkSession,
    data_dir: str,
    days: Collection[date] | None = None,
    thresholds: Thresholds = Thresholds(),
    now: datetime = RUN_TIME,
) -> DataFrame:
    """Evaluate the four rules for ``days`` (default: all). Writes the alerts partitioned by day and returns them."""
    data = Dataset(spark, data_dir)
    warehouse = data.warehouse(empty=[tables.REPORT])
    with scratch_scope(spark):
        evidence = (
            data.evidence
            if days is None
            else data.evidence_for(days, thresholds.guessing_within)
        )
        reporting.rebuild_report(warehouse, now, days, thresholds, evidence)
    return warehouse.rows(tables.REPORT)


def rule_bad_passport(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Return alerts for transactions made while the cardholder's passport was expired or blacklisted."""
    data = Dataset(spark, data_dir)
    hits = rules.document_hits(
        data.transactions, data.holders, data.blacklist, data.heavy_cards
    )
    return report.build_report_rows(hits.filter("rule_name = 'passport'"), instant(now))


def rule_expired_account(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Alerts for transactions made after the account's last valid day."""
    data = Dataset(spark, data_dir)
    hits = rules.document_hits(
        data.transactions, data.holders, blacklist=None, heavy_cards=data.heavy_cards
    )
    return report.build_report_rows(hits.filter("rule_name = 'account'"), instant(now))


def rule_city_hop(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Return one alert per pair of a card's transactions in different cities within an hour on the same day."""
    data = Dataset(spark, data_dir)
    hits = rules.city_hop_hits(data.transactions, data.terminal_history, data.hot_cards)
    return report.build_report_rows(
        join_card_holders(hits, data.holders, data.transactions), instant(now)
    )


def rule_amount_guessing(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Return alerts for rapid sequences of rejected attempts with decreasing amounts that end in a success."""
    data = Dataset(spark, data_dir)
    hits = rules.find_guessing_hits(data.transactions, data.hot_cards)
    return report.build_report_rows(
        join_card_holders(hits, data.holders, data.transactions), instant(now)
    )


def flagged_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flagged transaction with its alert count per rule."""
    return report.aggregate_flagged_transactions(
        rules.find_all_hits(Dataset(spark, data_dir).evidence)
    ).drop("event_day")


def replay_daily_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the point-in-time report, where each daily run uses only the files up to its own date."""
    data = Dataset(spark, data_dir)
    return report.build_point_in_time_report(data.evidence, data.run_days)


def report_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts that a full recompute adds to or retracts from the point-in-time report."""
    data = Dataset(spark, data_dir)
    return report.find_restatements(
        report.compute_point_in_time_hits(data.evidence, data.run_days),
        rules.find_all_hits(data.evidence),
    )


def missing_report_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days to backfill: those with transactions but no alerts in the point-in-time report."""
    data = Dataset(spark, data_dir)
    return report.find_unreported_days(
        data.evidence.transactions,
        report.compute_point_in_time_hits(data.evidence, data.run_days),
    )


def backfill_reports(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Write the point-in-time report, backfill its missing days and return the full report."""
    data = Dataset(spark, data_dir)
    warehouse = data.warehouse(tables.DIMENSION_TABLES.values(), FEEDS, [tables.REPORT])
    evidence = reporting.read_fraud_inputs(warehouse)
    reporting.write_report(
        warehouse, report.build_point_in_time_report(evidence, data.run_days)
    )
    reporting.backfill_report(warehouse, now, evidence=evidence)
    return warehouse.rows(tables.REPORT)
