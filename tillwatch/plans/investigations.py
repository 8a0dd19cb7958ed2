"""Queries for fraud analysts: review queues, rule tuning and chargeback analysis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillwatch.analytics import backtests, chargebacks, identity, triage
from tillwatch.fraud.evidence import join_card_holders
from tillwatch.fraud.rules import find_all_hits, find_behaviour_hits
from tillwatch.plans.dataset import Dataset
from tillwatch.schemas import CLIENTS
from tillwatch.warehouse import tables


def daily_alert_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise alerts, flagged transactions, clients, amount at risk and traffic share per day and rule."""
    data = Dataset(spark, data_dir)
    return triage.build_daily_summary(
        data.evidence.transactions, find_all_hits(data.evidence)
    )


def top_flagged_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top 20 clients, ranked by distinct rules triggered, then by flagged transactions."""
    return triage.build_client_review_queue(
        find_all_hits(Dataset(spark, data_dir).evidence)
    )


def alert_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each client's flagged transactions into cases, so that repeated alerts are handled once."""
    return triage.sessionize_cases(find_all_hits(Dataset(spark, data_dir).evidence))


def alert_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically sample up to five flagged transactions per day and rule for manual review."""
    return triage.sample_for_review(find_all_hits(Dataset(spark, data_dir).evidence))


def terminal_risk_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank terminals within each city by transactions flagged for city hops or amount guessing."""
    data = Dataset(spark, data_dir)
    behaviour_hits = find_behaviour_hits(
        data.transactions, data.terminal_history, data.hot_cards
    )
    hits = join_card_holders(behaviour_hits, data.holders, data.transactions)
    return triage.rank_terminals_by_risk(data.transactions, data.terminal_history, hits)


def city_hop_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the city-hop rule over the full history with time windows from 5 minutes to 4 hours."""
    data = Dataset(spark, data_dir)
    return backtests.sweep_city_hop_thresholds(
        data.transactions, data.terminal_history, data.holders, data.hot_cards
    )


def amount_guessing_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the amount-guessing rule over the full history for a grid of attempt counts and time windows."""
    data = Dataset(spark, data_dir)
    return backtests.sweep_guessing_thresholds(
        data.transactions, data.holders, data.hot_cards
    )


def refresh_alert_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare historical alerts before and after a dimension refresh, since rules always use the latest values."""
    data = Dataset(spark, data_dir)
    return backtests.compute_holder_change_impact(
        data.evidence, data.refreshed_holders()
    )


def terminal_deletion_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find card-days whose city-hop alert counts are affected by a terminal's later deletion."""
    data = Dataset(spark, data_dir)
    return backtests.compute_terminal_deletion_impact(
        data.transactions, data.terminal_history, data.holders, data.hot_cards
    )


def late_blacklist_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum successful transactions between a passport's blacklist entry date and the first file listing it."""
    data = Dataset(spark, data_dir)
    return backtests.compute_late_blacklist_exposure(
        data.transactions, data.holders, data.blacklist
    )


def rule_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rule's precision and recall, using chargebacks as ground truth."""
    data = Dataset(spark, data_dir)
    labelled = chargebacks.with_fraud_label(
        data.evidence.transactions, data.chargebacks
    )
    return chargebacks.compute_rule_precision_recall(
        labelled, find_all_hits(data.evidence)
    )


def compromised_terminals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find terminals where defrauded cards were used in the week before their first fraudulent transaction."""
    return chargebacks.find_common_points_of_purchase(
        Dataset(spark, data_dir).labelled_transactions
    )


def card_risk_propagation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each card's share of the risk propagated from defrauded cards through shared terminals."""
    return chargebacks.propagate_risk(Dataset(spark, data_dir).labelled_transactions)


def linked_client_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of clients linked by shared passports or phones, to detect identity fraud rings."""
    return identity.find_linked_client_groups(
        Dataset(spark, data_dir).table(tables.DIMENSION_TABLES[CLIENTS])
    )


def blacklist_link_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each client's hop count to the nearest blacklisted client via shared passports or phones."""
    data = Dataset(spark, data_dir)
    return identity.compute_distance_to_blacklist(
        data.table(tables.DIMENSION_TABLES[CLIENTS]), data.blacklist
    )
