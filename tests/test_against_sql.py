"""Check each query that can be expressed in plain SQL against its DuckDB reference result."""

import pytest

from tests.helpers import (
    SKEW_HANDLING_CONF,
    assert_matches_sql,
    connect_duckdb,
    run_queries_concurrently,
    settings,
)
from tillwatch.plans import (
    activity,
    activity_sql,
    audits,
    audits_sql,
    dimensions,
    dimensions_sql,
    facts,
    facts_sql,
    ingestion,
    ingestion_sql,
    investigations,
    investigations_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
)
from tillwatch.plans.dataset import Dataset

REFERENCE_SQL = {
    activity.city_hop_pairs: activity_sql.CITY_HOP_PAIRS,
    activity.number_attempt_runs: activity_sql.NUMBERED_ATTEMPTS,
    activity.summarize_attempt_runs: activity_sql.RUN_SUMMARIES,
    activity.card_velocity: activity_sql.CARD_VELOCITY,
    activity.daily_turnover: activity_sql.DAILY_TURNOVER,
    activity.expiring_documents: activity_sql.EXPIRING_DOCUMENTS,
    audits.check_constraints: audits_sql.CONSTRAINT_VIOLATIONS,
    audits.reconcile_loads: audits_sql.LOAD_RECONCILIATION,
    audits.late_transactions: audits_sql.ARRIVAL_CURVE,
    audits.ignored_corrections: audits_sql.IGNORED_CORRECTIONS,
    audits.unlinked_transactions: audits_sql.UNLINKED_TRANSACTIONS,
    dimensions.refresh_dimensions: dimensions_sql.REFRESH_ACTIONS,
    dimensions.extract_source_tables: dimensions_sql.SOURCE_CONTROL_TOTALS,
    dimensions.rejected_source_rows: dimensions_sql.REJECTED_SOURCE_ROWS,
    dimensions.refresh_cards: dimensions_sql.REFRESHED_CARDS,
    dimensions.refresh_accounts: dimensions_sql.REFRESHED_ACCOUNTS,
    dimensions.refresh_clients: dimensions_sql.REFRESHED_CLIENTS,
    dimensions.dimension_change_log: dimensions_sql.CHANGED_FIELDS,
    facts.merge_transactions: facts_sql.TRANSACTION_FACT,
    facts.merge_blacklist: facts_sql.BLACKLIST_FACT,
    facts.terminal_history: facts_sql.TERMINAL_HISTORY,
    facts.apply_terminal_snapshot: facts_sql.VERSIONS_OF_LATEST_SNAPSHOT,
    facts.terminal_snapshot_changes: facts_sql.TERMINAL_CHANGES,
    facts.current_terminals: facts_sql.CURRENT_TERMINALS,
    facts.transactions_with_holder: facts_sql.TRANSACTIONS_WITH_HOLDER,
    facts.transactions_with_terminal: facts_sql.TRANSACTIONS_WITH_TERMINAL,
    ingestion.discover_feeds: ingestion_sql.INBOX_LISTING,
    ingestion.plan_load_order: ingestion_sql.LOAD_ORDER,
    investigations.daily_alert_summary: investigations_sql.DAILY_ALERT_SUMMARY,
    investigations.top_flagged_clients: investigations_sql.CLIENT_QUEUE,
    investigations.alert_cases: investigations_sql.ALERT_CASES,
    investigations.alert_review_sample: investigations_sql.REVIEW_SAMPLE,
    investigations.terminal_risk_profile: investigations_sql.TERMINAL_RISK,
    investigations.city_hop_sweep: investigations_sql.CITY_HOP_SWEEP,
    investigations.amount_guessing_sweep: investigations_sql.GUESSING_SWEEP,
    investigations.terminal_deletion_impact: investigations_sql.DELETION_IMPACT,
    investigations.rule_precision: investigations_sql.RULE_PRECISION,
    investigations.compromised_terminals: investigations_sql.COMPROMISED_TERMINALS,
    investigations.refresh_alert_impact: investigations_sql.REFRESH_IMPACT,
    investigations.late_blacklist_exposure: investigations_sql.LATE_BLACKLIST_EXPOSURE,
    reports.fraud_report: reports_sql.FRAUD_REPORT,
    reports.rule_bad_passport: reports_sql.PASSPORT_ALERTS,
    reports.rule_expired_account: reports_sql.ACCOUNT_ALERTS,
    reports.rule_city_hop: reports_sql.CITY_HOP_ALERTS,
    reports.rule_amount_guessing: reports_sql.GUESSING_ALERTS,
    reports.flagged_transactions: reports_sql.FLAGGED_TRANSACTIONS,
    streams.stream_transaction_fact: streams_sql.FACT_WITH_DELIVERIES,
    streams.stream_terminal_history: facts_sql.TERMINAL_HISTORY,
    streams.stream_document_alerts: streams_sql.DOCUMENT_ALERTS,
    streams.stream_city_hops: streams_sql.HOPS_WITH_FIRST_PARTNER,
    streams.stream_amount_guessing: streams_sql.GUESSING_RUNS,
    streams.stream_terminal_rejections: streams_sql.REJECTION_BURSTS,
}


@pytest.fixture(scope="module")
def sliced_result(spark, hostile_dir):
    with settings(spark, SKEW_HANDLING_CONF):
        assert Dataset(spark, hostile_dir).hot_cards is not None
        return run_queries_concurrently(
            spark, [(query, hostile_dir) for query in reversed(REFERENCE_SQL)]
        )


@pytest.fixture(scope="module")
def plain_result(spark, sample_dir):
    """Run the queries with default settings, under which no key in the sample data triggers skew handling."""
    return run_queries_concurrently(
        spark, [(query, sample_dir) for query in reversed(REFERENCE_SQL)]
    )


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_matches_reference_sql_on_edge_case_data(sliced_result, hostile_dir, query):
    assert (
        assert_matches_sql(
            sliced_result(query, hostile_dir),
            connect_duckdb(hostile_dir),
            REFERENCE_SQL[query],
        )
        > 0
    )


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_matches_reference_sql_on_sample_data(plain_result, sample_dir, query):
    assert (
        assert_matches_sql(
            plain_result(query, sample_dir),
            connect_duckdb(sample_dir),
            REFERENCE_SQL[query],
        )
        > 0
    )
