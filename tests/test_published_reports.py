"""Compare the single-plan replay of all daily runs with running the report SQL once per day."""

from datetime import datetime, time, timedelta

import pytest

from tests.helpers import assert_same_rows, bag, connect_duckdb
from tillwatch.plans import reports
from tillwatch.plans.facts_sql import TRANSACTION_FACT
from tillwatch.plans.reports_sql import FRAUD_REPORT
from tillwatch.warehouse.tables import STAGING_TABLES


@pytest.fixture(scope="module")
def rebuilt(hostile_dir):
    return connect_duckdb(hostile_dir).execute(FRAUD_REPORT).fetchall()


@pytest.fixture(scope="module")
def published(hostile_dir):
    connection, rows = connect_duckdb(hostile_dir), []
    for (day,) in connection.execute(
        "SELECT DISTINCT file_dt FROM stg_transactions ORDER BY 1 DESC"
    ).fetchall():
        for table in STAGING_TABLES.values():
            connection.execute(f"DELETE FROM {table.name} WHERE file_dt > ?", [day])
        run_time = datetime.combine(day + timedelta(days=1), time(6))
        rows += [
            (*row[:-1], run_time)
            for row in connection.execute(FRAUD_REPORT).fetchall()
            if row[0].date() == day
        ]
    return rows


def get_report_days(report_rows):
    return {row[0].date() for row in report_rows}


def test_replay_matches_published_reports(
    spark, hostile_dir, split_busy_keys, published
):
    assert len({row[4] for row in published}) == 4
    assert_same_rows(reports.replay_daily_reports(spark, hostile_dir), published)


def test_restatements_list_changed_alert_counts(spark, hostile_dir, published, rebuilt):
    before = bag(row[:-1] for row in published)
    after = bag(row[:-1] for row in rebuilt)
    assert before - after and after - before
    expected = [
        (*alert, before[alert], after[alert])
        for alert in before | after
        if before[alert] != after[alert]
    ]
    assert_same_rows(reports.report_restatements(spark, hostile_dir), expected)


def test_missing_report_days_have_transactions_but_no_alerts(
    spark, hostile_dir, published
):
    daily_counts = connect_duckdb(hostile_dir).execute(
        f"SELECT trans_date::DATE, count(*) FROM ({TRANSACTION_FACT}) GROUP BY 1"
    )
    expected = [
        (day, count)
        for day, count in daily_counts.fetchall()
        if day and day not in get_report_days(published)
    ]
    assert expected
    assert_same_rows(reports.missing_report_days(spark, hostile_dir), expected)


def test_backfill_adds_only_days_without_alerts(spark, hostile_dir, published, rebuilt):
    missing_days = get_report_days(rebuilt) - get_report_days(published)
    assert missing_days
    expected = published + [row for row in rebuilt if row[0].date() in missing_days]
    assert_same_rows(reports.backfill_reports(spark, hostile_dir), expected)


def test_single_day_report_matches_same_day_in_full_report(spark, hostile_dir, rebuilt):
    day = sorted(get_report_days(rebuilt))[2]
    expected = [row for row in rebuilt if row[0].date() == day]
    assert_same_rows(reports.fraud_report(spark, hostile_dir, days=[day]), expected)
