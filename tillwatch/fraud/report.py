"""Build the fraud report, a multiset of alerts with no primary key, and trace alerts back to transactions."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.fraud.evidence import FraudInputs
from tillwatch.fraud.rules import (
    RULE_LABELS,
    RULE_NAMES,
    TRANSACTION_COLUMNS,
    EvaluationScope,
    find_all_hits,
)
from tillwatch.operators.bags import repeat_rows, union_all
from tillwatch.operators.scd2 import IS_OPEN

# Each day's report is published at 06:00 the next day.
PUBLICATION_DELAY = timedelta(days=1, hours=6)

_ALERT_COLUMNS = ("event_dt", "passport", "fio", "phone", "event_type")


def _with_alert_columns(hits: DataFrame) -> DataFrame:
    when_clauses = " ".join(
        f"WHEN '{name}' THEN '{label}'" for name, label in RULE_LABELS.items()
    )
    return hits.selectExpr(
        "*",
        "trans_date AS event_dt",
        f"CASE rule_name {when_clauses} END AS event_type",
    )


def build_alert_counts(hits: DataFrame, report_dt: Column) -> DataFrame:
    """Return one report row per hit, plus ``card_num`` and the ``alerts`` count. Requires cardholder columns."""
    return _with_alert_columns(hits).select(
        *_ALERT_COLUMNS, report_dt.alias("report_dt"), "card_num", "alerts"
    )


def build_report_rows(hits: DataFrame, report_dt: Column) -> DataFrame:
    """Explode hits into one report row per alert, preserving duplicates."""
    return repeat_rows(build_alert_counts(hits, report_dt).drop("card_num"), "alerts")


def aggregate_flagged_transactions(
    hits: DataFrame, holder_columns: Sequence[str] = ("client_id",)
) -> DataFrame:
    """Return one row per flagged transaction, with its cardholder and an alert count for each rule."""
    alert_counts = [
        F.expr(f"sum(IF(rule_name = '{name}', alerts, 0)) AS {name}_alerts")
        for name in RULE_NAMES
    ]
    return hits.groupBy(*TRANSACTION_COLUMNS, *holder_columns).agg(*alert_counts)


def compute_point_in_time_hits(
    inputs: FraudInputs, run_days: Collection[date]
) -> DataFrame:
    """Reproduce the hits of each daily run, using only the files dated on or before that day.

    All runs share one query plan, because future data can leak in only three ways: late-arriving
    transactions, backdated blacklist entries, and the later closing of a terminal version that was
    still open and not deleted at the time of the run.
    """
    history = inputs.terminal_history.withColumns(
        {
            "deleted_flg": F.lit(0),
            "effective_to": F.expr(
                f"IF({IS_OPEN}, effective_to, effective_to + INTERVAL '0.999999' SECOND)"
            ),
        }
    )
    blacklist = inputs.blacklist.withColumn(
        "entry_dt", F.greatest("entry_dt", "first_file_dt")
    )
    as_of_inputs = replace(inputs, terminal_history=history, blacklist=blacklist)
    return find_all_hits(as_of_inputs, EvaluationScope(run_days, on_time_only=True))


def build_point_in_time_report(
    inputs: FraudInputs, run_days: Collection[date]
) -> DataFrame:
    """Reproduce the report for each of ``run_days`` as originally published by that day's run."""
    report_dt = F.col("event_day").cast("timestamp_ntz") + F.lit(PUBLICATION_DELAY)
    return build_report_rows(compute_point_in_time_hits(inputs, run_days), report_dt)


def find_restatements(published: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Return the alerts whose counts differ between the published and rebuilt hits, with both counts."""
    hits_by_version = {"published": published, "rebuilt": rebuilt}
    alerts = union_all(
        _with_alert_columns(hits).selectExpr(*_ALERT_COLUMNS, f"alerts AS {version}")
        for version, hits in hits_by_version.items()
    )
    alert_counts = [
        F.expr(f"zeroifnull(sum({version})) AS {version}")
        for version in hits_by_version
    ]
    return (
        alerts.groupBy(*_ALERT_COLUMNS)
        .agg(*alert_counts)
        .filter("published != rebuilt")
    )


def find_unreported_days(transactions: DataFrame, reported: DataFrame) -> DataFrame:
    """Return each ``event_day`` missing from ``reported``, with its ``transactions`` count."""
    daily_counts = (
        transactions.groupBy("event_day")
        .agg(F.count("*").alias("transactions"))
        .dropna()
    )
    return daily_counts.join(
        reported.select("event_day").distinct(), "event_day", "left_anti"
    )
