"""Find the card-days a change can affect, so that the rules can be re-evaluated incrementally.

A card's alerts on a given day depend only on its own transactions, their terminals and its cardholder.
Each function returns ``card_num`` and ``event_day``. Results may include duplicates and unaffected card-days.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.fraud.evidence import FraudInputs
from tillwatch.fraud.rules import CARD_DAY_KEY, EvaluationScope, Thresholds
from tillwatch.operators.scd2 import with_validity_dates
from tillwatch.operators.skew import lookup_join
from tillwatch.session import written


def of_transactions(
    changed_transactions: DataFrame, thresholds: Thresholds
) -> DataFrame:
    """Return the card-days that include an added or removed transaction, directly or through the lookback window."""
    with_event_day = changed_transactions.withColumn(
        "event_day", F.to_date("trans_date")
    )
    return (
        EvaluationScope()
        .attempts(with_event_day, thresholds.guessing_within)
        .selectExpr("card_num", "report_day AS event_day")
    )


def of_blacklist_entries(
    changed_entries: DataFrame, evidence: FraudInputs
) -> DataFrame:
    """Return the card-days covered by any added or removed blacklist entry."""
    earliest_entries = changed_entries.groupBy(F.expr("passport_num AS passport")).agg(
        F.expr("min(entry_dt) AS since")
    )
    return _find_affected_card_days(
        evidence.transactions,
        lookup_join(evidence.holders, earliest_entries, "passport", selective=True),
        "card_num",
    )


def find_card_days_for_terminal_changes(
    changed_versions: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return the card-days that used a terminal since the start of any of its added, removed or updated versions."""
    return _find_affected_card_days(
        transactions,
        with_validity_dates(changed_versions).withColumnRenamed(
            "terminal_id", "terminal"
        ),
        "terminal",
    )


def of_snapshots(first: date, evidence: FraudInputs) -> DataFrame:
    """Return the card-days whose terminal history was changed by snapshots dated ``first`` or later.

    A snapshot closes versions on the day before its date, and a deletion invalidates a version retroactively.
    """
    changes = with_validity_dates(evidence.terminal_history).selectExpr(
        "terminal_id AS terminal",
        f"""CASE WHEN since >= DATE '{first}' THEN since - 1
                 WHEN deleted_flg = 1 AND until >= DATE '{first}' THEN since END AS since""",
    )
    return _find_affected_card_days(evidence.transactions, changes.dropna(), "terminal")


def _find_affected_card_days(
    transactions: DataFrame, changes: DataFrame, join_key: str
) -> DataFrame:
    start_dates = written(
        changes.groupBy(join_key).agg(F.min("since").alias("since")), "changes"
    )
    min_start_date = start_dates.selectExpr("string(min(since))").first()[0]
    candidates = transactions.filter(
        f"event_day >= DATE '{min_start_date}'" if min_start_date else "false"
    )
    return lookup_join(
        candidates,
        start_dates,
        join_key,
        "left_semi",
        where=F.expr("event_day >= since"),
    ).select(*CARD_DAY_KEY)
