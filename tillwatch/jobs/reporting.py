"""Write the fraud report table, either for whole days or for individual card-days."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.fraud.evidence import FraudInputs, build_card_holders
from tillwatch.fraud.report import build_alert_counts
from tillwatch.fraud.rules import (
    CARD_DAY_KEY,
    TRANSACTION_COLUMNS,
    EvaluationScope,
    Thresholds,
    find_all_hits,
    lookback_day_offsets,
)
from tillwatch.functions.temporal import instant, in_days
from tillwatch.operators.bags import collect_distinct_dates, union_all
from tillwatch.operators.screen import KeyBloomFilter
from tillwatch.operators.skew import heavy_keys, hot_key_predicate, lookup_join
from tillwatch.session import run_concurrently, written
from tillwatch.warehouse import Warehouse, tables
from tillwatch.warehouse.catalog import COPIES


def read_card_holders(warehouse: Warehouse) -> DataFrame:
    return build_card_holders(
        {
            dimension: warehouse.read(table)
            for dimension, table in tables.DIMENSION_TABLES.items()
        }
    )


def read_fraud_inputs(
    warehouse: Warehouse, days: Collection[date] | None = None
) -> FraudInputs:
    """Read the fraud rule inputs from the warehouse and detect skewed cards on ``days``."""
    transactions = warehouse.read(tables.TRANSACTION_FACT)
    holders, skewed_cards = run_concurrently(
        warehouse.spark,
        [
            lambda: written(read_card_holders(warehouse), "holders"),
            lambda: _detect_skewed_cards(transactions, days),
        ],
    )
    history = warehouse.read(tables.TERMINAL_HISTORY)
    blacklist = warehouse.read(tables.BLACKLIST_FACT)
    return FraudInputs(transactions, history, blacklist, holders, *skewed_cards)


def _detect_skewed_cards(
    transactions: DataFrame, days: Collection[date] | None
) -> tuple[Column | None, dict[str, float]]:
    """Return the hot-key predicate and the heavy-hitter cards for ``days``. Only a heavy hitter can be a hot key."""
    in_scope = (
        transactions
        if days is None
        else transactions.filter(in_days("event_day", days))
    )
    heavy_cards = heavy_keys(in_scope, "card_num")
    return (
        hot_key_predicate(in_scope, *CARD_DAY_KEY) if heavy_cards else None
    ), heavy_cards


def write_report(
    warehouse: Warehouse, alerts: DataFrame, days: Collection[date] | None = None
) -> None:
    """Overwrite the report partitions for ``days``, or the whole table, with ``alerts``.

    Days without alerts are cleared. ``alerts`` holds either report rows or the output of ``build_alert_counts``.
    """
    alerts_with_day = alerts.withColumn("event_day", F.to_date("event_dt"))
    warehouse.replace(
        tables.REPORT, alerts_with_day.withColumnRenamed("alerts", COPIES), days
    )


def rebuild_report(
    warehouse: Warehouse,
    now: datetime,
    days: Collection[date] | None = None,
    thresholds: Thresholds = Thresholds(),
    evidence: FraudInputs | None = None,
) -> None:
    """Evaluate the fraud rules for ``days`` (default: all) and overwrite their report partitions.

    ``evidence`` is read from the warehouse if omitted.
    """
    if days is None or days:
        hits = find_all_hits(
            evidence or read_fraud_inputs(warehouse, days),
            EvaluationScope(days),
            thresholds,
        )
        write_report(warehouse, build_alert_counts(hits, instant(now)), days)


def revise_report(
    warehouse: Warehouse,
    now: datetime,
    card_days: DataFrame,
    thresholds: Thresholds,
    evidence: FraudInputs,
    whole_days: Collection[date] = (),
) -> None:
    """Incrementally re-evaluate ``card_days``. Other alerts are preserved, and other days are not rewritten.

    A day is fully re-evaluated if it is in ``whole_days``, has no alerts yet, or has an alert with a null ``card_num``.
    """
    affected_keys = written(
        card_days.filter(~in_days("event_day", whole_days))
        .select(*CARD_DAY_KEY)
        .distinct(),
        "card-days",
    )
    days = sorted({*whole_days, *collect_distinct_dates(affected_keys, "event_day")})
    if not days:
        return
    existing_alerts = warehouse.read(tables.REPORT).filter(in_days("event_day", days))
    days_with_card_nums = (
        existing_alerts.groupBy("event_day")
        .agg(F.expr("every(card_num IS NOT NULL) AS complete"))
        .filter("complete")
    )
    partial_days = set(
        collect_distinct_dates(days_with_card_nums, "event_day")
    ).difference(whole_days)
    whole_days = set(days) - partial_days
    is_partial = in_days("event_day", partial_days)
    affected_keys = affected_keys.filter(is_partial)
    existing_alerts = existing_alerts.filter(is_partial)

    day_offsets = lookback_day_offsets(thresholds.guessing_within)
    in_full_scan = in_days("event_day", whole_days, day_offsets)
    transactions = evidence.transactions.select(*TRANSACTION_COLUMNS, "oper_result")
    attempts = transactions.filter(in_full_scan)
    if partial_days:
        keys_with_offsets = affected_keys.withColumn(
            "shift", F.explode(F.lit(list(day_offsets)))
        )
        bloom_filter = KeyBloomFilter.of(
            keys_with_offsets.selectExpr(
                "card_num", "date_add(event_day, shift) AS event_day"
            ),
            CARD_DAY_KEY,
        )
        candidates = transactions.filter(
            in_days("event_day", partial_days, day_offsets) & ~in_full_scan
        )
        # Every rule and skew check reads the attempts, so materialize them to filter the fact table only once.
        attempts = attempts.unionByName(
            written(bloom_filter.possible(candidates), "attempts")
        )
    hot_cards, heavy_cards = _detect_skewed_cards(attempts, days)
    hits = find_all_hits(
        replace(
            evidence,
            transactions=attempts,
            hot_cards=hot_cards,
            heavy_cards=heavy_cards,
        ),
        EvaluationScope(days),
        thresholds,
    )
    # Drop hits for card-days that were Bloom filter false positives.
    flagged_hits = lookup_join(
        hits, affected_keys.withColumn("is_touched", F.lit(True)), CARD_DAY_KEY, "left"
    )
    new_alerts = build_alert_counts(
        flagged_hits.filter(~is_partial | F.col("is_touched")), instant(now)
    )
    unchanged_alerts = lookup_join(
        existing_alerts.dropna(subset="card_num"),
        affected_keys,
        CARD_DAY_KEY,
        "left_anti",
    ).withColumn("alerts", F.lit(1))
    write_report(warehouse, union_all([unchanged_alerts, new_alerts]), days)


def find_missing_report_days(warehouse: Warehouse) -> list[date]:
    """Return the days with transactions but no alerts. Both tables are partitioned by day, so no rows are read."""
    return sorted(
        set(warehouse.days(tables.TRANSACTION_FACT))
        - set(warehouse.days(tables.REPORT))
    )


def backfill_report(
    warehouse: Warehouse,
    now: datetime,
    thresholds: Thresholds = Thresholds(),
    evidence: FraudInputs | None = None,
) -> None:
    """Build the report for missing days. Days with any alert are skipped, even if late-arriving rows would add more."""
    rebuild_report(
        warehouse, now, find_missing_report_days(warehouse), thresholds, evidence
    )
