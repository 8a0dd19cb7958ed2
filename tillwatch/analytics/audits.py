"""Data quality audits: constraint violations, missing or late loads, ignored corrections and orphan records."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.fraud.evidence import Dimensions, build_card_holders
from tillwatch.functions.rows import sum_amount
from tillwatch.operators.bags import union_all
from tillwatch.operators.quality import count_constraint_violations
from tillwatch.operators.skew import lookup_join
from tillwatch.schemas import CARDS, TERMINALS, TRANSACTIONS, Feed
from tillwatch.sources.operational import Sources
from tillwatch.warehouse import tables
from tillwatch.warehouse.facts import DELIVERY_ORDER


def audit_constraints(sources: Sources, staged: Mapping[Feed, DataFrame]) -> DataFrame:
    """Count the rows and keys in each operational and staging table that would violate warehouse constraints."""
    violations_by_table = {
        tables.LANDING_TABLES[source].name: count_constraint_violations(
            df, [source.key], source.tracked, source.required, list(source.columns)
        )
        for source, df in sources.items()
    }
    for feed, df in staged.items():
        key_columns = [*feed.key, "file_dt"] if feed is TERMINALS else feed.key
        violations_by_table[tables.STAGING_TABLES[feed].name] = (
            count_constraint_violations(df, key_columns, feed.values)
        )
    return union_all(
        counts.selectExpr(f"'{name}' AS table_name", "*")
        for name, counts in violations_by_table.items()
    )


def reconcile_loads(staged: Mapping[Feed, DataFrame], load_log: DataFrame) -> DataFrame:
    """Return staged row counts and the load state (ok, empty, unrecorded or missing) per feed and calendar day."""
    copy_counts = [
        df.groupBy(*df.columns)
        .count()
        .selectExpr(f"'{feed.name}' AS source_name", "file_dt", "count AS copies")
        for feed, df in staged.items()
    ]
    daily_counts = (
        union_all(
            [
                *copy_counts,
                load_log.selectExpr("source_name", "file_dt", "true AS recorded"),
            ]
        )
        .groupBy("source_name", "file_dt")
        .agg(
            F.expr("sum(copies) AS staged_rows"),
            F.expr("count(copies) AS distinct_rows"),
            F.expr("max(recorded) AS recorded"),
        )
    )
    date_spine = (
        union_all(df.select("file_dt") for df in [*staged.values(), load_log])
        .selectExpr("explode(sequence(min(file_dt), max(file_dt))) AS file_dt")
        .withColumn("source_name", F.explode(F.lit([feed.name for feed in staged])))
    )
    state_expr = "IF(staged_rows > 0, IF(recorded, 'ok', 'unrecorded'), IF(recorded, 'empty', 'missing'))"
    all_days = date_spine.join(daily_counts, ["source_name", "file_dt"], "left").fillna(
        0
    )
    return all_days.withColumn("state", F.expr(state_expr)).drop("recorded")


def compute_arrival_curve(transactions: DataFrame) -> DataFrame:
    """Return transaction totals per event day and file date, with the cumulative share of the day's transactions."""
    day_window = Window.partitionBy("event_day")
    cumulative_share = F.sum("transactions").over(
        day_window.orderBy("file_dt")
    ) / F.sum("transactions").over(day_window)
    return (
        transactions.filter("event_day IS NOT NULL")
        .groupBy(
            "event_day", "file_dt", F.expr("datediff(file_dt, event_day) AS lag_days")
        )
        .agg(F.expr("count(*) AS transactions"), sum_amount("amt").alias("total_amt"))
        .withColumn("arrived_share", cumulative_share)
    )


def find_ignored_corrections(staged: DataFrame) -> DataFrame:
    """Return transaction IDs resent with values that differ from the fact table, and the changed columns."""
    version = F.struct(*TRANSACTIONS.values)
    sort_keys = ", ".join(f"{name} IS NULL, {name}" for name in DELIVERY_ORDER)
    rows_with_id = staged.dropna(subset="trans_id")
    corrected = (
        rows_with_id.groupBy("trans_id")
        .agg(
            F.expr(f"min(struct({sort_keys})) AS kept"),
            (F.min(version) != F.max(version)).alias("varies"),
        )
        .filter("varies")
    )
    change_conditions = {
        name: f"{name} IS DISTINCT FROM kept.{name}" for name in TRANSACTIONS.values
    }
    changed_names = ", ".join(
        f"IF(bool_or({condition}), '{name}', NULL)"
        for name, condition in change_conditions.items()
    )
    return (
        lookup_join(
            rows_with_id,
            corrected,
            "trans_id",
            where=F.expr(" OR ".join(change_conditions.values())),
            selective=True,
        )
        .groupBy(
            "trans_id",
            F.expr("kept.file_dt AS kept_file_dt"),
            F.expr("kept.amt AS kept_amt"),
        )
        .agg(
            F.count_distinct(version).alias("other_versions"),
            F.expr("max(file_dt) AS last_file_dt"),
            F.expr(f"concat_ws(',', {changed_names}) AS changed_columns"),
        )
    )


def find_orphan_transactions(
    transactions: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Return transactions with no cardholder, their first ``broken_link`` and whether space padding caused it."""
    holder_links = build_card_holders(dimensions, "left").select(
        "card_num", "account_num", "has_account", "has_client"
    )
    broken_link = """CASE WHEN card_num IS NULL THEN 'no_card_num' WHEN account_num IS NULL THEN 'card'
                          WHEN has_account IS NULL THEN 'account' ELSE 'client' END"""
    orphans = (
        lookup_join(transactions, holder_links, "card_num", "left")
        .filter("has_client IS NULL")
        .withColumns(
            {"broken_link": F.expr(broken_link), "trimmed": F.trim("card_num")}
        )
    )
    known_cards = dimensions[CARDS].selectExpr(
        "card_num AS trimmed", "true AS is_known"
    )
    return lookup_join(orphans, known_cards, "trimmed", "left").selectExpr(
        "trans_id",
        "trans_date",
        "card_num",
        "amt",
        "broken_link",
        "account_num IS NULL AND is_known IS TRUE AS padded",
    )
