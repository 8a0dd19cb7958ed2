"""Backtests of the fraud rules with alternative thresholds or input data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.fraud.evidence import (
    UNKNOWN_CITY,
    FraudInputs,
    join_card_holders,
    join_terminal_history,
)
from tillwatch.fraud.rules import (
    CARD_DAY_KEY,
    EvaluationScope,
    Thresholds,
    find_all_hits,
    find_daily_run_ends,
    is_guessing_run_end,
    same_timestamp_window,
)
from tillwatch.functions.rows import sum_amount
from tillwatch.operators.bags import union_all
from tillwatch.operators.hops import count_partners
from tillwatch.operators.running import RunningAggregate
from tillwatch.operators.skew import lookup_join
from tillwatch.schemas import SUCCESS


def sweep_city_hop_thresholds(
    transactions: DataFrame,
    history: DataFrame,
    holders: DataFrame,
    hot_cards: Column | None,
    window_minutes: Sequence[int] = (5, 15, 30, 60, 120, 240),
) -> DataFrame:
    """Compute the city-hop rule's totals for each time window in a single sorted pass."""
    aggregates = {}
    for minutes in window_minutes:
        aggregates[f"all_{minutes}"] = RunningAggregate(
            "1", within=timedelta(minutes=minutes)
        )
        aggregates[f"unknown_{minutes}"] = RunningAggregate(
            f"int(city = '{UNKNOWN_CITY}')", within=timedelta(minutes=minutes)
        )
    attempts = join_terminal_history(
        EvaluationScope().attempts(transactions), history
    ).select(*CARD_DAY_KEY, "trans_date", "city")
    hops = count_partners(attempts, CARD_DAY_KEY, aggregates, hot=hot_cards).filter(
        f"all_{max(window_minutes)} > 0"
    )
    stack_args = ", ".join(
        f"{minutes}, all_{minutes}, IF(city = '{UNKNOWN_CITY}', all_{minutes}, unknown_{minutes})"
        for minutes in window_minutes
    )
    totals = (
        join_card_holders(hops, holders, transactions)
        .selectExpr(
            "card_num",
            f"stack({len(window_minutes)}, {stack_args}) AS (within_minutes, alerts, with_unknown)",
        )
        .filter("alerts > 0")
        .groupBy("within_minutes")
        .agg(
            F.expr("sum(alerts) AS alerts"),
            F.expr("count(*) AS flagged"),
            F.expr("count(DISTINCT card_num) AS cards"),
            F.expr("sum(with_unknown) AS unknown_city_alerts"),
        )
    )
    return _fill_parameter_grid(totals, within_minutes=window_minutes)


def sweep_guessing_thresholds(
    transactions: DataFrame,
    holders: DataFrame,
    hot_cards: Column | None,
    min_attempts: Sequence[int] = (3, 4, 5, 6),
    window_minutes: Sequence[int] = (5, 10, 20, 40),
) -> DataFrame:
    """Compute the guessing rule's totals for each combination of minimum run length and time window.

    A shorter lookback only truncates the start of a run, so runs are built once with the longest
    lookback, and each run records its start and length under every lookback.
    """
    aggregates = {}
    for minutes in window_minutes:
        in_lookback = f"trans_date >= CAST(report_day AS TIMESTAMP_NTZ) - INTERVAL {minutes} MINUTES"
        aggregates[f"start_{minutes}"] = (
            F.min,
            F.expr(f"IF({in_lookback}, trans_date, NULL)"),
        )
        aggregates[f"length_{minutes}"] = (F.sum, F.expr(f"int({in_lookback})"))
    run_ends = find_daily_run_ends(
        EvaluationScope().attempts(
            transactions, timedelta(minutes=max(window_minutes))
        ),
        hot_cards,
        aggregates,
    )
    stack_args = ", ".join(
        f"{minutes}, start_{minutes}, length_{minutes}" for minutes in window_minutes
    )
    unpivot_expr = f"stack({len(window_minutes)}, {stack_args}) AS (within_minutes, run_start, attempts)"
    flagged_runs = (
        run_ends.withColumn("alerts", F.count("*").over(same_timestamp_window()))
        .filter(F.col("attempts") >= min(min_attempts))
        .selectExpr("card_num", "trans_date", "oper_result", "alerts", unpivot_expr)
        .withColumn("min_attempts", F.explode(F.lit(list(min_attempts))))
        .filter(
            is_guessing_run_end(
                F.col("min_attempts"), F.expr("within_minutes * INTERVAL 1 MINUTE")
            )
        )
    )
    totals = (
        join_card_holders(flagged_runs, holders, transactions)
        .groupBy("min_attempts", "within_minutes")
        .agg(
            F.expr("count(*) AS runs"),
            F.expr("sum(alerts) AS alerts"),
            F.expr("count(DISTINCT card_num) AS cards"),
        )
    )
    return _fill_parameter_grid(
        totals, min_attempts=min_attempts, within_minutes=window_minutes
    )


def _fill_parameter_grid(totals: DataFrame, **param_values: Sequence[int]) -> DataFrame:
    """Return the totals for every parameter combination, with zeros for those that raised no alerts."""
    values_sql = ", ".join(
        f"({', '.join(map(str, combination))})"
        for combination in product(*param_values.values())
    )
    grid = totals.sparkSession.sql(f"VALUES {values_sql}").toDF(*param_values)
    return grid.join(totals, list(param_values), "left").fillna(0)


def compute_holder_change_impact(
    inputs: FraudInputs, new_holders: DataFrame
) -> DataFrame:
    """Return alert counts per client and rule before and after a cardholder change, where they differ.

    The old and new cardholders are unioned so that the rules evaluate the transactions only once.
    """
    combined_holders = union_all(
        [
            inputs.holders.withColumn("is_new", F.lit(False)),
            new_holders.withColumn("is_new", F.lit(True)),
        ]
    )
    return (
        find_all_hits(replace(inputs, holders=combined_holders))
        .groupBy("client_id", "rule_name")
        .agg(
            F.expr("sum(IF(is_new, 0, alerts)) AS alerts_before"),
            F.expr("sum(IF(is_new, alerts, 0)) AS alerts_after"),
        )
        .filter("alerts_before != alerts_after")
    )


def compute_terminal_deletion_impact(
    transactions: DataFrame,
    history: DataFrame,
    holders: DataFrame,
    hot_cards: Column | None,
) -> DataFrame:
    """Compare reported city-hop alerts per card and day with those raised if deleted terminals kept their cities.

    Deleting a terminal makes its city unknown for its entire last version. This causes false positives within
    one city and false negatives between two deleted terminals. Only days on which the counts differ are returned.
    """
    undeleted_history = history.withColumnRenamed("deleted_flg", "voided").withColumn(
        "deleted_flg", F.lit(0)
    )
    scenarios_expr = f"stack(2, true, IF(voided = 1, '{UNKNOWN_CITY}', city), false, city) AS (as_reported, city)"
    attempts = join_terminal_history(
        EvaluationScope().attempts(transactions), undeleted_history
    ).selectExpr(*CARD_DAY_KEY, "trans_date", scenarios_expr)
    aggregates = {"alerts": RunningAggregate("1", within=Thresholds().hop_within)}
    card_days = (
        count_partners(
            attempts,
            [*CARD_DAY_KEY, "as_reported"],
            aggregates,
            hot=hot_cards,
            copies=2,
        )
        .filter("alerts > 0")
        .groupBy(*CARD_DAY_KEY)
        .agg(
            F.expr("sum(IF(as_reported, alerts, 0)) AS alerts_reported"),
            F.expr("sum(IF(as_reported, 0, alerts)) AS alerts_with_cities"),
        )
        .filter("alerts_reported != alerts_with_cities")
    )
    with_holders = join_card_holders(
        card_days, holders, transactions, spread_by="event_day"
    )
    return with_holders.select(
        *CARD_DAY_KEY, "client_id", "alerts_reported", "alerts_with_cities"
    )


def compute_late_blacklist_exposure(
    transactions: DataFrame, holders: DataFrame, blacklist: DataFrame
) -> DataFrame:
    """For each blacklist entry, total the successful payments made between its entry date and its first file date."""
    late_entries = blacklist.filter("entry_dt < first_file_dt").withColumnRenamed(
        "passport_num", "passport"
    )
    exposed_cards = lookup_join(holders, late_entries, "passport", selective=True)
    successful_payments = transactions.filter(F.col("oper_result") == SUCCESS)
    in_exposure_window = F.expr("entry_dt <= event_day AND event_day < first_file_dt")
    return (
        lookup_join(
            successful_payments,
            exposed_cards,
            "card_num",
            where=in_exposure_window,
            selective=True,
        )
        .groupBy(F.expr("passport AS passport_num"), "entry_dt", "first_file_dt")
        .agg(
            F.expr("count(*) AS transactions"),
            F.expr("count(DISTINCT client_id) AS holders"),
            sum_amount("amt").alias("total_amt"),
        )
    )
