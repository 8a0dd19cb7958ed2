"""The four fraud detection rules. Each evaluates all requested days in a single query plan.

A rule returns hits: one row per transaction that triggers it, with the transaction's columns, the
``rule_name`` and an ``alerts`` count. Only the report explodes these counts into rows, so all other
downstream datasets scale linearly with the number of transactions.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillwatch.fraud.evidence import (
    FraudInputs,
    join_card_holders,
    join_terminal_history,
)
from tillwatch.functions.temporal import is_expired_on, in_days
from tillwatch.operators.bags import union_all
from tillwatch.operators.hops import count_partners
from tillwatch.operators.running import RunningAggregate
from tillwatch.operators.runs import Measure, summarize_runs, explode_report_days
from tillwatch.operators.scd2 import with_validity_dates
from tillwatch.operators.screen import KeyBloomFilter
from tillwatch.operators.sizing import is_small
from tillwatch.operators.skew import lookup_join, salted_lookup_join
from tillwatch.schemas import REJECT, SUCCESS
from tillwatch.session import run_concurrently, written

# Maps each rule name to the label shown for its alerts in the report.
RULE_LABELS = {
    "passport": "Просроченный или заблокированный паспорт",
    "account": "Операция при недействующем договоре",
    "city": "Операции в разных городах в течение часа",
    "guessing": "Подбор суммы",
}
RULE_NAMES = tuple(RULE_LABELS)

TRANSACTION_COLUMNS = (
    "trans_id",
    "trans_date",
    "event_day",
    "card_num",
    "terminal",
    "amt",
)
CARD_DAY_KEY = ("card_num", "event_day")


@dataclass(frozen=True)
class Thresholds:
    """Rule thresholds. ``guessing_within`` also sets each report day's lookback window before midnight."""

    hop_within: timedelta = timedelta(hours=1)
    guessing_attempts: int = 4
    guessing_within: timedelta = timedelta(minutes=20)

    def __post_init__(self) -> None:
        if self.guessing_attempts < 2 or min(
            self.hop_within, self.guessing_within
        ) <= timedelta(0):
            raise ValueError(
                "Guessing takes at least two attempts, and time limits must be positive."
            )


def lookback_day_offsets(lookback: timedelta) -> range:
    """Return the day offsets that cover a report day and its lookback window."""
    return range(-lookback.days - 1, 1)


@dataclass(frozen=True)
class EvaluationScope:
    """The ``days`` to evaluate (default: all). ``on_time_only`` excludes rows from files dated after each day."""

    days: Collection[date] | None = None
    on_time_only: bool = False

    @property
    def first_day(self) -> date:
        return min(self.days or [date.min])

    @property
    def last_day(self) -> date:
        return max(self.days or [date.max])

    def attempts(
        self, transactions: DataFrame, lookback: timedelta | None = None
    ) -> DataFrame:
        """Return the in-scope transactions with a non-null card number and timestamp.

        With a ``lookback``, each transaction appears once per ``report_day`` whose window includes it.
        """
        df = transactions.filter("card_num IS NOT NULL AND trans_date IS NOT NULL")
        day_column = "event_day"
        if lookback is not None:
            if self.days is not None:
                df = df.filter(
                    in_days("event_day", self.days, lookback_day_offsets(lookback))
                )
            df = explode_report_days(df, lookback)
            day_column = "report_day"
        if self.days is not None:
            df = df.filter(in_days(day_column, self.days))
        return df.filter(f"file_dt <= {day_column}") if self.on_time_only else df


def find_document_violations(
    transactions: DataFrame,
    holders: DataFrame,
    blacklist: DataFrame | None,
    heavy_cards: Mapping[str, float] | None,
    scope: EvaluationScope = EvaluationScope(),
) -> DataFrame:
    """Return transactions made with an invalid account or passport, with cardholder and violation columns.

    These are ``account_expired``, ``passport_expired`` and the number of ``blacklist_entries`` active that day.
    Cards that could raise an alert are materialized first. If there are few, the transactions are not shuffled.
    """
    if blacklist is None:
        cards = holders.withColumn("listed_from", F.lit(None).cast("array<date>"))
    else:
        # A passport has at most one entry per calendar day, so the collected array stays small.
        entry_dates = blacklist.groupBy(F.expr("passport_num AS passport")).agg(
            F.expr("collect_list(entry_dt) AS listed_from")
        )
        cards = lookup_join(holders, entry_dates, "passport", "left")
    cards = cards.selectExpr(
        "*",
        "least(valid_to, passport_valid_to, array_min(listed_from) - 1) AS last_good_day",
    )
    candidate_cards = written(
        cards.filter(f"last_good_day < DATE '{scope.last_day}'"), "watched-cards"
    )
    violation_columns = {
        "account_expired": is_expired_on("event_day", "valid_to"),
        "passport_expired": is_expired_on("event_day", "passport_valid_to"),
        "blacklist_entries": F.expr(
            "bigint(zeroifnull(array_size(filter(listed_from, since -> since <= event_day))))"
        ),
    }
    is_violation = F.expr("event_day > last_good_day")
    violations = salted_lookup_join(
        scope.attempts(transactions),
        candidate_cards,
        "card_num",
        heavy_cards,
        "trans_id",
        is_violation,
    )
    return violations.withColumns(violation_columns).drop(
        "listed_from", "last_good_day"
    )


def document_hits(
    transactions: DataFrame,
    holders: DataFrame,
    blacklist: DataFrame | None,
    heavy_cards: Mapping[str, float] | None,
    scope: EvaluationScope = EvaluationScope(),
) -> DataFrame:
    """Return hits for the passport and account rules, with cardholder columns.

    A passport raises one alert per active blacklist entry, or a single alert if it is expired but not blacklisted.
    """
    violations = find_document_violations(
        transactions, holders, blacklist, heavy_cards, scope
    )
    return violations.selectExpr(
        *TRANSACTION_COLUMNS,
        *holders.drop("card_num").columns,
        """stack(2, 'passport', greatest(blacklist_entries, bigint(passport_expired)),
                    'account', bigint(account_expired)) AS (rule_name, alerts)""",
    ).filter("alerts > 0")


def city_hop_hits(
    transactions: DataFrame,
    history: DataFrame,
    hot_cards: Column | None,
    scope: EvaluationScope = EvaluationScope(),
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Return hits for the city rule: one alert per recent same-day transaction on the card in another city."""
    versions = with_validity_dates(history).filter(
        f"since <= DATE '{scope.last_day}' AND until > DATE '{scope.first_day}'"
    )
    terminal_cities = versions.select(
        "terminal_id", "terminal_city", "effective_from", "effective_to", "deleted_flg"
    )
    with_city = join_terminal_history(
        scope.attempts(transactions), terminal_cities
    ).select(*TRANSACTION_COLUMNS, "city")
    hop_counts = count_partners(
        with_city,
        CARD_DAY_KEY,
        {"alerts": RunningAggregate("1", within=thresholds.hop_within)},
        hot=hot_cards,
    )
    return hop_counts.filter("alerts > 0").selectExpr(
        *TRANSACTION_COLUMNS, "'city' AS rule_name", "alerts"
    )


def find_daily_run_ends(
    attempts: DataFrame,
    hot_cards: Column | None,
    measures: Mapping[str, Measure] | None = None,
) -> DataFrame:
    """Apply ``summarize_runs`` per card and ``report_day``, keep the run ends on that day, and add ``run_start``."""
    run_ends = summarize_runs(
        attempts, ["card_num", "report_day"], hot=hot_cards, measures=measures
    )
    return run_ends.filter("event_day = report_day").withColumn(
        "run_start", F.col("opening.trans_date")
    )


def is_guessing_run_end(min_attempts: Column, max_duration: Column) -> Column:
    """Return whether a run ends in a success, has at least ``min_attempts`` and lasts at most ``max_duration``."""
    is_within_duration = F.expr("trans_date - run_start") <= max_duration
    return (
        F.expr(f"oper_result = '{SUCCESS}'")
        & (F.col("attempts") >= min_attempts)
        & is_within_duration
    )


def same_timestamp_window() -> WindowSpec:
    """Return a window over a card's run ends and other attempts with the same report day and timestamp."""
    return Window.partitionBy("card_num", "report_day", "trans_date")


def evaluate_guessing_runs(
    attempts: DataFrame, hot_cards: Column | None, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return the daily run ends with a ``fires`` flag marking those that trigger the guessing rule."""
    is_triggered = is_guessing_run_end(
        F.lit(thresholds.guessing_attempts), F.lit(thresholds.guessing_within)
    )
    return find_daily_run_ends(attempts, hot_cards).withColumn("fires", is_triggered)


def find_guessing_hits(
    transactions: DataFrame,
    hot_cards: Column | None,
    scope: EvaluationScope = EvaluationScope(),
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Return hits for the guessing rule: all of a card's transactions at the timestamp where a run triggers it."""
    return (
        evaluate_guessing_runs(
            scope.attempts(transactions, thresholds.guessing_within),
            hot_cards,
            thresholds,
        )
        .withColumn("alerts", F.count_if("fires").over(same_timestamp_window()))
        .filter("alerts > 0")
        .selectExpr(*TRANSACTION_COLUMNS, "'guessing' AS rule_name", "alerts")
    )


def _filter_guessing_candidates(
    transactions: DataFrame, scope: EvaluationScope, thresholds: Thresholds
) -> DataFrame:
    """Use a Bloom filter to prune most card-days with too few rejections to be part of a guessing run.

    Every attempt in a run except the last is a rejection. A report day with enough rejections keeps all days
    in its lookback window. On any other report day, no subset of the rows can trigger the rule.
    """
    attempts = scope.attempts(transactions, thresholds.guessing_within)
    if is_small(attempts):
        return transactions
    candidate_card_days = (
        attempts.filter(F.col("oper_result") == REJECT)
        .groupBy("card_num", "report_day")
        .count()
        .filter(F.col("count") >= thresholds.guessing_attempts - 1)
        .withColumn(
            "shift",
            F.explode(F.lit(list(lookback_day_offsets(thresholds.guessing_within)))),
        )
        .selectExpr("card_num", "date_add(report_day, shift) AS event_day")
    )
    return KeyBloomFilter.of(
        written(candidate_card_days, "suspects"), CARD_DAY_KEY
    ).possible(transactions)


def find_behaviour_hits(
    transactions: DataFrame,
    history: DataFrame,
    hot_cards: Column | None,
    scope: EvaluationScope = EvaluationScope(),
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Return hits for the city and guessing rules, which depend on card usage rather than cardholder data."""
    city_hits = city_hop_hits(transactions, history, hot_cards, scope, thresholds)
    return city_hits.unionByName(
        find_guessing_hits(transactions, hot_cards, scope, thresholds)
    )


def find_all_hits(
    inputs: FraudInputs,
    scope: EvaluationScope = EvaluationScope(),
    thresholds: Thresholds = Thresholds(),
) -> DataFrame:
    """Return hits for all four rules, with cardholder columns. Cards without a cardholder never raise alerts."""
    transactions = inputs.transactions
    tasks = [
        partial(
            document_hits,
            transactions,
            inputs.holders,
            inputs.blacklist,
            inputs.heavy_cards,
            scope,
        ),
        partial(
            city_hop_hits,
            transactions,
            inputs.terminal_history,
            inputs.hot_cards,
            scope,
            thresholds,
        ),
        partial(_filter_guessing_candidates, transactions, scope, thresholds),
    ]
    doc_hits, city_hits, guessing_candidates = run_concurrently(
        transactions.sparkSession, tasks
    )
    behaviour_hits = city_hits.unionByName(
        find_guessing_hits(guessing_candidates, inputs.hot_cards, scope, thresholds)
    )
    return union_all(
        [
            doc_hits,
            join_card_holders(
                behaviour_hits, inputs.holders, scope.attempts(transactions)
            ),
        ]
    )
