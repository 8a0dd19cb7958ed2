"""Test the fraud rules' boundary conditions against hand-computed results."""

from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from tests.helpers import march_datetime, create_df, march_date, transactions
from tillwatch.fraud import rules
from tillwatch.fraud.evidence import join_terminal_history
from tillwatch.warehouse import tables

OPEN_END_TIMESTAMP = datetime(5999, 12, 31, 23, 59, 59)
HOLDER_SCHEMA = {
    "card_num": "string",
    "valid_to": "date",
    "passport": "string",
    "passport_valid_to": "date",
}

TERMINAL_HISTORY_ROWS = [
    ("A", "POS", "Арск", None, march_datetime("00:00", 1), OPEN_END_TIMESTAMP, 0),
    ("B", "POS", "Буй", None, march_datetime("00:00", 1), OPEN_END_TIMESTAMP, 0),
    (
        "moved",
        "POS",
        "Арск",
        None,
        march_datetime("00:00", 1),
        march_datetime("23:59:59"),
        0,
    ),
    ("moved", "POS", "Буй", None, march_datetime("00:00", 11), OPEN_END_TIMESTAMP, 0),
    (
        "gone",
        "POS",
        "Буй",
        None,
        march_datetime("00:00", 1),
        march_datetime("23:59:59", 20),
        1,
    ),
]

# Each case is one card: its transactions as 'time terminal', and the expected alert count at each time.
CITY_HOP_CASES = {
    "exactly an hour": (["10:00 A", "11:00 B"], {"11:00": 1}),
    "just over an hour": (["10:00 A", "11:00:00.000001 B"], {}),
    "simultaneous": (["10:00 A", "10:00 B"], {}),
    "two partners": (["10:00 A", "10:10 A", "10:20 B"], {"10:20": 2}),
    "not only neighbours": (
        ["10:00 A", "10:10 B", "10:20 B"],
        {"10:10": 1, "10:20": 1},
    ),
    "across midnight": (["23:50 A", "+00:10 B"], {}),
    "known then unknown": (["10:00 A", "10:10 nowhere"], {"10:10": 1}),
    "two unknowns": (["10:00 gone", "10:10 nowhere"], {}),
}

# Each attempt is formatted as 'time amount result'.
GUESSING_CASES = {
    "exactly twenty minutes": (
        ["10:00 400 R", "10:01 300 R", "10:02 200 R", "10:20 100 S"],
        {"10:20": 1},
    ),
    "too slow": (
        ["10:00 400 R", "10:01 300 R", "10:02 200 R", "10:20:00.000001 100 S"],
        {},
    ),
    "too short": (["10:01 300 R", "10:02 200 R", "10:03 100 S"], {}),
    "success is no lower": (
        ["10:00 400 R", "10:01 300 R", "10:02 200 R", "10:03 200 S"],
        {},
    ),
    "never succeeds": (
        ["10:00 400 R", "10:01 300 R", "10:02 200 R", "10:03 100 R"],
        {},
    ),
    "null amount": (["10:00 400 R", "10:01 - R", "10:02 200 R", "10:03 100 S"], {}),
    "only the tail is quick": (
        ["11:00 5 R", "11:50 4 R", "11:55 3 R", "11:58 2 R", "12:02 1 S"],
        {},
    ),
    "lookback cuts the head": (
        ["23:00 5 R", "23:50 4 R", "23:55 3 R", "23:58 2 R", "+00:02 1 S"],
        {"+00:02": 1},
    ),
    "ends within the lookback": (
        ["23:50 4 R", "23:55 3 R", "23:58 2 R", "23:59 1 S"],
        {"23:59": 1},
    ),
    "bystander": (
        ["10:00 4 R", "10:01 3 R", "10:03 2 R", "10:03 1 S", "10:03 9 S"],
        {"10:03": 3},
    ),
    "two runs in one instant": (
        ["10:00 4 R", "10:00 3 R", "10:00 2 R", "10:00 1 S"] * 2,
        {"10:00": 16},
    ),
}


@pytest.fixture(params=["whole", "sliced"])
def hot(request, spark):
    return F.col("card_num").isNotNull() if request.param == "sliced" else None


def parse_case_time(text):
    """Parse a time of day as a timestamp on March 10, or on March 11 if prefixed with '+'."""
    return march_datetime(text.lstrip("+"), 11 if text.startswith("+") else 10)


def assert_alerts(hits_df, cases):
    actual = {
        (card, time): alerts
        for card, time, alerts in hits_df.groupBy("card_num", "trans_date")
        .sum("alerts")
        .collect()
    }
    assert actual == {
        (card, parse_case_time(time)): alerts
        for card, (_, expected) in cases.items()
        for time, alerts in expected.items()
    }


def test_city_hop_rule(spark, hot):
    rows = [
        (card, parse_case_time(time), 1, "REJECT", terminal)
        for card, (events, _) in CITY_HOP_CASES.items()
        for time, terminal in map(str.split, events)
    ]
    history_df = create_df(
        spark, TERMINAL_HISTORY_ROWS, tables.TERMINAL_HISTORY.columns
    )
    assert_alerts(
        rules.city_hop_hits(transactions(spark, *rows), history_df, hot), CITY_HOP_CASES
    )


def test_amount_guessing_rule(spark, hot):
    attempts = [
        (
            card,
            parse_case_time(time),
            None if amount == "-" else amount,
            {"R": "REJECT", "S": "SUCCESS"}[result],
            "A",
        )
        for card, (events, _) in GUESSING_CASES.items()
        for time, amount, result in map(str.split, events)
    ]
    assert_alerts(
        rules.find_guessing_hits(transactions(spark, *attempts), hot), GUESSING_CASES
    )


def test_passport_and_account_rules(spark, hot):
    holders = [
        ("last valid day", march_date(10), None, march_date(10)),
        ("both expired", march_date(9), None, march_date(9)),
        ("no end", None, "clean", None),
        ("listed today", None, "today", None),
        ("listed tomorrow", None, "tomorrow", None),
        ("listed twice and expired", None, "twice", march_date(1)),
    ]
    blacklist_rows = [
        ("today", march_date(10)),
        ("tomorrow", march_date(11)),
        *[("twice", march_date(day)) for day in (1, 2, 11)],
    ]
    transactions_df = transactions(
        spark,
        *[
            (holder[0], march_datetime("23:59:59.999999"), 1, "REJECT", "A")
            for holder in holders
        ]
    )
    blacklist_df = create_df(spark, blacklist_rows, tables.BLACKLIST_FACT.columns)
    hot_keys = None if hot is None else {holder[0]: 1 for holder in holders}
    hits_df = rules.document_hits(
        transactions_df,
        create_df(spark, holders, HOLDER_SCHEMA),
        blacklist_df,
        hot_keys,
    )
    assert sorted(
        map(tuple, hits_df.select("card_num", "rule_name", "alerts").collect())
    ) == [
        ("both expired", "account", 1),
        ("both expired", "passport", 1),
        ("listed today", "passport", 1),
        ("listed twice and expired", "passport", 2),
    ]


def test_terminal_city_lookup_at_scd2_version_boundary(spark):
    transactions_df = transactions(
        spark,
        *[
            ("K", parse_case_time(time), 1, "SUCCESS", "moved")
            for time in ("23:59:59", "23:59:59.500000", "+00:00")
        ]
    )
    joined_df = join_terminal_history(
        transactions_df,
        create_df(spark, TERMINAL_HISTORY_ROWS, tables.TERMINAL_HISTORY.columns),
    )
    assert [row.city for row in joined_df.orderBy("trans_date").collect()] == [
        "Арск",
        "?",
        "Буй",
    ]


@pytest.mark.parametrize(
    "limits", [{"guessing_attempts": 1}, {"hop_within": timedelta(0)}]
)
def test_rejects_invalid_thresholds(limits):
    with pytest.raises(ValueError):
        rules.Thresholds(**limits)
