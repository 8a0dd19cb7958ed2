"""Tests for triage, audit and threshold sweep queries on a small dataset with hand-computed expected results."""

from decimal import Decimal

import pytest

from tests.helpers import (
    assert_same_rows,
    march_datetime,
    march_date,
    run_queries_concurrently,
    write_dataset,
)
from tillwatch.plans import audits, investigations

# Card "traveller" changes city after 10 minutes and is used at an unknown terminal 90 minutes later. Card "guesser",
# whose account expired on March 9, makes four attempts with decreasing amounts in 9 minutes and is used again 24 hours later.
TRANSACTIONS = [
    ("t1", march_datetime("10:00"), "traveller", 10, "SUCCESS", "A", 10),
    ("t2", march_datetime("10:10"), "traveller", 20, "SUCCESS", "B", 10),
    ("t3", march_datetime("11:40"), "traveller", None, "SUCCESS", "nowhere", 12),
    ("g1", march_datetime("12:00"), "guesser", 400, "REJECT", "A", 10),
    ("g2", march_datetime("12:03"), "guesser", 300, "REJECT", "A", 10),
    ("g3", march_datetime("12:06"), "guesser", 200, "REJECT", "A", 10),
    *[("g4", march_datetime("12:09"), "guesser", 100, "SUCCESS", "A", 10)] * 2,
    ("g5", march_datetime("12:09", 11), "guesser", 5, "SUCCESS", "A", 12),
    ("g6", march_datetime("12:09:01", 12), "guesser", 7, "SUCCESS", "A", 12),
    ("s1", march_datetime("09:00"), "stranger", 1, "SUCCESS", "A", 12),
]

EXPECTED = {
    investigations.top_flagged_clients: [
        (march_date(10), "guesser", 1, None, None, 2, 4, 1000),
        (march_date(10), "traveller", 2, None, None, 1, 1, 20),
        (march_date(11), "guesser", 1, None, None, 1, 1, 5),
        (march_date(12), "guesser", 1, None, None, 1, 1, 7),
    ],
    investigations.alert_cases: [
        ("traveller", 1, march_datetime("10:10"), march_datetime("10:10"), 1, 1, 1, 20),
        (
            "guesser",
            1,
            march_datetime("12:00"),
            march_datetime("12:09", 11),
            5,
            1,
            6,
            1005,
        ),
        (
            "guesser",
            2,
            march_datetime("12:09:01", 12),
            march_datetime("12:09:01", 12),
            1,
            1,
            1,
            7,
        ),
    ],
    investigations.daily_alert_summary: [
        (march_date(10), "passport", 0, 0, 0, 0, 0),
        (march_date(10), "account", 4, 4, 1, 1000, 4 / 8),
        (march_date(10), "city", 1, 1, 1, 20, 1 / 8),
        (march_date(10), "guessing", 1, 1, 1, 100, 1 / 8),
        (march_date(11), "account", 1, 1, 1, 5, 1),
        (march_date(12), "account", 1, 1, 1, 7, 1),
        *[
            (march_date(day), rule, 0, 0, 0, 0, 0)
            for day in (11, 12)
            for rule in ("passport", "city", "guessing")
        ],
    ],
    investigations.city_hop_sweep: [
        (5, 0, 0, 0, 0),
        *[(minutes, 1, 1, 1, 0) for minutes in (15, 30, 60)],
        *[(minutes, 3, 2, 1, 2) for minutes in (120, 240)],
    ],
    investigations.amount_guessing_sweep: [
        (attempts, minutes, *[int(attempts <= 4 and minutes >= 10)] * 3)
        for attempts in (3, 4, 5, 6)
        for minutes in (5, 10, 20, 40)
    ],
    audits.late_transactions: [
        (march_date(10), march_date(10), 0, 6, 1030, 6 / 8),
        (march_date(10), march_date(12), 2, 2, 1, 1),
        (march_date(11), march_date(12), 1, 1, 5, 1),
        (march_date(12), march_date(12), 0, 1, 7, 1),
    ],
    audits.reconcile_loads: [
        ("transactions", march_date(10), 7, 6, "ok"),
        ("transactions", march_date(11), 0, 0, "empty"),
        ("transactions", march_date(12), 4, 4, "unrecorded"),
        ("terminals", march_date(10), 2, 2, "unrecorded"),
        *[("terminals", march_date(day), 0, 0, "missing") for day in (11, 12)],
        *[
            ("passport_blacklist", march_date(day), 0, 0, "missing")
            for day in (10, 11, 12)
        ],
    ],
}


@pytest.fixture(scope="module")
def result(spark, tmp_path_factory):
    dataset_dir = write_dataset(
        tmp_path_factory.mktemp("tiny"),
        stg_transactions=[
            (
                trans_id,
                timestamp,
                card,
                "PAYMENT",
                amount and Decimal(amount),
                status,
                terminal,
                march_date(day),
                "file",
            )
            for trans_id, timestamp, card, amount, status, terminal, day in TRANSACTIONS
        ],
        stg_terminals=[
            ("A", "POS", "Арск", None, march_date(10), "file"),
            ("B", "POS", "Буй", None, march_date(10), "file"),
        ],
        meta_load_files=[
            ("transactions", march_date(day), str(day)) for day in (10, 11)
        ],
        dim_cards=[("traveller", "open"), ("guesser", "ended")],
        dim_accounts=[("open", None, "traveller"), ("ended", march_date(9), "guesser")],
        dim_clients=[("traveller",), ("guesser",)],
    )
    get_result = run_queries_concurrently(
        spark, [(query, dataset_dir) for query in EXPECTED]
    )
    return lambda query: get_result(query, dataset_dir)


@pytest.mark.parametrize("query", EXPECTED)
def test_query_returns_expected_rows(result, query):
    assert_same_rows(result(query), EXPECTED[query])
