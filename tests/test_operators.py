"""Compare the generic operators with brute-force results on random data."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    assert_same_rows,
    march_datetime,
    create_df,
    march_date,
    transactions,
)
from tillwatch.operators import scd2
from tillwatch.operators.bags import repeat_rows
from tillwatch.operators.hops import find_hops_with_first_partner, find_partner_pairs
from tillwatch.operators.running import RunningAggregate, with_running_aggregates
from tillwatch.operators.runs import summarize_runs
from tillwatch.session import written

MICROS_PER_SECOND = 1_000_000


@pytest.mark.parametrize("span", [20, 60, 170])
def test_running_aggregates_match_brute_force(spark, span):
    rng = random.Random(span)
    rows = [
        (
            row_id,
            rng.choice(["hot", "hot", "cold", None]),
            rng.choice("xy"),
            rng.randrange(-40, 40) * 10 * MICROS_PER_SECOND - rng.randrange(2),
            rng.choice([None, -3, 5]),
        )
        for row_id in range(400)
    ]
    schema = {
        "id": "int",
        "key": "string",
        "kind": "string",
        "time": "bigint",
        "value": "int",
    }
    aggregates = {
        "recent": RunningAggregate("value", within=timedelta(seconds=span)),
        "alike": RunningAggregate("1", per=("kind",)),
        "latest": RunningAggregate("time", F.max),
    }
    actual_df = with_running_aggregates(
        create_df(spark, rows, schema),
        ["key"],
        F.col("time"),
        aggregates,
        hot=F.col("key") == "hot",
    )
    expected = []
    for row_id, key, kind, time, _ in rows:
        preceding = [row for row in rows if row[1] == key and row[3] < time]
        window_sum = sum(
            row[4] or 0
            for row in preceding
            if row[3] >= time - span * MICROS_PER_SECOND
        )
        expected.append(
            (
                row_id,
                window_sum,
                sum(row[2] == kind for row in preceding),
                max((row[3] for row in preceding), default=None),
            )
        )
    assert_same_rows(actual_df.select("id", *aggregates), expected)


def test_time_window_rejects_non_sum_aggregate():
    with pytest.raises(ValueError):
        RunningAggregate("value", F.max, within=timedelta(hours=1))


def test_hot_key_slicing_preserves_runs_of_any_length(spark):
    rng, rows, runs = random.Random(3), [], []
    time, amount = march_datetime("00:00"), 10**6
    for i in range(900):
        time += timedelta(seconds=rng.choice([0, 0, 7, 7, 7, 30, 200]))
        decrement = rng.choice([1] * 12 + [0])
        amount -= decrement
        if not (rows and rows[-1][3] == "REJECT" and decrement):
            runs.append([])
        runs[-1].append(f"{i:03}")
        rows.append(
            (
                "K",
                time,
                amount,
                rng.choice(["REJECT"] * (20 if i < 450 else 1) + ["SUCCESS"]),
                None,
            )
        )
    run_ends_df = summarize_runs(
        transactions(spark, *rows), ["card_num"], hot=F.col("card_num") == "K"
    ).dropna(subset="attempts")
    assert max(map(len, runs)) > 20
    assert_same_rows(
        run_ends_df.select("opening.trans_id", "trans_id", "attempts"),
        [(run[0], run[-1], len(run)) for run in runs if run[1:]],
    )


@pytest.mark.parametrize("within", [timedelta(seconds=45), timedelta(minutes=4)])
def test_partner_pairs_and_hops_match_brute_force(spark, within):
    rng = random.Random(4)
    rows = [
        (
            str(row_id),
            rng.choice("KL"),
            march_datetime("10:00") + timedelta(seconds=15 * rng.randrange(150)),
            rng.choice("abbbbbbc"),
        )
        for row_id in range(300)
    ]
    transactions_df = create_df(
        spark,
        rows,
        {
            "trans_id": "string",
            "card_num": "string",
            "trans_date": "timestamp_ntz",
            "city": "string",
        },
    )
    partners_by_row = {
        second: [
            first
            for first in rows
            if first[1] == second[1]
            and first[3] != second[3]
            and timedelta(0) < second[2] - first[2] <= within
        ]
        for second in rows
    }
    pairs_df = find_partner_pairs(transactions_df, ["card_num"], within).select(
        "first_id", "second_id"
    )
    assert_same_rows(
        pairs_df,
        [
            (first[0], second[0])
            for second, partners in partners_by_row.items()
            for first in partners
        ],
    )
    hops_df = find_hops_with_first_partner(
        transactions_df, ["card_num"], within, hot=F.col("card_num") == "K"
    )
    assert_same_rows(
        hops_df,
        [
            (*second, len(partners), min(first[2] for first in partners))
            for second, partners in partners_by_row.items()
            if partners
        ],
    )


def test_scd2_merge_is_independent_of_snapshot_order(spark):
    rng = random.Random(5)
    rows = [
        (str(key), rng.choice(["a", "a", "a", None]), march_date(day))
        for key in range(60)
        for day in (1, 2, 4, 7, 8, 9)
        if rng.random() < 0.8
    ]
    snapshots_df = create_df(
        spark, rows, {"id": "string", "city": "string", "file_dt": "date"}
    )
    history_df, merged_dates = None, set()
    for days in [(2, 8), (9,), (1, 4), (8, 9), (5, 7)]:
        dates = [march_date(day) for day in days]
        batch_df = snapshots_df.filter(F.col("file_dt").isin(dates))
        history_df = written(
            scd2.merge_snapshots(
                history_df, batch_df, "id", ["city"], dates, merged_dates
            ),
            "history",
        )
        merged_dates.update(dates)
    assert_same_rows(
        history_df,
        scd2.merge_snapshots(None, snapshots_df, "id", ["city"], merged_dates),
    )


def test_repeat_rows_handles_counts_above_array_size_limit(spark):
    counts = [("a", 1), ("b", 10_000), ("c", 20_001)]
    repeated_df = repeat_rows(
        create_df(spark, counts, {"key": "string", "times": "bigint"}), "times"
    )
    assert_same_rows(repeated_df.groupBy("key").count(), counts)
