"""Test sketches against exact results, and models against held-out data."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from tests.helpers import (
    assert_same_rows,
    march_datetime,
    connect_duckdb,
    create_df,
    march_date,
    transactions,
)
from tillwatch.analytics.sketches import estimate_amount_quantiles
from tillwatch.models import anomalies, scoring, segments
from tillwatch.operators.bloom import BloomIndex
from tillwatch.plans import estimates
from tillwatch.plans.dataset import Dataset
from tillwatch.plans.facts_sql import LOCATED_TRANSACTIONS, TRANSACTION_FACT
from tillwatch.plans.reports_sql import FLAGGED_TRANSACTIONS


@pytest.fixture(params=["hostile_dir", "sample_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def fetch_sql_rows(folder, sql):
    return connect_duckdb(folder).execute(sql).fetchall()


def test_approx_active_cards(spark, folder):
    cards = defaultdict(list)
    for day, city, card in fetch_sql_rows(
        folder, f"SELECT trans_date::DATE, city, card_num FROM ({LOCATED_TRANSACTIONS})"
    ):
        if day and card is not None:
            cards[day.toordinal(), city].append(card)
    actual = estimates.approx_active_cards(spark, folder).collect()
    actual_counts = [
        (day.toordinal(), city, txn_count) for day, city, txn_count, *_ in actual
    ]
    assert_same_rows(
        actual_counts, [(*key, len(card_nums)) for key, card_nums in cards.items()]
    )
    for day, city, _, *approx_counts in actual:
        for approx, window_days in zip(approx_counts, (1, 7)):
            exact = len(
                {
                    card
                    for offset in range(window_days)
                    for card in cards[day.toordinal() - offset, city]
                }
            )
            assert abs(approx - exact) <= max(2, 0.05 * exact)


def test_approx_amount_quantiles(spark, folder):
    amounts_sql = f"""SELECT ifnull(oper_type, '?'), ifnull(oper_result, '?'), list(amt ORDER BY amt)
                 FROM ({TRANSACTION_FACT}) WHERE amt IS NOT NULL GROUP BY ALL"""
    amounts = {
        (oper_type, oper_result): values
        for oper_type, oper_result, values in fetch_sql_rows(folder, amounts_sql)
    }
    actual = estimates.approx_amount_quantiles(spark, folder).collect()
    assert_same_rows(
        [row[:3] for row in actual],
        [(*key, len(values)) for key, values in amounts.items()],
    )
    for oper_type, oper_result, count, *approx_quantiles in actual:
        for approx, probability in zip(approx_quantiles, (0.5, 0.95, 0.99)):
            ranks = range(
                bisect_left(amounts[oper_type, oper_result], approx) + 1,
                bisect_right(amounts[oper_type, oper_result], approx) + 1,
            )
            assert any(
                abs(rank - probability * count) <= 0.001 * count + 1 for rank in ranks
            )


def test_quantiles_preserve_decimal_precision(spark):
    amounts = [Decimal(9 * 10**15) + Decimal(cents) / 100 for cents in range(1000)]
    df = create_df(
        spark,
        [("key", amount) for amount in amounts],
        {"key": "string", "amt": "decimal(18,2)"},
    )
    assert_same_rows(
        estimate_amount_quantiles(df, ["key"], {"low": 0.25, "high": 0.95}),
        [("key", 1000, amounts[249], amounts[949])],
    )


def test_approx_busiest_keys(spark, tmp_path):
    num_rows = 120_000
    df = spark.range(num_rows, numPartitions=7).selectExpr(
        "CASE WHEN id % 1000 = 1 THEN 'borderline' WHEN id % 3 = 0 THEN 'corporate' ELSE string(id) END AS card_num",
        "IF(id % 2 = 0, NULL, string(int(1000000 / (id + 1)))) AS terminal",
    )
    df.write.parquet(f"{tmp_path}/stg_transactions.parquet")
    actual = {
        (key_type, value): count
        for key_type, value, count in estimates.approx_busiest_keys(
            spark, str(tmp_path)
        ).collect()
    }
    expected = {
        (key_type, value): count
        for key_type, column in (("card", "card_num"), ("terminal", "terminal"))
        for value, count in df.groupBy(column)
        .count()
        .filter(f"count >= {num_rows // 1000}")
        .dropna()
        .collect()
    }
    assert expected["card", "borderline"] == num_rows // 1000
    assert actual == expected


def test_approx_resent_ids(spark, folder):
    latest_date_sql = "(SELECT max(file_dt) FROM stg_transactions)"
    resent_sql = f"SELECT trans_id, min(file_dt) < {latest_date_sql} FROM stg_transactions WHERE trans_id IS NOT NULL GROUP BY 1"
    is_resent = dict(
        fetch_sql_rows(folder, f"{resent_sql} HAVING max(file_dt) = {latest_date_sql}")
    )
    actual = dict(estimates.approx_resent_ids(spark, folder).collect())
    assert actual.keys() == is_resent.keys() and any(is_resent.values())
    assert all(actual[trans_id] for trans_id in is_resent if is_resent[trans_id])
    new_id_flags = [
        actual[trans_id] for trans_id in is_resent if not is_resent[trans_id]
    ]
    assert sum(new_id_flags) <= 0.01 * len(new_id_flags) + 3


def test_bloom_index_bounds_size_and_false_positive_rate_as_it_grows(spark, tmp_path):
    index = BloomIndex(spark, f"{tmp_path}/index")

    def make_ids(start, stop):
        return spark.range(start, stop).selectExpr("lpad(string(id), 12, '0') AS id")

    assert index.screen(make_ids(0, 5), "id").filter("maybe_seen").isEmpty()
    for start in range(0, 200_000, 50_000):
        index.add(make_ids(start, start + 50_000), "id")
    assert index.screen(make_ids(0, 200_000), "id").filter("NOT maybe_seen").isEmpty()
    assert (
        index.screen(make_ids(200_000, 400_000), "id").filter("maybe_seen").count()
        < 0.005 * 200_000
    )
    assert (
        sum(file.stat().st_size for file in Path(index.path).glob("*.parquet"))
        < 6 * 200_000
    )


def test_chargeback_scores_rank_holdout_fraud_above_legitimate_transactions(
    spark, sample_dir
):
    actual = estimates.chargeback_scores(spark, sample_dir).collect()
    holdout_sql = f"""SELECT trans_id, (trans_id IN (SELECT trans_id FROM chargebacks) IS TRUE)::INT
                FROM ({TRANSACTION_FACT}) WHERE oper_result = 'SUCCESS' AND trans_date >= '2024-03-22'"""
    assert_same_rows(
        [row[:2] for row in actual], fetch_sql_rows(sample_dir, holdout_sql)
    )
    assert all(0 <= row.score <= 1 for row in actual)
    fraud_scores, legit_scores = (
        np.array([row.score for row in actual if row.label == label])
        for label in (1, 0)
    )
    assert (fraud_scores[:, None] > legit_scores).mean() >= 0.8


def test_holdout_labels_do_not_leak_into_scores(spark, hostile_dir, tmp_path):
    dataset = Dataset(spark, hostile_dir)
    cutoff = datetime(2024, 3, 12)
    labelled_df = dataset.transactions.withColumn(
        "is_fraud", F.expr("trans_id LIKE '1%'")
    )
    examples_df = scoring.build_examples(labelled_df, dataset.terminal_history, None)
    flipped_df = examples_df.withColumn(
        "label", F.expr("IF(day(trans_date) >= 12, 1 - label, label)")
    )
    score_dfs = [
        scoring.backtest(df, cutoff, f"{tmp_path}/{run_id}").drop("label")
        for run_id, df in enumerate([examples_df, flipped_df])
    ]
    assert_same_rows(*score_dfs)
    metrics_df = spark.read.json([f"{tmp_path}/{run_id}/metrics" for run_id in "01"])
    assert sum(row.auc for row in metrics_df.collect()) == pytest.approx(1)
    single_class_df = scoring.backtest(
        examples_df.withColumn("label", F.lit(0)), cutoff, f"{tmp_path}/2"
    )
    assert single_class_df.select("score").distinct().count() == 1


def test_segments_are_compact_and_reproduced_by_saved_model(
    spark, sample_dir, tmp_path
):
    cards_df = segments.segment_cards(
        Dataset(spark, sample_dir).transactions, f"{tmp_path}/model"
    )
    rows = cards_df.collect()
    features, labels = np.array([row[1:5] for row in rows]), np.array(
        [row.segment for row in rows]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array(
        [features[labels == segment].mean(axis=0) for segment in range(4)]
    )
    assert (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.98
    assert ((features - centroids[labels]) ** 2).sum() <= 0.5 * (features**2).sum()
    assert_same_rows(
        PipelineModel.load(f"{tmp_path}/model")
        .transform(cards_df.drop("segment"))
        .select(*cards_df.columns),
        rows,
    )


def test_fewer_cards_than_segments(spark, tmp_path):
    transactions_df = transactions(
        spark, *[("K", march_datetime("12:00"), 1, "SUCCESS", None)] * 10
    )
    assert [
        row.segment
        for row in segments.segment_cards(
            transactions_df, f"{tmp_path}/model"
        ).collect()
    ] == [0]


def test_card_segment_features(spark, hostile_dir):
    features_sql = f"""SELECT card_num, avg(ln(1 + abs(amt))), avg(if(oper_type = 'WITHDRAW', 1, 0)),
                        avg(if(oper_result = 'REJECT', 1, 0)), avg(if(trans_date::TIME < '06:00:00', 1, 0))
                 FROM ({TRANSACTION_FACT}) WHERE card_num IS NOT NULL AND trans_date IS NOT NULL AND amt IS NOT NULL
                 GROUP BY 1 HAVING count(*) >= 10"""
    assert_same_rows(
        estimates.card_segments(spark, hostile_dir).drop("segment"),
        fetch_sql_rows(hostile_dir, features_sql),
    )


def test_injected_anomalies_rank_highest_within_day(spark):
    cards = ["steady", "spender", "owl", "traveller", "flagged"]
    rows = [
        (card, march_datetime("12:00", day), 100 + day, "SUCCESS", "home")
        for card in cards
        for day in range(1, 25)
    ]
    rows += [
        ("steady", march_datetime("12:00", 25), 110, "SUCCESS", "home"),
        ("spender", march_datetime("12:00", 25), 90_000, "SUCCESS", "home"),
    ]
    rows += [
        ("owl", march_datetime("03:00", 25), None, "SUCCESS", "home"),
        ("traveller", march_datetime("12:00", 25), 100, "SUCCESS", "away"),
    ]
    rows += [
        ("flagged", march_datetime("03:00", 25), 90_000, "SUCCESS", "away"),
        ("newcomer", march_datetime("12:00", 25), 1, "SUCCESS", "away"),
    ]
    transactions_df = transactions(spark, *rows).withColumnRenamed("terminal", "city")
    hits_df = create_df(
        spark,
        [("flagged", march_date(25))],
        {"card_num": "string", "event_day": "date"},
    )
    ranked = (
        anomalies.rank_anomalous_card_days(transactions_df, hits_df)
        .filter("day(event_day) = 25")
        .orderBy("day_rank")
        .collect()
    )
    causes = {row.card_num: row.main_cause for row in ranked[:3]}
    assert causes == {"spender": "amount", "owl": "hour", "traveller": "city"}
    assert [(row.card_num, row.day_rank) for row in ranked[3:]] == [
        ("newcomer", 4),
        ("steady", 5),
    ]


def test_anomalies_detect_fraud_missed_by_rules(spark, sample_dir):
    ranks = {
        (row.card_num, row.event_day): row.day_rank
        for row in estimates.card_day_anomalies(spark, sample_dir).collect()
    }
    card_days_sql = f"""SELECT card_num, trans_date::DATE, bool_or(trans_id IN (SELECT trans_id FROM chargebacks)) IS TRUE
                    FROM ({TRANSACTION_FACT}) WHERE card_num IS NOT NULL AND trans_date IS NOT NULL GROUP BY ALL"""
    flagged = set(
        fetch_sql_rows(
            sample_dir,
            f"SELECT card_num, trans_date::DATE FROM ({FLAGGED_TRANSACTIONS})",
        )
    )
    is_fraud = {
        (card, day): has_chargeback
        for card, day, has_chargeback in fetch_sql_rows(sample_dir, card_days_sql)
        if (card, day) not in flagged
    }
    assert ranks.keys() == is_fraud.keys()
    day_ranks = {(day, rank) for (_, day), rank in ranks.items()}
    assert len(day_ranks) == len(ranks) and all(
        rank == 1 or (day, rank - 1) in day_ranks for day, rank in day_ranks
    )
    assert np.mean(
        [is_fraud[key] for key, rank in ranks.items() if rank <= 5]
    ) > 5 * np.mean(list(is_fraud.values()))
