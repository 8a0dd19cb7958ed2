"""Test the physical plan properties that scalability depends on."""

import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, march_date, settings
from tillwatch.fraud.report import build_alert_counts
from tillwatch.fraud.rules import EvaluationScope, find_all_hits
from tillwatch.jobs.merging import merge_transactions, find_existing_ids
from tillwatch.jobs.reporting import write_report, read_fraud_inputs
from tillwatch.operators.running import RunningAggregate, with_running_aggregates
from tillwatch.operators.skew import (
    heavy_keys,
    hot_key_predicate,
    lookup_join,
    salted_lookup_join,
)
from tillwatch.plans import ingestion, investigations, reports
from tillwatch.plans.dataset import Dataset
from tillwatch.schemas import TRANSACTIONS
from tillwatch.streaming import monitors
from tillwatch.warehouse import Warehouse
from tillwatch.warehouse.tables import TRANSACTION_FACT


def get_executed_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def skewed_rows(spark):
    """Return 300,000 rows spanning one day, with a third of them on a single hot key."""
    return spark.range(300_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 'hot', string(id % 5000)) AS key", "id * 288000 AS time"
    )


def test_daily_report_prunes_partitions_and_avoids_python_udfs(spark, hostile_dir):
    fraud_inputs = read_fraud_inputs(Dataset(spark, hostile_dir).full_warehouse())
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_executed_plan(
            find_all_hits(fraud_inputs, EvaluationScope([march_date(10)]))
        )
    scans = [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "fact_transactions" in line
    ]
    assert scans and all(
        re.search(r"PartitionFilters: \[[^\]]*2024-03-10", scan) for scan in scans
    )
    assert not re.search("Cartesian|NestedLoop|Python|Arrow|SinglePartition", plan)


def test_fraud_inputs_include_only_requested_and_lookback_days(spark, hostile_dir):
    dataset = Dataset(spark, hostile_dir)
    expected_df = dataset.transactions.filter(
        F.col("event_day").isin(
            march_date(4), march_date(5), march_date(9), march_date(10)
        )
    )
    assert 0 < expected_df.count() < dataset.transactions.count()
    assert_same_rows(
        dataset.evidence_for(
            [march_date(5), march_date(10)], timedelta(minutes=20)
        ).transactions,
        expected_df,
    )


def test_text_files_are_parsed_in_the_jvm(spark, hostile_dir):
    assert not re.search(
        "Python|Arrow",
        get_executed_plan(ingestion.read_transaction_files(spark, hostile_dir)),
    )


def test_ids_are_partially_deduplicated_before_shuffle(spark, hostile_dir):
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_executed_plan(Dataset(spark, hostile_dir).transactions),
    )


@pytest.mark.parametrize(
    ("minutes", "largest_share"), [(1440, 1.5 / 20), (1, 1.7 / 20)]
)
def test_hot_key_is_detected_and_spread_across_partitions(
    spark, minutes, largest_share
):
    df = skewed_rows(spark).withColumn("time", F.expr(f"time * {minutes} DIV 1440"))
    is_hot_key = hot_key_predicate(df, "key")
    assert [
        row.key for row in df.filter(is_hot_key).select("key").distinct().collect()
    ] == ["hot"]
    assert hot_key_predicate(df.filter(~is_hot_key), "key") is None
    fixed_partitions_conf = {
        "spark.sql.shuffle.partitions": "20",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, fixed_partitions_conf):
        counted_df = with_running_aggregates(
            df,
            ["key"],
            F.col("time"),
            {"before": RunningAggregate("1")},
            hot=is_hot_key,
        )
        by_partition = counted_df.groupBy(F.spark_partition_id())
        partition_stats = by_partition.agg(
            F.count("*").alias("rows"), F.max("before").alias("most")
        ).collect()
    assert max(stats.most for stats in partition_stats) == 99_999
    assert max(stats.rows for stats in partition_stats) < largest_share * 300_000


def test_lookup_join_uses_aqe_skew_join_between_aggregations_on_join_key(spark):
    df = skewed_rows(spark)
    joined_df = (
        lookup_join(df, df.groupBy("key").count(), "key")
        .groupBy("key")
        .agg(F.max(F.col("time") + F.col("count")))
    )
    low_skew_threshold_conf = {
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, low_skew_threshold_conf):
        assert "skew=true" in get_executed_plan(joined_df)


def test_salted_lookup_join_balances_partitions_without_aqe(spark):
    df = skewed_rows(spark)
    no_aqe_conf = {
        "spark.sql.shuffle.partitions": "20",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    hot_keys = heavy_keys(df, "key") | dict.fromkeys(map(str, range(500)), 40)
    with settings(spark, no_aqe_conf):
        joined_df = salted_lookup_join(
            df, df.groupBy("key").count(), "key", hot_keys, "time"
        )
        partition_sizes = [
            size
            for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert sum(partition_sizes) == 300_000 and max(partition_sizes) < 1.5 * 300_000 / 20


def test_lookup_join_never_broadcasts_left_side(spark):
    df = spark.range(10).toDF("key")
    lookup_df = spark.range(1000).selectExpr("id AS key", "id AS value")
    assert "BuildRight" in get_executed_plan(lookup_join(df, lookup_df, "key"))


def test_existing_id_lookup_does_not_shuffle_bucketed_table(
    spark, hostile_dir, tmp_path
):
    staged_df = Dataset(spark, hostile_dir).staged(TRANSACTIONS)
    merge_transactions(
        Warehouse(spark, str(tmp_path)).create(), staged_df.filter("day(file_dt) <= 10")
    )
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "7",
        },
    ):
        warehouse = Warehouse(spark, str(tmp_path), "bucketed_again").create()
        with pytest.raises(ValueError, match="number of buckets"):
            warehouse.create(id_buckets=5)
        plan = get_executed_plan(
            find_existing_ids(warehouse, staged_df.select("trans_id").distinct())
        )
        assert "Exchange" not in plan[: plan.index("Bucketed: true")] and not re.search(
            "Sort|fact_transactions", plan
        )
        merge_transactions(warehouse, staged_df)
    assert_same_rows(
        warehouse.read(TRANSACTION_FACT).drop("load_id"),
        Dataset(spark, hostile_dir).transactions,
    )


def test_monitor_prunes_partitions_to_batch_days(
    spark, hostile_dir, warehouse, monkeypatch
):
    staged_df = Dataset(spark, hostile_dir).staged(TRANSACTIONS)
    plans = []
    monkeypatch.setattr(
        monitors, "written", lambda df, _: plans.append(get_executed_plan(df)) or df
    )
    monitor = monitors.RejectionBurstMonitor(
        warehouse.create([monitors.REJECTION_BURSTS])
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        monitor.apply(staged_df.filter("date(trans_date) = '2024-03-10'"), "batch")
    assert re.search(
        r"fact_transactions.*PartitionFilters: \[[^\]]*2024-03-10", plans[0]
    )


def test_alerts_are_exploded_after_last_shuffle(
    spark, hostile_dir, warehouse, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        warehouse,
        "_insert",
        lambda table, df, overwrite: plans.append(get_executed_plan(df)),
    )
    write_report(
        warehouse,
        build_alert_counts(
            find_all_hits(Dataset(spark, hostile_dir).evidence), F.lit(None)
        ),
    )
    assert plans[0].index("Generate explode(sequence") < plans[0].index("Exchange")
    assert re.search(r"Join .*card_num.* Inner", plans[0])


@pytest.mark.parametrize(
    "query",
    [
        investigations.daily_alert_summary,
        investigations.rule_precision,
        reports.missing_report_days,
    ],
)
def test_staging_is_not_deduplicated_again(spark, hostile_dir, query):
    assert not any(
        "stg_transactions" in file for file in query(spark, hostile_dir).inputFiles()
    )
