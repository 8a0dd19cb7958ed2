"""Test on synthetic data that larger inputs get more tasks, avoid needless shuffles and give the same results."""

import uuid
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.helpers import (
    SKEW_HANDLING_CONF,
    march_datetime,
    bag,
    create_df,
    inbox,
    march_date,
    settings,
    write_dataset,
)
from tillwatch.fraud.evidence import build_card_holders, join_terminal_history
from tillwatch.fraud.rules import Thresholds, find_all_hits
from tillwatch.jobs import maintenance, merging, reporting
from tillwatch.jobs.loading import InboxLoad
from tillwatch.operators import screen
from tillwatch.operators.hops import find_hops_with_first_partner, find_partner_pairs
from tillwatch.operators.sizing import TASK_BYTES_SETTING
from tillwatch.operators.skew import HOT_KEY_ROWS_SETTING
from tillwatch.plans import estimates, investigations, reports, streams, upkeep
from tillwatch.plans.dataset import RUN_TIME, Dataset
from tillwatch.plans.facts import transactions_with_holder
from tillwatch.schemas import TRANSACTIONS
from tillwatch.session import written
from tillwatch.warehouse import facts, tables

NUM_ROWS = 20_000
NUM_CARDS = 500


@pytest.fixture(scope="module")
def bank_dir(tmp_path_factory):
    """Write 20 days of data in which cards mostly use one terminal. One card is a hot key, and a few IDs are resent."""

    def make_row(i, delay_days=0):
        day = 1 + i * 20 // NUM_ROWS
        card = 0 if i % 23 == 0 else i % NUM_CARDS
        timestamp = march_datetime("08:00", day) + timedelta(seconds=i % 1000)
        terminal = (card + (i % 397 == 0)) % 50
        values = (
            str(i),
            timestamp,
            f"K{card}",
            "PAYMENT",
            Decimal(i + delay_days),
            "SUCCESS",
            f"T{terminal}",
        )
        return (
            *values,
            march_date(day + delay_days),
            f"transactions_{day + delay_days:02}032024.txt",
        )

    return write_dataset(
        tmp_path_factory.mktemp("bank"),
        stg_transactions=[
            *map(make_row, range(NUM_ROWS)),
            *(make_row(i, 1) for i in range(0, NUM_ROWS, 101)),
        ],
        stg_terminals=[
            (
                f"T{i}",
                "POS",
                f"city {i % 5}",
                "street",
                march_date(day),
                f"terminals_{day:02}032024.xlsx",
            )
            for day in (1, 19, 20)
            for i in range(50 if day == 1 else 49)
        ],
        dim_cards=[(f"K{card}", f"A{card}") for card in range(NUM_CARDS)],
        dim_accounts=[(f"A{card}", None, f"C{card}") for card in range(NUM_CARDS)],
        dim_clients=[
            (f"C{card}", "Last", "First", None, None, f"P{card}")
            for card in range(NUM_CARDS)
        ],
    )


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write skewed data: a third of rows share a card and terminal, a sixth have no terminal, one ID has many duplicates."""

    def make_row(i, delay_days=0):
        day = 1 + i * 4 // NUM_ROWS
        card = 0 if i % 3 == 0 else i % NUM_CARDS
        terminal = None if i % 6 == 1 else f"T{(card + (i % 97 == 0)) % 50}"
        timestamp = march_datetime("08:00", day) + timedelta(
            seconds=i % 5000 // 20 * 100
        )
        values = (
            str(i),
            timestamp,
            f"K{card}",
            "PAYMENT",
            Decimal(i + delay_days),
            "SUCCESS",
            terminal,
        )
        return (
            *values,
            march_date(day + delay_days),
            f"transactions_{day + delay_days:02}032024.txt",
        )

    return write_dataset(
        tmp_path_factory.mktemp("crowded"),
        stg_transactions=[
            *(make_row(97, 1 + i % 9) for i in range(NUM_ROWS // 4)),
            *map(make_row, range(NUM_ROWS)),
        ],
        stg_terminals=[
            (
                f"T{i}",
                "POS",
                f"city {i // 2 % 5}",
                "street",
                march_date(day),
                f"terminals_{day:02}032024.xlsx",
            )
            for day in (1, 19, 20)
            for i in range(50)
            if day == 1 or i % 4 != 1
        ],
        dim_cards=[(f"K{card}", f"A{card}") for card in range(NUM_CARDS)],
        dim_accounts=[(f"A{card}", None, f"C{card}") for card in range(NUM_CARDS)],
        dim_clients=[
            (f"C{card}", "Last", "First", None, None, f"P{card}")
            for card in range(NUM_CARDS)
        ],
    )


@pytest.fixture(scope="module")
def travelling_dir(tmp_path_factory):
    """Write data dominated by one card that starts each day in another city, so nearly all its rows raise alerts.

    Some of the other cards have no holder.
    """

    def make_row(i):
        day = 1 + i * 4 // NUM_ROWS
        card = 0 if i % 4 else i % NUM_CARDS
        terminal = (card + (i % 5000 == 1 if card == 0 else i % 7 == 0)) % 50
        timestamp = march_datetime("08:00", day) + timedelta(
            seconds=i % 5000 // 50 * 30
        )
        values = (
            str(i),
            timestamp,
            f"K{card}",
            "PAYMENT",
            Decimal(i),
            "SUCCESS",
            f"T{terminal}",
        )
        return (*values, march_date(day), f"transactions_{day:02}032024.txt")

    return write_dataset(
        tmp_path_factory.mktemp("travelling"),
        stg_transactions=list(map(make_row, range(NUM_ROWS))),
        stg_terminals=[
            (
                f"T{i}",
                "POS",
                f"city {i % 5}",
                "street",
                march_date(1),
                "terminals_01032024.xlsx",
            )
            for i in range(50)
        ],
        dim_cards=[
            (f"K{card}", f"A{card}") for card in range(NUM_CARDS) if card % 3 != 1
        ],
        dim_accounts=[(f"A{card}", None, f"C{card}") for card in range(NUM_CARDS)],
        dim_clients=[
            (f"C{card}", "Last", "First", None, None, f"P{card}")
            for card in range(NUM_CARDS)
        ],
    )


@pytest.fixture(scope="module")
def uses(spark, bank_dir):
    df = Dataset(spark, bank_dir).transactions
    return written(
        df.selectExpr("trans_id", "card_num", "trans_date", "terminal AS city"), "uses"
    )


def large_table_conf(spark):
    """Return a context manager that treats the test tables as large and disables automatic broadcast joins."""
    task_bytes = 60_000 // max(4, spark.sparkContext.defaultParallelism)
    return settings(
        spark,
        {
            TASK_BYTES_SETTING: str(task_bytes),
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        },
    )


def run_with_stage_metrics(spark, action):
    """Run ``action`` and return its result along with the metrics of the stages it ran."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        result = action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return result, [
        status_store.lastStageAttempt(stage_id)
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    ]


def count_shuffled_rows(spark, action):
    with large_table_conf(spark):
        return sum(
            stage.shuffleWriteRecords()
            for stage in run_with_stage_metrics(spark, action)[1]
        )


def count_input_rows(spark, action):
    with large_table_conf(spark):
        return sum(
            stage.inputRecords() for stage in run_with_stage_metrics(spark, action)[1]
        )


def assert_parallelism_scales(spark, query, folder):
    expected = bag(query(spark, folder))
    with large_table_conf(spark):
        actual, stages = run_with_stage_metrics(
            spark, lambda: bag(query(spark, folder))
        )
    assert actual == expected
    max_tasks = max(
        stage.numTasks() for stage in stages if stage.shuffleReadRecords() >= NUM_ROWS
    )
    assert max_tasks > 2 * max(4, spark.sparkContext.defaultParallelism)


def assert_no_task_skew(spark, build_df, hot_rows=NUM_ROWS // 20):
    """Assert that ``build_df()`` returns the same rows under the large-table settings, without task skew.

    In stages that read over half of ``NUM_ROWS`` from a shuffle, each task must read under an eighth of ``NUM_ROWS``.
    """
    expected = bag(build_df())
    with large_table_conf(spark), settings(
        spark, {HOT_KEY_ROWS_SETTING: str(hot_rows)}
    ):
        actual, stages = run_with_stage_metrics(spark, lambda: bag(build_df()))
    assert expected and actual == expected
    status_store = spark.sparkContext._jsc.sc().statusStore()
    rows_per_task = []
    for stage in (
        stage for stage in stages if stage.shuffleReadRecords() > NUM_ROWS / 2
    ):
        tasks = status_store.taskList(
            stage.stageId(), stage.attemptId(), stage.numTasks()
        )
        task_metrics = (tasks.apply(i).taskMetrics() for i in range(tasks.size()))
        rows_per_task += [
            metrics.get().shuffleReadMetrics().recordsRead()
            for metrics in task_metrics
            if metrics.isDefined()
        ]
    assert 0 < max(rows_per_task) < NUM_ROWS / 8


@pytest.mark.parametrize("slicing", [{}, SKEW_HANDLING_CONF])
def test_city_hop_sweep_parallelism_scales_with_input(spark, bank_dir, slicing):
    with settings(spark, slicing):
        assert_parallelism_scales(spark, investigations.city_hop_sweep, bank_dir)


@pytest.mark.parametrize("most_words", [3, 1_000_000])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, most_words
):
    monkeypatch.setattr(screen, "MAX_BROADCAST_ROWS", most_words)
    df = spark.range(5000).selectExpr("string(nullif(id % 2500, 0)) AS key")
    keys_df = df.filter("key IS NULL OR key LIKE '%7'")
    bloom_filter = screen.KeyBloomFilter.of(keys_df, ["key"])
    candidates = bag(bloom_filter.possible(df))
    assert bag(keys_df) <= candidates and candidates + bag(
        bloom_filter.ruled_out(df)
    ) == bag(df)


def test_revising_one_card_does_not_shuffle_fact_table(spark, bank_dir):
    warehouse = Dataset(spark, bank_dir).full_warehouse()
    reporting.rebuild_report(warehouse, RUN_TIME)
    expected = bag(warehouse.read(tables.REPORT))
    fraud_inputs = reporting.read_fraud_inputs(warehouse)
    card_days_df = fraud_inputs.transactions.filter("card_num = 'K397'")
    shuffled_rows = count_shuffled_rows(
        spark,
        lambda: reporting.revise_report(
            warehouse, RUN_TIME, card_days_df, Thresholds(), fraud_inputs
        ),
    )
    assert expected and bag(warehouse.read(tables.REPORT)) == expected
    assert shuffled_rows < NUM_ROWS / 2


def test_revising_one_card_scans_fact_table_once(spark, bank_dir):
    warehouse = Dataset(spark, bank_dir).full_warehouse()
    fraud_inputs = reporting.read_fraud_inputs(warehouse)
    reporting.rebuild_report(warehouse, RUN_TIME, evidence=fraud_inputs)
    card_days_df = written(
        warehouse.read(tables.REPORT).selectExpr("'K397' AS card_num", "event_day"),
        "card-days",
    )
    input_rows = count_input_rows(
        spark,
        lambda: reporting.revise_report(
            warehouse, RUN_TIME, card_days_df, Thresholds(), fraud_inputs
        ),
    )
    assert input_rows < 2 * NUM_ROWS


def test_revised_report_matches_full_rebuild_on_dirty_data(spark, hostile_dir):
    warehouse = Dataset(spark, hostile_dir).full_warehouse()
    fraud_inputs = reporting.read_fraud_inputs(warehouse)
    reporting.rebuild_report(warehouse, RUN_TIME, evidence=fraud_inputs)
    expected = bag(warehouse.read(tables.REPORT))
    warehouse.replace(
        tables.REPORT, warehouse.read(tables.REPORT).dropDuplicates(["event_day"])
    )
    assert not fraud_inputs.transactions.filter(
        "card_num IS NULL OR event_day IS NULL"
    ).isEmpty()
    for card_days_df in (fraud_inputs.transactions, fraud_inputs.transactions.limit(0)):
        with settings(spark, SKEW_HANDLING_CONF):
            reporting.revise_report(
                warehouse, RUN_TIME, card_days_df, Thresholds(), fraud_inputs
            )
        assert bag(warehouse.read(tables.REPORT)) == expected


def test_anomaly_parallelism_scales_with_input(spark, bank_dir):
    assert_parallelism_scales(spark, estimates.card_day_anomalies, bank_dir)


def test_rollback_shuffles_only_changed_data(spark, bank_dir, monkeypatch):
    warehouse = upkeep._reported_warehouse(Dataset(spark, bank_dir), RUN_TIME)
    changes = []
    before = bag(warehouse.rows(tables.TRANSACTION_FACT))
    monkeypatch.setattr(upkeep, "_reported_warehouse", lambda *_: warehouse)
    shuffled_rows = count_shuffled_rows(
        spark, lambda: changes.extend(upkeep.roll_back_loads(spark, bank_dir).collect())
    )
    after = bag(warehouse.rows(tables.TRANSACTION_FACT))
    fact_changes = [
        row for row in changes if row.table_name == tables.TRANSACTION_FACT.name
    ]
    assert (
        sum(row.rows_removed for row in fact_changes)
        == (before - after).total()
        == 1000
    )
    assert sum(row.rows_added for row in fact_changes) == (after - before).total() == 10
    assert shuffled_rows < 2 * NUM_ROWS


def test_rollback_diffs_only_rewritten_data(spark, bank_dir, monkeypatch):
    warehouse = upkeep._reported_warehouse(Dataset(spark, bank_dir), RUN_TIME)
    monkeypatch.setattr(upkeep, "_reported_warehouse", lambda *_: warehouse)
    with large_table_conf(spark):
        changes_df, stages = run_with_stage_metrics(
            spark, lambda: upkeep.roll_back_loads(spark, bank_dir)
        )
    assert sum(stage.inputRecords() for stage in stages) < 5 * NUM_ROWS
    assert 0 < count_input_rows(spark, changes_df.collect) < NUM_ROWS / 4


def test_deletion_impact_parallelism_scales_with_input(spark, bank_dir):
    assert_parallelism_scales(spark, investigations.terminal_deletion_impact, bank_dir)


def test_streaming_fact_parallelism_scales_with_input(spark, bank_dir):
    assert_parallelism_scales(spark, streams.stream_transaction_fact, bank_dir)


def test_hot_card_does_not_cause_second_shuffle_of_other_cards(spark, uses):
    def collect_hops(is_hot):
        return find_hops_with_first_partner(
            uses, ["card_num"], timedelta(hours=1), hot=is_hot
        ).collect()

    actual = []
    assert (
        count_shuffled_rows(
            spark, lambda: actual.extend(collect_hops(F.col("card_num") == "K397"))
        )
        < 1.5 * NUM_ROWS
    )
    assert actual and bag(actual) == bag(collect_hops(None))


def test_large_merge_shuffles_mostly_ids(spark, bank_dir, warehouse):
    dataset = Dataset(spark, bank_dir)
    assert (
        count_shuffled_rows(
            spark,
            lambda: merging.merge_transactions(warehouse, dataset.staged(TRANSACTIONS)),
        )
        < 2.5 * NUM_ROWS
    )
    assert bag(warehouse.read(tables.TRANSACTION_FACT).drop("load_id")) == bag(
        dataset.transactions
    )


def test_large_merge_keeps_earliest_duplicate_on_dirty_data(
    spark, hostile_dir, warehouse
):
    dataset = Dataset(spark, hostile_dir)
    with settings(spark, {TASK_BYTES_SETTING: "4000"}):
        for batch_filter in ("day(file_dt) <= 10", "true"):
            merging.merge_transactions(
                warehouse, dataset.staged(TRANSACTIONS).filter(batch_filter)
            )
    assert bag(warehouse.read(tables.TRANSACTION_FACT).drop("load_id")) == bag(
        dataset.transactions
    )


def test_large_merge_is_idempotent_and_needs_few_scans(spark, bank_dir, warehouse):
    staged_df = Dataset(spark, bank_dir).staged(TRANSACTIONS)
    first_run_rows, rerun_rows = (
        count_input_rows(
            spark, lambda: merging.merge_transactions(warehouse, staged_df)
        )
        for _ in range(2)
    )
    assert first_run_rows < 4.5 * NUM_ROWS and rerun_rows < 4.5 * NUM_ROWS
    assert warehouse.read(tables.TRANSACTION_FACT).count() == NUM_ROWS


@pytest.mark.parametrize("sizing", [{}, {TASK_BYTES_SETTING: "100"}])
def test_merge_quarantines_null_ids_even_without_new_ids(spark, warehouse, sizing):
    def merge(*ids):
        rows = [
            (trans_id, march_datetime("10:00"), f"K{i}")
            for i, trans_id in enumerate(ids)
        ]
        staged_df = written(
            create_df(
                spark, rows, tables.STAGING_TABLES[TRANSACTIONS].columns
            ).coalesce(1),
            "staged",
        )
        with settings(spark, sizing):
            merging.merge_transactions(warehouse, staged_df)
        fact_df = warehouse.read(tables.TRANSACTION_FACT).select("trans_id", "card_num")
        return (
            sorted(bag(fact_df).elements()),
            warehouse.read(tables.MERGE_REJECTS).count(),
        )

    assert merge(None) == ([], 1)
    assert merge("a", "a", None, None) == ([("a", "K0")], 2)
    assert merge(None, "a") == ([("a", "K0")], 1)
    assert merge() == ([("a", "K0")], 0)
    assert merge(None, "a", "b") == ([("a", "K0"), ("b", "K2")], 1)


def test_large_file_is_staged_without_shuffling_rows(spark, warehouse):
    lines = [
        f"{i};2024-03-10 10:00:00;K1;PAYMENT;1.00;SUCCESS;T1" for i in range(NUM_ROWS)
    ]
    content = "\n".join([";".join(TRANSACTIONS.columns), *lines]).encode()
    load = InboxLoad.begin(
        warehouse, inbox(spark, {"office/transactions_10032024.txt": content}), "large"
    )
    assert count_shuffled_rows(spark, load.stage) < NUM_ROWS / 10
    assert load.staged(TRANSACTIONS).count() == NUM_ROWS


def test_city_hop_rule_parallelism_scales_with_input(spark, bank_dir):
    assert_parallelism_scales(spark, reports.rule_city_hop, bank_dir)


def test_only_duplicate_terminals_are_checked_for_conflicts(spark):
    df = spark.range(NUM_ROWS + 5).selectExpr(
        f"string(id % {NUM_ROWS}) AS terminal_id",
        "'POS' AS terminal_type",
        f"IF(id < {NUM_ROWS + 2}, 'a', 'b') AS terminal_city",
        "string(NULL) AS terminal_address",
        "DATE '2024-03-01' AS file_dt",
    )
    staged_df = written(df, "terminals")
    conflicts = []
    assert (
        count_shuffled_rows(
            spark,
            lambda: conflicts.extend(
                facts.get_conflicting_terminal_rows(staged_df).collect()
            ),
        )
        < 1.5 * NUM_ROWS
    )
    assert sorted((row.terminal_id, row.terminal_city) for row in conflicts) == [
        ("2", "b"),
        ("3", "b"),
        ("4", "b"),
    ]


def test_large_table_is_migrated_without_shuffle(spark, bank_dir, warehouse):
    table = tables.STAGING_TABLES[TRANSACTIONS]
    staged_df = Dataset(spark, bank_dir).staged(TRANSACTIONS)
    assert (
        count_shuffled_rows(
            spark, lambda: maintenance.migrate_warehouse(warehouse, {table: staged_df})
        )
        == 0
    )
    assert bag(warehouse.rows(table)) == bag(staged_df)


def test_pairing_skips_single_city_cards(spark, uses):
    max_gap, pairs = timedelta(hours=1), []
    assert (
        count_shuffled_rows(
            spark,
            lambda: pairs.extend(
                find_partner_pairs(uses, ["card_num"], max_gap).collect()
            ),
        )
        < NUM_ROWS
    )
    hops = find_hops_with_first_partner(uses, ["card_num"], max_gap, hot=None).collect()
    assert pairs and bag((pair.second_id,) for pair in pairs) == {
        (hop.trans_id,): hop.partners for hop in hops
    }


def test_guessing_rule_skips_card_days_without_rejections(spark, bank_dir):
    fraud_inputs = Dataset(spark, bank_dir).evidence
    # The document join, terminal join and city-hop rule each shuffle the fact table once. The guessing rule must not add a fourth.
    assert (
        count_shuffled_rows(spark, lambda: find_all_hits(fraud_inputs).collect())
        < 3.5 * NUM_ROWS
    )


def test_large_fact_table_gives_same_hits_on_dirty_data(spark, hostile_dir):
    fraud_inputs = Dataset(spark, hostile_dir).evidence
    expected = find_all_hits(fraud_inputs).collect()
    assert any(hit.rule_name == "guessing" for hit in expected)
    with settings(spark, {TASK_BYTES_SETTING: "4000"}):
        assert bag(find_all_hits(fraud_inputs)) == bag(expected)


@pytest.mark.parametrize("hot_rows", [1000, 3000])
def test_deletion_impact_has_no_task_skew(spark, crowded_dir, hot_rows):
    assert_no_task_skew(
        spark,
        lambda: investigations.terminal_deletion_impact(spark, crowded_dir),
        hot_rows,
    )


def test_large_terminal_history_has_no_task_skew(spark):
    df = spark.range(NUM_ROWS).selectExpr(
        "string(id DIV 10) AS terminal_id",
        "'POS' AS terminal_type",
        "'a' AS terminal_city",
        "sha1(string(id DIV 2)) AS terminal_address",
        "date_add(DATE '2024-03-01', int(id % 10)) AS file_dt",
    )
    staged_df = written(df, "terminals")
    assert_no_task_skew(spark, lambda: facts.build_terminal_history(staged_df))


@pytest.mark.parametrize("hot_rows", ["2", "30", "50000"])
def test_large_terminal_join_gives_same_rows_on_dirty_data(
    spark, hostile_dir, hot_rows
):
    def collect_joined_rows():
        dataset = Dataset(spark, hostile_dir)
        return bag(
            join_terminal_history(dataset.transactions, dataset.terminal_history)
        )

    expected = collect_joined_rows()
    with large_table_conf(spark), settings(
        spark, {TASK_BYTES_SETTING: "1000", HOT_KEY_ROWS_SETTING: hot_rows}
    ):
        assert collect_joined_rows() == expected


def test_broadcast_terminal_history_avoids_shuffle(spark, bank_dir):
    fraud_inputs = Dataset(spark, bank_dir).evidence

    def run_join():
        with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
            join_terminal_history(
                fraud_inputs.transactions, fraud_inputs.terminal_history
            ).collect()

    assert count_shuffled_rows(spark, run_join) == 0


@pytest.mark.parametrize("hot_rows", [1000, 3000])
def test_city_hop_rule_has_no_task_skew(spark, crowded_dir, hot_rows):
    assert_no_task_skew(
        spark, lambda: reports.rule_city_hop(spark, crowded_dir), hot_rows
    )


@pytest.mark.parametrize(
    "query",
    [reports.rule_city_hop, investigations.city_hop_sweep, transactions_with_holder],
)
def test_holder_join_has_no_task_skew_with_hot_card(spark, travelling_dir, query):
    assert_no_task_skew(spark, lambda: query(spark, travelling_dir))


def test_highly_compressible_snapshots_cause_no_task_skew(spark):
    df = spark.range(NUM_ROWS, numPartitions=1).selectExpr(
        "string(id DIV 100) AS terminal_id",
        "'POS' AS terminal_type",
        "string(id DIV 50 % 2) AS terminal_city",
        "'street' AS terminal_address",
        "date_add(DATE '2024-03-01', int(id % 100)) AS file_dt",
    )
    staged_df = written(df, "terminals")
    assert_no_task_skew(spark, lambda: facts.build_terminal_history(staged_df))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_build_card_holders_has_no_task_skew(spark, tmp_path, how):
    """One account has a third of the cards. Many other accounts are missing or have a null client key."""
    folder = write_dataset(
        tmp_path,
        dim_cards=[
            (f"K{card}", f"A{card if card % 3 else 0}") for card in range(NUM_ROWS)
        ],
        dim_accounts=[
            (f"A{card}", None, None if card % 2 else f"C{card}")
            for card in range(NUM_ROWS)
            if card % 10 != 4
        ],
        dim_clients=[
            (f"C{card}", "Last", "First", None, None, f"P{card}")
            for card in range(NUM_ROWS // 2)
        ],
    )
    assert_no_task_skew(
        spark, lambda: build_card_holders(Dataset(spark, folder).dimensions, how)
    )
