from collections import Counter, defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, settings
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    spaced_words,
    with_conflicting_columns,
    write_corpus,
)
from tillwatch.llm import mixing, queries
from tillwatch.llm.mixing import (
    allocate_targets,
    apply_mix,
    plan_mix,
    compute_source_sizes,
)


def mix_sources(docs, targets_df, seed=0):
    return apply_mix(docs, plan_mix(docs, targets_df, seed))


def reference_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    shares = {
        source: (5, 2, 1)[index % 3] for index, source in enumerate(sorted_sources)
    }
    targets, remaining_budget = {}, 1.5 * sum(sizes.values())
    while capped_sources := [
        source
        for source in shares
        if remaining_budget * shares[source] / sum(shares.values()) > 2 * sizes[source]
    ]:
        for source in capped_sources:
            targets[source] = 2 * sizes[source]
            remaining_budget -= targets[source]
            del shares[source]
    return targets | {
        source: remaining_budget * share / sum(shares.values())
        for source, share in shares.items()
    }


def test_sampled_source_sizes_are_within_half_a_document_of_targets(spark, tmp_path):
    rng = Random(1)
    sources = [
        "b",
        "B",
        "a",
        "é",
        "",
        "\U0001f600",
        "～",
        "hot",
        "hot",
        "hot",
        "hot",
        None,
    ]
    rows = [
        (doc_id, "w # " * rng.randint(0, 50), rng.choice(sources))
        for doc_id in range(1500)
    ]
    rows += [(*row, None) for row in EDGE_CASE_ROWS] + [
        (2000, None, "wordless"),
        (2001, "w " * 200, "single"),
    ]
    sizes, max_doc_sizes = Counter(), Counter()
    for _, text, source in rows:
        sizes[source] += len(spaced_words(text))
        max_doc_sizes[source] = max(max_doc_sizes[source], len(spaced_words(text)))

    mixed_rows = queries.source_mix(
        spark, write_corpus(tmp_path, documents=rows)
    ).collect()
    assert_same_rows(
        [row[:3] for row in mixed_rows],
        [
            (doc_id, len(spaced_words(text)), sizes[source])
            for doc_id, text, source in rows
        ],
    )
    assert {row.source: row.target for row in mixed_rows} == pytest.approx(
        reference_targets(sizes)
    )
    rows_by_source = defaultdict(list)
    for row in mixed_rows:
        rows_by_source[row.source].append(row)
    for source, source_rows in rows_by_source.items():
        assert (
            abs(sum(row.taken for row in source_rows) - source_rows[0].target)
            <= max_doc_sizes[source] / 2
        )
        assert max(row.copies for row in source_rows) <= min(
            2, min(row.copies for row in source_rows) + 1
        )


@pytest.fixture(scope="module")
def weighted(spark):
    return spark.range(6000).selectExpr(
        "id AS doc_id",
        "'s' AS source",
        "id % 7 + 1 AS size",
        "array(4D, 1D, NULL)[id % 3] AS weight",
    )


def test_takes_full_epochs_then_samples_remainder_by_weight(weighted):
    targets_df = compute_source_sizes(weighted).withColumn(
        "target", 1.1 * F.col("source_size")
    )
    copy_counts = Counter(
        map(
            tuple,
            mix_sources(weighted, targets_df).select("weight", "copies").collect(),
        )
    )
    assert set(copy_counts) == {(4, 1), (4, 2), (1, 1), (1, 2), (None, 1)}
    assert 2.8 < copy_counts[4, 2] / copy_counts[1, 2] < 4.8


def test_sample_depends_on_seed_but_not_partitioning(weighted, monkeypatch):
    targets_df = compute_source_sizes(weighted).withColumn(
        "target", 0.4 * F.col("source_size")
    )
    baseline_rows = (
        mix_sources(weighted, targets_df)
        .select("doc_id", "copies", F.lit("mine"))
        .collect()
    )
    monkeypatch.setattr(mixing, "_WORDS_FOR_ONE_RANGE", 0.1)
    repartitioned_mix_df = mix_sources(
        with_conflicting_columns(weighted).repartition(7), targets_df
    )
    assert_same_rows(
        repartitioned_mix_df.select("doc_id", "copies", "plan"), baseline_rows
    )
    assert set(
        mix_sources(weighted, targets_df, seed=1)
        .select("doc_id", "copies", F.lit("mine"))
        .collect()
    ) != set(baseline_rows)


def test_assigns_shares_round_robin_across_partitions(spark):
    sources_df = spark.range(5000).selectExpr(
        "IF(id > 0, concat('host', id), NULL) AS source", "'mine' AS part"
    )
    partition_conf = {
        "spark.sql.shuffle.partitions": "7",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, partition_conf):
        shares_df = mixing.with_cycled_shares(sources_df, (5, 2, 1))
    sorted_sources = [*sorted(f"host{index}" for index in range(1, 5000)), None]
    assert_same_rows(
        shares_df,
        [
            (source, "mine", (5.0, 2.0, 1.0)[index % 3])
            for index, source in enumerate(sorted_sources)
        ],
    )
    assert len(shares_df.inputFiles()) == 7


def test_budget_exceeding_source_caps_is_left_unallocated(spark):
    sources_df = spark.sql(
        "VALUES ('a', 10L, 1D), ('b', 30L, 9D), ('c', 5L, NULL) AS sources(source, source_size, share)"
    )
    assert dict(
        allocate_targets(sources_df, 9, 2).select("source", "target").collect()
    ) == {"a": 20, "b": 60, "c": 0}


def test_source_mix_handles_empty_input(spark, tmp_path):
    assert queries.source_mix(spark, write_corpus(tmp_path)).isEmpty()
