from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.helpers import assert_matches_sql, assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    connect_duckdb,
    create_documents_df,
    apply_random_edits,
    prose,
    spaced_words,
    with_conflicting_columns,
)
from tillwatch.llm import jaccard, queries, queries_sql
from tillwatch.llm.count_tree import CountTree, build_count_vectors
from tillwatch.llm.jaccard import JaccardJoin


def brute_force_clusters(rows, width, percent):
    tokenized = [spaced_words(text) for _, text in rows]
    shingle_sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, 1))
            if words
        }
        for words in tokenized
    ]
    clusters = [{index} for index in range(len(rows))]
    degrees = [0] * len(rows)
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            degrees[a] += 1
            degrees[b] += 1
            if clusters[a] is not clusters[b]:
                clusters[a] |= clusters[b]
                for member in clusters[a]:
                    clusters[member] = clusters[a]
    min_ids = [
        min({rows[member][0] for member in cluster} - {None}, default=None)
        for cluster in clusters
    ]
    return [
        (row[0], len(shingles), component, degree)
        for row, shingles, component, degree in zip(
            rows, shingle_sets, min_ids, degrees
        )
    ]


def make_edge_case_corpus():
    """Build a corpus of near-duplicate edge cases.

    Includes variants of short and long texts, a chain of successive edits, shared boilerplate, a dense cluster
    and pairs exactly at the similarity thresholds.
    """
    rng, texts = Random(1), []
    for size in [1, 3, 4, 5, 8, 20, 40, 66, 130, 260, 1000]:
        original = prose(rng, size)
        texts += [
            apply_random_edits(rng, original, rng.randint(0, 1 + size // 30))
            for _ in range(12)
        ]
    cluster_text, chain_text, boilerplate = (
        prose(rng, 90),
        prose(rng, 120),
        prose(rng, 70),
    )
    texts += [
        apply_random_edits(rng, cluster_text, rng.randint(0, 4)) for _ in range(250)
    ] + [cluster_text.upper()] * 30
    texts += [chain_text := apply_random_edits(rng, chain_text, 2) for _ in range(60)]
    texts += [f"{prose(rng, rng.randint(0, 15))} {boilerplate}" for _ in range(80)]
    texts += [
        " ".join(f"n{index}" for index in range(size)) for size in (19, 20, 23, 24)
    ]
    texts += [
        (long_text := prose(rng, 30_000)),
        apply_random_edits(rng, long_text, 300),
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS, (None, cluster_text)]


@pytest.mark.parametrize(
    ("width", "percent", "block_shingles"),
    [(4, 85, 1 << 19), (5, 80, 8000), (1, 50, 30_000)],
)
def test_clusters_match_brute_force(spark, width, percent, block_shingles):
    rows = make_edge_case_corpus()
    clusters_df = JaccardJoin(width, percent / 100, block_shingles).groups(
        with_conflicting_columns(create_documents_df(spark, rows))
    )
    assert_same_rows(clusters_df, brute_force_clusters(rows, width, percent))


@pytest.fixture
def seats_taken(monkeypatch):
    """Record how many texts each ``_search`` call assigns to its comparison tiles."""
    counts, original_search = [], jaccard._search
    monkeypatch.setattr(
        jaccard,
        "_search",
        lambda *args: counts.append(args[-1].count()) or original_search(*args),
    )
    return counts


def make_dense_cluster_corpus(words, edits):
    """Build 600 distinct near-duplicates of a text, a few more near the threshold, and a diverging chain of edits."""
    rng = Random(4)
    chain_text = original = prose(rng, words)
    texts = [original, original] + [
        f"{apply_random_edits(rng, original, edits)} copy{index}"
        for index in range(600)
    ]
    texts += [apply_random_edits(rng, original, words // 30) for _ in range(8)]
    texts += [
        chain_text := apply_random_edits(rng, chain_text, words // 60) for _ in range(8)
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_counts_edges_in_dense_cluster_without_all_pairs_comparison(spark, seats_taken):
    rows = make_dense_cluster_corpus(words=240, edits=1)
    assert_same_rows(
        JaccardJoin(4, 0.85, 8000).groups(create_documents_df(spark, rows)),
        brute_force_clusters(rows, 4, 85),
    )
    assert sum(seats_taken) < 10 * len(rows)


def test_deduplicates_loose_cluster_without_all_pairs_comparison(spark, seats_taken):
    rows = make_dense_cluster_corpus(words=120, edits=2)
    expected_ids = {
        (component,) for _, _, component, _ in brute_force_clusters(rows, 5, 80)
    }
    assert_same_rows(
        JaccardJoin(5, 0.8, 8000)
        .deduplicate(create_documents_df(spark, rows))
        .select("doc_id"),
        list(expected_ids),
    )
    assert sum(seats_taken) < 10 * len(rows)


def test_near_duplicate_report_matches_sql(spark, sample_dir):
    report_df = queries.near_duplicate_groups(spark, sample_dir)
    assert (
        assert_matches_sql(
            report_df, connect_duckdb(sample_dir), queries_sql.NEAR_DUPLICATE_GROUPS
        )
        > 0
    )


def test_deduplicate_keeps_one_row_per_cluster(spark):
    text = prose(Random(2), 200)
    expected = [
        (1, f"{text} more"),
        (5, "alone"),
        (5, "another text"),
        (6, None),
        (7, ""),
        (None, "nameless"),
    ]
    docs = with_conflicting_columns(
        create_documents_df(
            spark, [*expected, (2, text), (None, text), (5, "alone"), (8, "ALONE")]
        )
    )
    assert_same_rows(
        JaccardJoin().deduplicate(docs),
        with_conflicting_columns(create_documents_df(spark, expected)),
    )


def test_deduplicate_handles_empty_input(spark):
    assert JaccardJoin().deduplicate(create_documents_df(spark, [])).isEmpty()


def test_count_tree_prunes_unrelated_sets_and_keeps_similar_ones():
    shingle_sets = list(
        np.random.default_rng(3).integers(0, 1 << 63, (300, 100), np.uint64)
    )
    shingle_sets += [shingles[:85] for shingles in shingle_sets[:50]]
    vectors = build_count_vectors(shingle_sets)
    indices = np.arange(len(shingle_sets))
    candidates = CountTree.build(vectors, indices).search(
        indices, vectors, vectors.sum(axis=1), Fraction(85, 100)
    )
    assert {(query, match) for query, matches in candidates for match in matches} == {
        (n, n + 300) for n in range(50)
    }
