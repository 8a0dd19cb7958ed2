import pickle
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import assert_matches_sql, assert_same_rows, create_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    TABLES,
    connect_duckdb,
    create_documents_df,
    plain_words,
    prose,
    with_conflicting_columns,
)
from tillwatch.llm import decontamination, queries, queries_sql
from tillwatch.llm.decontamination import (
    find_overlap,
    remove_contaminated_documents,
    remove_contaminated_spans,
)
from tillwatch.llm.words import hash_windows


def reference_overlap(text, items):
    words = plain_words(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = plain_words(item)
        width = min(13, len(item))
        ngrams = {
            tuple(item[start : start + width])
            for start in range(len(item) - width + 1)
            if width
        }
        for start in range(len(words)):
            if tuple(words[start : start + width]) in ngrams:
                matched_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        ",".join(sorted(map(str, matched_ids - {None}))),
    )


def test_overlap_report_matches_sql(spark, sample_dir):
    report_df = queries.benchmark_overlap(spark, sample_dir)
    assert (
        assert_matches_sql(
            report_df, connect_duckdb(sample_dir), queries_sql.BENCHMARK_OVERLAP
        )
        > 0
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 400])
def test_overlap_matches_reference_regardless_of_block_size(spark, block_bytes):
    rng = Random(1)
    items = [
        (item_id, prose(rng, size, 30))
        for item_id, size in enumerate([1, 2, 3, 5, 12, 13, 14, 30, 30, 40, 60])
    ]
    items += [
        (11, None),
        (12, "?!"),
        (None, "without an"),
        (100, items[9][1]),
        items[8],
        (13, "twice the"),
    ]
    passages = [text for _, text in items if text]
    rows = [*EDGE_CASE_ROWS, (1000, prose(rng, 50_000, 30))]
    for index in range(200):
        passage = rng.choice(passages).upper().split()[rng.randint(0, 2) :]
        rows.append(
            (
                index,
                f"{prose(rng, rng.randint(0, 9))} {', '.join(passage)} {rng.choice(passages)}",
            )
        )
    docs = create_documents_df(spark, rows)
    benchmark_df = create_df(spark, items, TABLES["benchmark"])
    overlap_df = find_overlap(docs, benchmark_df, block_bytes=block_bytes).selectExpr(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        "array_join(overlap.item_ids, ',')",
    )
    assert_same_rows(
        overlap_df, [(doc_id, *reference_overlap(text, items)) for doc_id, text in rows]
    )


def build_ngram_index(texts):
    items = {
        "item_id": [str(item_id) for item_id in range(len(texts))],
        "text": [text.encode() for text in texts],
    }
    return decontamination._NgramIndex.of(pa.table(items), 13)


def scan_texts(ngram_index, texts):
    overlaps = ngram_index.scan([text.encode() for text in texts], [None] * len(texts))
    return [
        (overlap["n_words"], overlap["n_hit"], ",".join(overlap["item_ids"]))
        for overlap in overlaps
    ]


def test_hash_collisions_do_not_cause_false_matches(monkeypatch):
    monkeypatch.setattr(
        decontamination,
        "hash_windows",
        lambda *args: hash_windows(*args) % np.uint64(3),
    )
    rng = Random(2)
    items = [prose(rng, size, 6) for size in (0, 2, 3, 4, 13, 20, 40)]
    texts = [f"{prose(rng, 20, 6)} {rng.choice(items)[3:]}" for _ in range(50)]
    assert scan_texts(build_ngram_index(items), texts) == [
        reference_overlap(text, enumerate(items)) for text in texts
    ]


def test_broadcast_index_size_is_a_small_multiple_of_benchmark_size():
    rng = Random(3)
    items = [prose(rng, 150) for _ in range(3000)]
    ngram_index = build_ngram_index(items)
    assert len(pickle.dumps(tuple(ngram_index))) < 6 * sum(map(len, items))
    assert scan_texts(ngram_index, items[::299]) == [
        (150, 150, str(item_id)) for item_id in range(0, 3000, 299)
    ]


def test_removes_contaminated_documents_and_spans(spark):
    benchmark_df = create_df(spark, [(1, "Quel âge")], TABLES["benchmark"])
    rows = [
        (1, "Été: quel, âge? Quel âge"),
        (2, "quel âge" + " x" * 38),
        (3, "quel âge" + " x" * 39),
    ]
    rows += [(4, None), (5, "")]
    docs = with_conflicting_columns(create_documents_df(spark, rows))
    assert_same_rows(
        remove_contaminated_documents(docs, benchmark_df), docs.filter("doc_id > 2")
    )
    cleaned_rows = [(1, "Été: "), (2, " x" * 38), (3, " x" * 39), (4, None), (5, "")]
    assert_same_rows(
        remove_contaminated_spans(docs, benchmark_df),
        with_conflicting_columns(create_documents_df(spark, cleaned_rows)),
    )
    assert_same_rows(remove_contaminated_documents(docs, benchmark_df.limit(0)), docs)
    assert remove_contaminated_spans(docs.limit(0), benchmark_df).isEmpty()
