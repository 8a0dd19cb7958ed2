import math
import zlib
from collections import Counter
from random import Random

import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    prose,
    read_rows,
    spaced_words,
    with_conflicting_columns,
    write_corpus,
)
from tillwatch.llm import queries
from tillwatch.llm.maxent import ModelConfig, MaxEntModel

SMALL_CONFIG = ModelConfig(width=8, spellings=8, feature_rows=4096)


def collect_sorted_values(rows):
    """Sort the rows and flatten them into a list of numbers, replacing null ids with -1."""
    sorted_rows = sorted(
        [-1 if value is None else float(value) for value in row] for row in rows
    )
    return [value for row in sorted_rows for value in row]


def test_unigram_baseline_matches_reference_and_model_outperforms_it(
    spark, sample_dir, tmp_path
):
    rows = (
        [row[:2] for row in read_rows(sample_dir, "documents")]
        + EDGE_CASE_ROWS
        + [(9100, prose(Random(1), 150_000))]
    )
    tokenized_docs = [
        (
            doc_id,
            doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 1,
            [*spaced_words(text), " end"],
        )
        for doc_id, text in rows
    ]
    counts = Counter(
        token
        for _, held_out, tokens in tokenized_docs
        if not held_out
        for token in tokens
    )
    total = counts.total()
    smoothed_total = total + 0.5 * (len(counts) + 1)
    expected = [
        (doc_id, held_out, len(tokens), sum(token in counts for token in tokens), total)
        + (sum(math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens),)
        for doc_id, held_out, tokens in tokenized_docs
    ]
    scored_rows = queries.language_model_scores(
        spark, write_corpus(tmp_path, documents=rows)
    ).collect()
    assert collect_sorted_values(row[:6] for row in scored_rows) == pytest.approx(
        collect_sorted_values(expected), rel=1e-9
    )
    assert all(-math.inf < row.score < 0 for row in scored_rows)
    held_out = [row for row in scored_rows if row.held_out]
    assert sum(row.score for row in held_out) > 0.95 * sum(
        row.base_score for row in held_out
    )


def test_skip_gram_feature_captures_dependency_missed_by_bigrams(spark):
    def generate_text(rng):
        return " ".join(
            f"open{n} filler{rng.randrange(20)} close{n}"
            for n in rng.choices(range(20), k=50)
        )

    docs = create_documents_df(
        spark, [(doc_id, generate_text(Random(doc_id))) for doc_id in range(1200)]
    ).coalesce(2)

    def compute_held_out_score(*templates):
        config = ModelConfig(
            width=8, spellings=2, feature_rows=4096, templates=templates
        )
        model = MaxEntModel.train(docs.filter("doc_id >= 100"), config)
        return (
            model.score(docs.filter("doc_id < 100"))
            .selectExpr("sum(score) / (100 * 50)")
            .first()[0]
        )

    assert compute_held_out_score((1,), (2,)) - compute_held_out_score(
        (1,)
    ) > 0.8 * math.log10(20)


def test_scores_are_independent_of_broadcast_vocabulary_size(spark):
    rng = Random(2)
    docs = with_conflicting_columns(
        create_documents_df(spark, [(doc_id, prose(rng, 200)) for doc_id in range(100)])
    )
    models = [
        MaxEntModel.train(
            docs.filter("doc_id < 80"), SMALL_CONFIG, broadcast_words=limit
        )
        for limit in (200, 10_000)
    ]
    assert len(models[0].lexicon.value[0]) <= 200 < len(models[1].lexicon.value[0])
    small_broadcast_scores, large_broadcast_scores = (
        collect_sorted_values(model.score(docs).collect()) for model in models
    )
    assert small_broadcast_scores == pytest.approx(large_broadcast_scores, rel=1e-6)


def test_text_probabilities_sum_to_one(spark):
    config = ModelConfig(width=2, spellings=1, feature_rows=64)
    model = MaxEntModel.train(
        create_documents_df(
            spark, [(doc_id, "a" * (doc_id % 8 == 0)) for doc_id in range(400)]
        ),
        config,
    )
    texts = [
        " ".join("a" if bit == "0" else "unseen" for bit in bin(number)[3:])
        for number in range(1, 256)
    ]
    scores = model.score(create_documents_df(spark, list(enumerate(texts)))).collect()
    assert sum(10**row.score for row in scores) == pytest.approx(1, abs=1e-4)


def test_train_and_score_handle_empty_input(spark):
    empty_df = create_documents_df(spark, [])
    model = MaxEntModel.train(empty_df, SMALL_CONFIG)
    row = model.score(create_documents_df(spark, [(1, "two words")])).first()
    assert row[:4] == (1, 3, 0, pytest.approx(0)) and -math.inf < row.score < 0
    assert model.score(empty_df).isEmpty()
