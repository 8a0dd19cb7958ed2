from collections import Counter
from random import Random

import corpus_pipeline
from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    apply_random_edits,
    prose,
    with_conflicting_columns,
    write_corpus,
)
from tillwatch.session import written


def test_each_stage_changes_only_targeted_rows(spark, tmp_path):
    rng = Random(1)
    clean = [(i, prose(rng, 600), "abc"[i % 3]) for i in range(300)]
    clean += [(300, prose(rng, 30_000), None), (None, prose(rng, 100), "a")]
    question, body = prose(rng, 40), prose(rng, 100)
    low_quality = [(400 + i, " ### ".join(prose(rng, 300).split())) for i in range(10)]
    duplicates = [
        (500, clean[0][1]),
        (501, apply_random_edits(rng, clean[1][1], 3)),
        clean[2],
    ]
    contaminated = [(600, f"{prose(rng, 200)} {question}")]
    # The password is synthetic test data.
    secret = [(700, f"{body} password=x8Kq2LmZ")]
    redacted = [(700, f"{body} [assign]", None, None, len(body) + 9)]
    rows = clean + EDGE_CASE_ROWS + low_quality + duplicates + contaminated + secret
    labels = [(i, 1, 0) for i in range(0, 300, 2)] + [(400, 0, 0)]
    corpus_dir = write_corpus(tmp_path, labels=labels, benchmark=[(1, question)])

    docs = with_conflicting_columns(create_documents_df(spark, rows))
    expected_by_stage = [
        clean + duplicates + contaminated + secret,
        clean + contaminated + secret,
        clean + secret,
        clean + redacted,
    ]
    for (name, stage), expected in zip(corpus_pipeline.STAGES, expected_by_stage):
        docs = written(stage(spark, docs, corpus_dir), name)
        assert_same_rows(
            docs, with_conflicting_columns(create_documents_df(spark, expected))
        )

    mixed_df = corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir)
    assert mixed_df.columns == [*docs.columns, "epoch"]
    sampled_rows = mixed_df.collect()
    input_word_count = sum(len(row[1].split()) for row in expected_by_stage[-1])
    assert set(Counter((row.doc_id, row.epoch) for row in sampled_rows).values()) == {1}
    assert (
        abs(sum(len(row.text.split()) for row in sampled_rows) - 1.5 * input_word_count)
        < 1000
    )


def test_downstream_stages_handle_edge_case_rows(spark, tmp_path):
    docs = create_documents_df(spark, EDGE_CASE_ROWS)
    corpus_dir = write_corpus(tmp_path)
    assert_same_rows(corpus_pipeline.drop_contaminated(spark, docs, corpus_dir), docs)
    assert_same_rows(corpus_pipeline.redact_secrets(spark, docs, corpus_dir), docs)
    assert_same_rows(
        corpus_pipeline.mix_sources(spark, docs, corpus_dir)
        .filter("epoch = 0")
        .drop("epoch"),
        docs,
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
