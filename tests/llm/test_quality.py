import math
from collections import Counter
from random import Random

import pytest

from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_no_python_udf_or_shuffle,
    create_documents_df,
    apply_random_edits,
    prose,
    read_rows,
    spaced_words,
    with_conflicting_columns,
    write_corpus,
)
from tillwatch.llm import queries
from tillwatch.llm.quality import (
    LikelihoodRatioModel,
    evaluate_quality,
    filter_by_quality,
)


def reference_quality_metrics(doc_id, text):
    words = spaced_words(text, lower=False)
    lines = [line for line in (text or "").split("\n") if spaced_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_count = len(
        {
            start + n
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for n in range(3)
        }
    )
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 2 * repeated_count > len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_count,
        failed,
    )


def test_quality_metrics_match_reference(spark, tmp_path):
    rng, fragments = Random(1), [
        "a",
        "A",
        "b",
        "é",
        "😀",
        "#",
        "<",
        " ",
        " ",
        "\n",
        "\r",
        "\t",
        "\u00a0",
    ]
    rows = [
        (i, "".join(rng.choices(fragments, k=rng.randint(0, 400)))) for i in range(300)
    ]
    half_repeated = " ".join(map(str, [*range(15), *range(100, 130), *range(15)]))
    rows += [
        *EDGE_CASE_ROWS,
        (300, prose(rng, 60_000)),
        (301, "a b " * 30_000),
        (302, half_repeated),
        (303, "a a a"),
    ]
    quality_df = queries.quality_verdicts(spark, write_corpus(tmp_path, documents=rows))
    assert_same_rows(
        quality_df.drop("kept", "quality_score"),
        [reference_quality_metrics(*row) for row in rows],
    )
    assert quality_df.filter("kept = base_failed OR quality_score != 0").isEmpty()
    assert_no_python_udf_or_shuffle(quality_df)


def test_score_is_mean_multinomial_log_likelihood_ratio(spark):
    docs = create_documents_df(spark, [(1, "good good"), (2, "good bad"), (3, None)])
    model = LikelihoodRatioModel.fit(
        docs,
        create_documents_df(spark, [(1,), (1,), (None,)]),
        buckets=1024,
        prior=1 / 1024,
    )

    def log_ratio(target_count, raw_count):
        return math.log((target_count + raw_count / 6) / (3 + 1) / (raw_count / 6))

    expected = {
        1: (2 * log_ratio(2, 3) + log_ratio(1, 1)) / 3,
        2: (log_ratio(2, 3) + 2 * log_ratio(0, 1)) / 3,
        3: 0,
    }
    scores = dict(
        evaluate_quality(docs, model).select("doc_id", "quality_score").collect()
    )
    assert scores == pytest.approx(expected, abs=1e-4)
    at_threshold_df = evaluate_quality(docs, model, min_score=scores[1], min_words=1)
    assert [row.doc_id for row in at_threshold_df.collect() if row.kept] == [1]


def test_predicts_held_out_labels(spark, sample_dir):
    docs = queries.table(spark, sample_dir, "documents")
    model = LikelihoodRatioModel.fit(
        docs, queries.get_trusted_doc_ids(spark, sample_dir).filter("doc_id % 3 != 0")
    )
    held_out = {
        doc_id: quality
        for doc_id, quality, _ in read_rows(sample_dir, "labels")
        if doc_id % 3 == 0
    }
    predictions = [
        row
        for row in evaluate_quality(docs, model).collect()
        if row.doc_id in held_out and not row.base_failed
    ]
    confusion_matrix = Counter((held_out[row.doc_id], row.kept) for row in predictions)
    assert confusion_matrix[1, False] == 0 and confusion_matrix[1, True] > 50
    assert confusion_matrix[0, False] > 4 * confusion_matrix[0, True]


@pytest.mark.parametrize("edits", [0, 4])
def test_many_unlabelled_duplicates_pass_without_affecting_other_documents(
    spark, sample_dir, edits
):
    def get_passing_ids(rows):
        docs = create_documents_df(spark, rows)
        model = LikelihoodRatioModel.fit(
            docs, queries.get_trusted_doc_ids(spark, sample_dir)
        )
        return {
            row.doc_id
            for row in filter_by_quality(docs, model).select("doc_id").collect()
        }

    rng = Random(3)
    rows = read_rows(sample_dir, "documents")
    baseline_ids = get_passing_ids(rows)
    original = next(
        text
        for doc_id, text, *_ in rows
        if doc_id in baseline_ids and 180 < len(text.split()) < 220
    )
    duplicates = {
        -i: apply_random_edits(rng, original, edits) for i in range(1, len(rows) // 2)
    }
    assert get_passing_ids([*rows, *duplicates.items()]) == baseline_ids | set(
        duplicates
    )


def test_documents_sharing_a_footer_are_not_treated_as_duplicates(spark):
    rng = Random(4)
    footer = "\nThank you for reading this far, and do come back for more next week"
    high_quality = [
        (i, prose(rng, 600).replace(" w1 ", ". ") + footer) for i in range(200)
    ]
    low_quality = [
        (-i, prose(rng, 300).replace(" w1 ", ".").replace(" ", " ### ") + footer)
        for i in range(1, 9)
    ]
    docs = create_documents_df(spark, high_quality + low_quality)
    model = LikelihoodRatioModel.fit(
        docs, create_documents_df(spark, high_quality[::2])
    )
    assert_same_rows(
        filter_by_quality(docs, model).select("doc_id", "text"), high_quality
    )


def test_filter_preserves_input_columns_and_handles_empty_input(spark):
    valid_text = prose(Random(2), 80)
    docs = with_conflicting_columns(
        create_documents_df(
            spark,
            [
                (1, valid_text),
                (1, valid_text),
                (None, valid_text),
                (2, "short"),
                (3, None),
            ],
        )
    )
    model = LikelihoodRatioModel.fit(docs, docs)
    assert_same_rows(filter_by_quality(docs, model), docs.filter("length(text) > 5"))
    empty_df = docs.limit(0)
    assert filter_by_quality(
        empty_df, LikelihoodRatioModel.fit(empty_df, empty_df)
    ).isEmpty()
