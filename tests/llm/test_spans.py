"""Tests for PII and secret detection and redaction. All addresses, numbers and credentials are synthetic."""

import hashlib
import re
import string
import time
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    assert_no_python_udf_or_shuffle,
    create_documents_df,
    read_rows,
    with_conflicting_columns,
    write_corpus,
)
from tillwatch.llm import queries
from tillwatch.llm.pii import find_pii
from tillwatch.llm.secrets import RandomnessModel, find_secrets, build_training_samples
from tillwatch.llm.spans import SPANS_TYPE, redact


def extract_digits(match):
    return [int(char) for char in match[0] if char in string.digits]


def is_luhn_valid(digits):
    return (
        sum(digits[-1::-2])
        + sum(sum(divmod(2 * digit, 10)) for digit in digits[-2::-2])
    ) % 10 == 0


PII_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda m: all(float(octet) <= 255 for octet in m[0].split(".")),
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda m: 12 <= len(extract_digits(m)) <= 19
        and is_luhn_valid(extract_digits(m)),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda m: 9 <= len(extract_digits(m)) <= 15),
}
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        lambda m: len(m[2]) >= 6,
    ),
    "access": ("AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 20),
    "hex": ("[0-9a-f]+", lambda m: len(m[0]) >= 24),
}


def reference_span_report(doc_id, text, patterns):
    spans = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, is_valid)) in enumerate(patterns.items())
        if kind != "email" or "@" in (text or "")
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]
    counts = [sum(rank == i for _, rank, _ in spans) for i in range(len(patterns))]
    return (
        doc_id,
        *counts,
        hashlib.sha256(
            ",".join(span for *_, span in sorted(spans)).encode()
        ).hexdigest(),
    )


def make_fuzz_texts(fragments):
    rng = Random(1)
    return [
        (10_000 + i, "".join(rng.choices(fragments, k=rng.randint(1, 40))))
        for i in range(800)
    ]


def test_pii_findings_match_reference(spark, sample_dir, tmp_path):
    fragments = [
        *"@.+-_ ()\n😀éx0",
        "a@b.c",
        "1.2.",
        "255",
        "256",
        "+1 555",
        "4111 1111 1111 1111",
        "00000000000007",
    ]
    long_rows = [
        (1, "1 " * 50_000),
        (2, "a@b" + ".c" * 50_000),
        (3, "😀 1.2.3.4 " * 3000),
        (4, "+1" + "(" * 50_000),
    ]
    rows = [
        *read_rows(sample_dir, "documents")[:300],
        *EDGE_CASE_ROWS,
        *make_fuzz_texts(fragments),
        *long_rows,
    ]
    report = queries.personal_data_findings(
        spark, write_corpus(tmp_path, documents=rows)
    )
    assert_same_rows(
        report.drop("spans"),
        [reference_span_report(*row[:2], PII_PATTERNS) for row in rows],
    )
    assert_no_python_udf_or_shuffle(report)


def test_secret_findings_match_reference(spark, sample_dir, tmp_path):
    fragments = [
        *"=:\"' \n😀",
        "Token",
        "API_KEY=",
        "ſecret=",
        "passwd: ",
        "AKIA",
        "ABCD2345",
        "0123456789ab",
        "abc",
        "g",
    ]
    rows = [
        *read_rows(sample_dir, "documents")[:300],
        *EDGE_CASE_ROWS,
        *make_fuzz_texts(fragments),
        (1, "é token=abcdef " * 3000),
    ]
    report = queries.secret_findings(spark, write_corpus(tmp_path, documents=rows))
    assert_same_rows(
        report.drop("spans"),
        [reference_span_report(*row[:2], SECRET_PATTERNS) for row in rows],
    )
    assert_no_python_udf_or_shuffle(report)


def collect_pii_spans(spark, texts):
    rows = find_pii(create_documents_df(spark, list(enumerate(texts)))).collect()
    return {
        row.text: [
            (span.kind, row.text[span.start : span.end], span.score) for span in row.pii
        ]
        for row in rows
    }


def test_checksums_validate_matches_and_context_words_adjust_scores(spark):
    expected = {
        "pay DE89 3704 0044 0532 0130 00 NOW": [
            ("iban", "DE89 3704 0044 0532 0130 00", 0.8)
        ],
        "pay DE88 3704 0044 0532 0130 00 NOW": [],
        "IBAN GB82WEST12345698765432.": [("iban", "GB82WEST12345698765432", 1.0)],
        "so 4111111111111111": [("card", "4111111111111111", 0.65)],
        "my card: 4111111111111111": [("card", "4111111111111111", 1.0)],
        "4111111111111111 is the order": [("card", "4111111111111111", 0.4)],
        "my card: 4111111111111112": [],
        "SSN 123-45-6789": [("ssn", "123-45-6789", 0.85)],
        "serial 123-45-6789": [],
        "SSN 666-45-6789": [],
        "routing 123456780": [("routing_number", "123456780", 0.55)],
        "routing 123456781": [],
        "just 123456780": [],
        "call (555) 555-0100": [("local_phone", "(555) 555-0100", 0.65)],
        "call +1 (555) 555-0100": [("phone", "+1 (555) 555-0100", 0.95)],
        "at 2001:db8::8a2e:370:7334, 12:30:45": [
            ("ipv6", "2001:db8::8a2e:370:7334", 0.6)
        ],
    }
    assert collect_pii_spans(spark, expected) == expected


def test_redaction_merges_overlapping_spans_and_preserves_other_text(spark):
    expected = {
        "é a@b.org, 10.0.0.1@host.org!": "é [email], [email]!",
        "+4111111111119 ": "[phone] ",
        "clean": "clean",
        "\ufeff1.2.3.4\ufeff\ufffe 1.2.3.4\ufffe": "\ufeff[ip]\ufeff\ufffe [ip]\ufffe",
        "😀 1.2.3.4" * 600: "😀 [ip]" * 600,
        None: None,
    }
    pii_df = find_pii(create_documents_df(spark, list(enumerate(expected))))
    assert (
        dict(pii_df.select("text", redact(F.col("text"), F.col("pii"))).collect())
        == expected
    )


def reference_redaction(text, spans):
    redacted, cursor = "", 0
    for start, end, kind, _ in spans:
        redacted += f"{text[cursor:start]}[{kind}]" if start >= cursor else ""
        cursor = max(cursor, end)
    return redacted + text[cursor:]


def test_redaction_of_nested_adjacent_and_chained_spans_matches_reference(spark):
    rng, text = Random(3), "aé😀 \n" * 8
    starts_by_case = [
        sorted(rng.choices(range(30), k=rng.randint(0, 8))) for _ in range(300)
    ]
    cases = [
        [
            (start, start + rng.randint(1, 10), rng.choice("xyz"), 1.0)
            for start in starts
        ]
        for starts in starts_by_case
    ]
    df = spark.createDataFrame(
        [(text, spans) for spans in cases], f"text string, spans {SPANS_TYPE}"
    )
    redacted_df = df.select(redact(F.col("text"), F.col("spans")))
    assert [row[0] for row in redacted_df.collect()] == [
        reference_redaction(text, spans) for spans in cases
    ]


def test_redacting_a_long_log_is_not_quadratic(spark):
    log_df = spark.range(1).selectExpr(
        "repeat('é 1.2.3.4 sent a request\\n', 100000 + id) AS text",
        f"CAST(transform(sequence(id, 99999), i -> (25 * i + 2, 25 * i + 9, 'ip', 1D)) AS {SPANS_TYPE}) AS spans",
    )
    start_time = time.monotonic()
    redacted = log_df.select(redact(F.col("text"), F.col("spans"))).first()[0]
    assert time.monotonic() - start_time < 60
    assert redacted.splitlines() == ["é [ip] sent a request"] * 100_000


@pytest.fixture(scope="module")
def model(spark, sample_dir):
    return RandomnessModel.train(
        build_training_samples(queries.table(spark, sample_dir, "documents"))
    )


def test_randomness_model_distinguishes_unseen_keys_from_identifiers(spark, model):
    rng = Random(2)
    letters = string.ascii_letters
    digits = string.digits
    alphabets = [
        letters + digits,
        letters + digits + "+/",
        digits + "abcdef",
        letters[26:] + digits,
    ]
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(20, 44)))
        for alphabet in alphabets * 100
    ]
    identifiers = [
        name
        for obj in (F, spark, spark.range(1), spark.sparkContext, pytest, re)
        for name in dir(obj)
    ]
    identifiers = [name for name in identifiers if len(name) >= 16]
    identifiers += [
        "internationalization",
        "-" * 40,
        "a" * 30 + "z",
        "usr/local/share/applications",
        "2024-03-01_12-30-45",
    ]
    rows = [(int(text in keys), text) for text in keys + identifiers]
    secrets_df = find_secrets(create_documents_df(spark, rows), model).selectExpr(
        "*", "array_contains(secrets.kind, 'random') AS hit"
    )
    assert secrets_df.filter("doc_id = 1 AND hit").count() >= 0.97 * len(keys)
    assert (
        len(identifiers) > 100
        and [row.text for row in secrets_df.filter("doc_id = 0 AND hit").collect()]
        == []
    )


def test_handles_empty_input_null_samples_and_extra_columns(spark, model):
    empty_df = create_documents_df(spark, [])
    assert find_pii(empty_df).isEmpty()
    assert find_secrets(
        empty_df, RandomnessModel.train(build_training_samples(empty_df))
    ).isEmpty()
    invalid_samples = spark.sql(
        "VALUES ('abc', NULL), (NULL, true), ('', false) AS samples(token, is_random)"
    )
    assert not any(RandomnessModel.train(invalid_samples).log_ratios)

    docs = with_conflicting_columns(
        create_documents_df(spark, [(1, "a@b.org token=abcdef")])
    ).withColumn("pii", F.lit(0))
    row = find_secrets(find_pii(docs), model).first()
    assert (row.pii[0].kind, row.secrets[0].kind, row.score, row.words) == (
        "email",
        "assign",
        "mine",
        "mine",
    )
