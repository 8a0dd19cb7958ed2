import re
from random import Random

from tests.helpers import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    plain_words,
    read_rows,
    with_conflicting_columns,
    write_corpus,
)
from tillwatch.llm import queries
from tillwatch.llm.license_rules import RULES, parse_rule_tier
from tillwatch.llm.licenses import find_licenses

PHRASES = {
    "cc-by": ["cc", "by"],
    "gpl": ["general", "public", "license"],
    "reserved": ["all", "rights", "reserved"],
}


def reference_license_summary(doc_id, text):
    words = plain_words(text)
    matches = [
        (i, label)
        for i in range(len(words))
        for label, phrase in PHRASES.items()
        if words[i : i + len(phrase)] == phrase
    ]
    positions = [position for position, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        doc_id,
        len(words),
        len(matches),
        min(positions, default=None),
        max(positions, default=None),
        ",".join(labels),
    )


def test_key_phrase_detection_matches_reference(spark, sample_dir, tmp_path):
    rng = Random(1)
    fragments = [
        *"-  _\né",
        "CC",
        "by",
        "General Public ",
        "licence",
        "License",
        "all rights ",
        "reserved",
    ]
    rows = (
        [row[:2] for row in read_rows(sample_dir, "documents")[:300]]
        + EDGE_CASE_ROWS
        + [(9100, "CC BY-SA " * 20_000)]
    )
    rows += [
        (10_000 + index, "".join(rng.choices(fragments, k=60))) for index in range(300)
    ]
    report = queries.license_findings(
        spark, write_corpus(tmp_path, documents=rows)
    ).collect()
    assert_same_rows(
        [row[:6] for row in report], [reference_license_summary(*row) for row in rows]
    )
    for row in report:
        assert set(row.base_labels.split(",")) - {""} <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and (row.score > 0) == bool(row.labels)


def labels(spark, texts, rules=RULES):
    results = find_licenses(
        with_conflicting_columns(create_documents_df(spark, list(enumerate(texts)))),
        rules,
    ).collect()
    assert all(row.score == "mine" for row in results)
    return {
        row.text: [
            detection.label
            for detection in row.licenses.detections
            if not detection.pinned
        ]
        for row in results
    }


def test_selects_most_specific_rule(spark):
    gpl_notice = "GNU General Public License as published by the Free Software Foundation; either version 2"
    bsd_notice = "Redistribution and use in source and binary forms, with or without modification, are permitted."
    expected = {
        "Licensed under the Apache Licence, Version 2.0": ["apache-2.0"],
        "SPDX-License-Identifier: MIT": ["mit"],
        "Er kam mit dem Zug.": [],
        "the GNU Lesser General Public License": ["lgpl"],
        "the GNU Lesser General Public License, version 3": ["lgpl-3.0"],
        "GNU Affero General Public License v3.0": ["agpl-3.0"],
        gpl_notice: ["gpl-2.0-or-later"],
        "CC BY-NC-SA 4.0, or GPLv3": ["cc-by-nc-sa", "gpl-3.0"],
        "Creative Commons Attribution-NonCommercial-NoDerivatives 4.0": ["cc-by-nc-nd"],
        "https://creativecommons.org/licenses/by-sa/4.0/": ["cc-by-sa"],
        "Copyright (c) 2020. Tous droits réservés.": ["copyright", "reserved"],
        "This is not licensed under the MIT License.": [],
        bsd_notice: ["bsd-2-clause"],
        f"{bsd_notice} No name may be used to endorse or promote products.": [
            "bsd-3-clause"
        ],
    }
    assert labels(spark, expected) == expected


def test_resolves_overlapping_matches_by_priority_containment_and_tie_break(spark):
    rules = parse_rule_tier(
        "inner <b>\nouter a <b> c\ntwin <a> b c\nbeside <c> d", 1, 0.5
    ) + parse_rule_tier("strong <d> e", 2, 0.9)
    expected = {
        "b": ["inner"],
        "a b c": ["outer"],
        "a b c d": ["outer", "beside"],
        "a b c d e": ["outer", "strong"],
    }
    assert labels(spark, expected, rules) == expected
    assert labels(spark, []) == {}


def test_every_rule_requires_its_keyword():
    assert len(RULES) > 200
    for rule in RULES:
        prefix, keyword, suffix = rule.pattern.partition(
            f"(?:{'|'.join(rule.keywords)})"
        )
        assert keyword and all(
            plain_words(word) == [word] for word in rule.keywords
        ), rule
        assert prefix.count("(") == prefix.count(")"), rule
        assert re.search(r"(^| |\ \)[?{][\d,}?]*)$", prefix) and suffix[:1] in (
            "",
            " ",
        ), rule
