"""Detect license statements using prioritized signature rules.

Each batch is prefiltered by matching its word hashes against the rules' keywords, so most texts skip regex
matching entirely and the rest run only a few patterns. Overlapping matches are then resolved: a higher-priority
match suppresses any that it overlaps, and within one priority a match suppresses any that it contains.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tillwatch.llm.license_rules import RULES, Rule
from tillwatch.llm.words import (
    PUNCTUATION_SPLIT_TABLE,
    hash_words,
    iter_text_chunks,
    encode_utf8,
)

_DETECTION_TYPE = pa.struct(
    {
        "first_word": pa.int64(),
        "end_word": pa.int64(),
        "label": pa.string(),
        "confidence": pa.float64(),
        "pinned": pa.bool_(),
    }
)
_RESULT_TYPE = pa.struct(
    {"n_words": pa.int64(), "detections": pa.list_(_DETECTION_TYPE)}
)


class _RuleMatch(NamedTuple):
    """A rule match, spanning from the space before its first word up to the space after its last."""

    start: int
    end: int
    rule: Rule


def _resolve_overlaps(
    matches: Iterable[_RuleMatch], text_length: int
) -> Iterator[_RuleMatch]:
    """Yield the matches that are not suppressed by another. If priority and span are equal, keep the first."""
    covered = bytearray(text_length)
    sorted_matches = sorted(
        matches, key=lambda match: (-match.rule.priority, match.start, -match.end)
    )
    for _, tier_matches in groupby(
        sorted_matches, key=lambda match: match.rule.priority
    ):
        accepted: list[_RuleMatch] = []
        for match in tier_matches:
            if (not accepted or match.end > accepted[-1].end) and covered.find(
                1, match.start, match.end
            ) < 0:
                accepted.append(match)
        for match in accepted:
            covered[match.start : match.end] = b"\1" * (match.end - match.start)
        yield from accepted


class _LicenseScanner:
    def __init__(self, rules: Sequence[Rule]) -> None:
        self.rules = rules
        self.expressions = [
            re.compile(f" (?:{rule.pattern})(?= )".encode()) for rule in rules
        ]
        rule_ids_by_keyword = defaultdict(list)
        for rule_id, rule in enumerate(rules):
            for keyword in rule.keywords:
                rule_ids_by_keyword[keyword.encode()].append(rule_id)
        self.keywords = pd.Index(
            hash_words(list(rule_ids_by_keyword), PUNCTUATION_SPLIT_TABLE).hashes
        )
        self.gated = list(rule_ids_by_keyword.values())

    def scan(self, texts: Sequence[bytes]) -> Iterator[tuple[int, list[tuple]]]:
        words = hash_words(texts, PUNCTUATION_SPLIT_TABLE)
        keyword_ids = self.keywords.get_indexer(words.hashes)
        positions = np.flatnonzero(keyword_ids >= 0)
        candidate_rules = defaultdict(set)
        for text_index, keyword_id in set(
            zip(words.owners(positions).tolist(), keyword_ids[positions].tolist())
        ):
            candidate_rules[text_index].update(self.gated[keyword_id])
        for index, n_words in enumerate(words.counts.tolist()):
            yield n_words, (
                self._detections(texts[index], sorted(candidate_rules[index]))
                if index in candidate_rules
                else []
            )

    def _detections(self, text: bytes, rule_ids: Sequence[int]) -> list[tuple]:
        normalized = b" %b " % b" ".join(
            text.translate(PUNCTUATION_SPLIT_TABLE).split()
        )
        respelled = normalized.replace(b" licence", b" license")
        matches = [
            _RuleMatch(*match.span(), self.rules[rule_id])
            for rule_id in rule_ids
            for match in self.expressions[rule_id].finditer(
                normalized if self.rules[rule_id].pinned else respelled
            )
        ]
        if not matches:
            return []
        resolved = _resolve_overlaps(
            (match for match in matches if not match.rule.pinned), len(normalized)
        )
        space_offsets = np.flatnonzero(np.frombuffer(normalized, np.uint8) == ord(" "))
        return sorted(
            (
                *space_offsets.searchsorted([start, end]).tolist(),
                rule.label,
                rule.confidence,
                rule.pinned,
            )
            for start, end, rule in [
                *(match for match in matches if match.rule.pinned),
                *resolved,
            ]
            if rule.label
        )


def find_licenses(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add a ``licenses`` struct column with the ``n_words`` and ``detections`` of each ``text``, in text order.

    Each detection has a zero-based ``first_word`` and exclusive ``end_word``, plus its rule's ``label``,
    ``confidence`` and ``pinned``. Words are split on ASCII punctuation and whitespace. If two rules with the same
    priority match the same words, the earlier rule takes precedence.

    Each text is scanned in full and independently, so duplicate rows are preserved and an empty input gives an
    empty result. A null or empty text has no words and no detections. Other columns pass through, except that an
    existing ``licenses`` column is replaced.
    """

    @F.arrow_udf(from_arrow_type(_RESULT_TYPE))
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _LicenseScanner(rules)
        for texts in batches:
            yield pa.array(
                [
                    result
                    for _, chunk in iter_text_chunks(texts)
                    for result in scanner.scan(chunk)
                ],
                _RESULT_TYPE,
            )

    return docs.withColumn("licenses", scan.asNondeterministic()(encode_utf8()))
