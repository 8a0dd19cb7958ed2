"""Detect credentials that match known patterns, as well as other random-looking strings.

Two character-level Markov chains are trained on labelled samples, one on random strings and one on ordinary
identifiers. A long token is flagged as a secret if it is much more likely under the first. Training is a
single aggregation over a fixed alphabet and detection is a single projection, both using only SQL functions.
"""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.expressions import (
    constant_array,
    index_range,
    let,
    extract_matches,
    text_or_empty,
)
from tillwatch.llm.spans import Match, find_spans, merge_sorted_spans

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-"
_ALPHABET_PATTERN = "[A-Za-z0-9+/_-]"
_NUM_STATES = len(ALPHABET)

_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)"""
_MIN_ASSIGNED_LENGTH = 6
_ACCESS_KEY_PATTERN = "AKIA[A-Z0-9]{16,}"
_HEX_KEY_PATTERN = "[0-9a-f]{24,}"

# A first-order Markov chain scores each transition alone, so it cannot detect repetitive placeholders like xxxxxxxx.
_MIN_DISTINCT_CHARACTERS = 5

# Common words in identifiers, so that source code is scored as non-random even if the corpus contains none.
CODE_WORDS = """
get set add remove update delete create build parse load save read write open close find search query index
user account customer order product item value key name type status result request response error exception
message handler manager service factory provider controller adapter listener context config settings options
default maximum minimum count size length buffer stream file path folder table column row field object array
string number boolean abstract interface instance method function module package class public private static
connection database transaction session authentication authorization validate initialize serialize document
element window button layout background image width height thread queue worker job task check verify example
project library source target output input format version application development production network proxy
copy move local remote global map list from to by of is as at in on or with for has can all new id io db fs os ui url
api xml json html sql http
""".split()
_NUM_CODE_PHRASES = 4000


def _transition_indices(token: Column) -> Column:
    """Map each pair of adjacent characters to its index in the flattened transition matrix."""
    states = F.transform(
        extract_matches(token, _ALPHABET_PATTERN),
        lambda character: F.position(character, F.lit(ALPHABET)) - 1,
    )
    return let(
        states,
        lambda s: F.transform(
            index_range(F.size(s) - 1), lambda i: s[i] * _NUM_STATES + s[i + 1]
        ),
    )


@dataclass(frozen=True)
class RandomnessModel:
    """Log-likelihood ratios of each character transition in random strings versus identifiers."""

    log_ratios: tuple[float, ...]

    @classmethod
    def train(cls, samples: DataFrame, smoothing: float = 0.02) -> RandomnessModel:
        """Fit both Markov chains on all ``samples`` (token, is_random).

        Each chain is interpolated with a uniform distribution, weighted by ``smoothing``. Rows containing a
        null are ignored, duplicate rows each count, and characters outside the alphabet are skipped. With no
        samples, every log ratio is 0 and no token is classified as random.
        """
        transitions = samples.filter(F.col("is_random").isNotNull()).select(
            "is_random", F.explode(_transition_indices(F.col("token"))).alias("cell")
        )
        counts, totals = Counter(), Counter()
        for is_random, transition, count in (
            transitions.groupBy("is_random", "cell").count().collect()
        ):
            counts[is_random, transition] = count
            totals[is_random, transition // _NUM_STATES] += count

        def log_prob(is_random: bool, transition: int) -> float:
            prob = (counts[is_random, transition] + 1 / _NUM_STATES) / (
                totals[is_random, transition // _NUM_STATES] + 1
            )
            return math.log((1 - smoothing) * prob + smoothing / _NUM_STATES)

        return cls(
            tuple(
                round(log_prob(True, transition) - log_prob(False, transition), 4)
                for transition in range(_NUM_STATES**2)
            )
        )

    def score(self, token: Column) -> Column:
        """Return the token's mean log-likelihood ratio per transition. Positive scores suggest a random string."""

        def sum_log_ratios(ratios: Column) -> Column:
            return F.aggregate(
                _transition_indices(token),
                F.lit(0.0),
                lambda acc, transition: acc + ratios[transition],
            )

        return let(constant_array(self.log_ratios), sum_log_ratios) / F.greatest(
            F.length(token) - 1, F.lit(1)
        )


def build_training_samples(
    docs: DataFrame, max_docs: int = 2000, phrases_per_doc: int = 8
) -> DataFrame:
    """Training rows (token, is_random) for a corpus that has no hand-labelled ones.

    Ordinary samples are short phrases from at most ``max_docs`` documents, chosen by hash, and from
    ``CODE_WORDS``, spelt in the usual naming styles, and numbers grouped like dates. Random samples are the
    phrases' digests, in the encodings that keys come in.
    """

    def sample_phrases(words: Column, num_phrases: int) -> Column:
        def build_phrases(words: Column) -> Column:
            def build_phrase(phrase_index: Column) -> Column:
                word_indices = (
                    F.pmod(F.hash("seed", phrase_index, F.lit(i)), F.size(words))
                    for i in range(3)
                )
                return F.concat_ws(" ", *(words[i] for i in word_indices))

            return F.when(
                F.size(words) > 0,
                F.transform(index_range(F.lit(num_phrases)), build_phrase),
            )

        return let(words, build_phrases).alias("phrases")

    sample_fraction = min(1.0, 2 * max_docs / max(1, docs.count()))
    plain_words = extract_matches(
        F.col("text"), r"(?<![\w+/-])[A-Za-z][a-z]{1,19}+(?![\w+/-])"
    )
    # Sample phrases before the shuffle, so the task that applies the limit never holds full document texts.
    doc_phrases = (
        docs.select("text", F.pmod(F.xxhash64("doc_id"), F.lit(1 << 62)).alias("seed"))
        .filter(F.col("seed") <= sample_fraction * (1 << 62))
        .select("seed", sample_phrases(plain_words, phrases_per_doc))
        .orderBy("seed", "phrases")
        .limit(max_docs)
    )
    code_phrases = (
        docs.sparkSession.range(1)
        .toDF("seed")
        .select("seed", sample_phrases(F.lit(CODE_WORDS), _NUM_CODE_PHRASES))
    )

    phrase = F.lower("phrase")
    digest = F.sha2("phrase", 256)
    base64 = F.base64(F.unhex(digest))
    base36 = F.concat(
        F.conv(F.substring(digest, 1, 15), 16, 36),
        F.conv(F.substring(digest, 16, 15), 16, 36),
    )
    identifier_tokens = [
        F.translate(phrase, " ", ""),
        F.translate(phrase, " ", "_"),
        F.translate(phrase, " ", "/"),
        F.concat_ws(
            "-", F.translate(phrase, " ", "-"), F.pmod(F.hash(phrase), F.lit(100))
        ),
        F.translate(F.upper(phrase), " ", "_"),
        F.translate(F.initcap(phrase), " ", ""),
        F.regexp_replace(
            F.abs(F.hash(phrase).cast("long")).cast("string"),
            "^(....)(..)(..)",
            "$1-$2-$3_",
        ),
    ]
    hexadecimal = F.substring(digest, 1, 24)
    random_tokens = [
        hexadecimal,
        F.upper(hexadecimal),
        base36,
        F.lower(base36),
        base64,
        F.translate(base64, "+/", "-_"),
    ]
    samples = [
        F.struct(token.alias("token"), F.lit(is_random).alias("is_random"))
        for is_random, tokens in ((False, identifier_tokens), (True, random_tokens))
        for token in tokens
    ]
    return (
        doc_phrases.union(code_phrases)
        .select(F.explode("phrases").alias("phrase"))
        .select(F.inline(F.array(*samples)))
    )


def find_secrets(
    docs: DataFrame,
    model: RandomnessModel,
    min_length: int = 16,
    min_score: float = 0.5,
) -> DataFrame:
    """Add a ``secrets`` column with the credential spans in the full ``text``, ordered by start and then kind.

    The kinds are ``assign`` (a password, token or key assignment, including its name), ``access`` (a cloud
    access key ID), ``hex`` (24 or more hexadecimal digits) and ``random`` (``min_length`` or more characters
    with a ``model`` score of at least ``min_score``). Each kind is matched independently, and every span
    includes the model's score for its value. Use ``spans.redact`` to mask the spans.

    Rows are processed independently, so duplicates are preserved and empty input gives empty output. Null or
    empty text has no spans. Other columns pass through unchanged, including nulls, except that an existing
    ``secrets`` column is overwritten.
    """

    def score_assignment(match: Match) -> Column:
        value = F.regexp_extract(match.value, _ASSIGNMENT_PATTERN, 2)
        return F.when(F.length(value) >= _MIN_ASSIGNED_LENGTH, model.score(value))

    def score_random_token(match: Match) -> Column:
        has_enough_distinct_chars = (
            F.size(F.array_distinct(extract_matches(match.value, _ALPHABET_PATTERN)))
            >= _MIN_DISTINCT_CHARACTERS
        )
        return let(
            model.score(match.value),
            lambda score: F.when(
                (score >= min_score) & has_enough_distinct_chars, score
            ),
        )

    text = text_or_empty()
    spans = [
        find_spans(text, "assign", _ASSIGNMENT_PATTERN, score_assignment),
        find_spans(
            text, "access", _ACCESS_KEY_PATTERN, lambda match: model.score(match.value)
        ),
        find_spans(
            text, "hex", _HEX_KEY_PATTERN, lambda match: model.score(match.value)
        ),
        find_spans(
            text,
            "random",
            f"{_ALPHABET_PATTERN}{{{min_length},}}+={{0,2}}",
            score_random_token,
        ),
    ]
    return docs.withColumn("secrets", merge_sorted_spans(spans))
