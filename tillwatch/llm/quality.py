"""Filter documents by how much more they resemble a trusted target set than the raw corpus.

Unigrams and bigrams are hashed into a fixed number of buckets, and one multinomial is fitted to the trusted
documents and another to the full corpus (Xie et al., "Data Selection for Language Models via Importance
Resampling", 2023). A document's score is its mean log-likelihood ratio. Only SQL functions are used; the texts
are scanned three times, and only two counts per bucket are collected to build the model.

Each near-duplicate cluster is downweighted to count as one document. At full weight, its n-grams would be
overrepresented in the raw distribution, so a good text could be rejected for being widely duplicated and the
scores of all other texts would be inflated.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.expressions import (
    SYMBOL_PATTERN,
    WORD_PATTERN,
    constant_array,
    index_range,
    let,
    extract_matches,
    unique_column_name,
    text_or_empty,
)
from tillwatch.operators.skew import broadcast_if_small, lookup_join
from tillwatch.session import scratch_scope, written

# Punctuation runs are separate tokens, so decorative symbols are recognised regardless of the adjacent word.
_TOKEN_PATTERN = r"[^\s\p{Punct}]++|\p{Punct}++"
_REPEAT_NGRAM_SIZE = 3
_BIGRAM_HASH_MULTIPLIER = 40503

_CLAUSE_DELIMITER_PATTERN = r"[.!?,;\n。，]"
_MIN_CLAUSE_BYTES = 24
_FINGERPRINT_SIZE = 8

# Clusters covering less than one in this many documents are too small to skew the counts. At most this value times
# ``_FINGERPRINT_SIZE`` clause hashes can exceed that frequency.
_CLUSTER_SAMPLING_INTERVAL = 10_000

# Weights are fixed-point integers, so their sums do not depend on row order.
_FULL_WEIGHT = 1 << 16


def _token_bucket(token: Column, buckets: int) -> Column:
    return F.xxhash64(token).bitwiseAND(buckets - 1)


def _bigram_bucket(first: Column, second: Column, buckets: int) -> Column:
    """Combine two token buckets into a bigram bucket. Returns null at the end of a text."""
    return (first * _BIGRAM_HASH_MULTIPLIER).bitwiseXOR(second).bitwiseAND(buckets - 1)


def _minhash_fingerprint(text: Column) -> Column:
    """Return the bottom-k hashes of the text and its longer clauses. Near-duplicates share most of them."""
    clauses = F.filter(
        F.split(text, _CLAUSE_DELIMITER_PATTERN),
        lambda clause: F.octet_length(clause) >= _MIN_CLAUSE_BYTES,
    )
    hashes = F.array_append(
        F.transform(clauses, lambda clause: F.xxhash64(F.trim(clause))),
        F.xxhash64(text),
    )
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, _FINGERPRINT_SIZE)


def _with_near_duplicate_weights(docs: DataFrame) -> DataFrame:
    """Return doc_id, text and a ``weight`` inversely proportional to the row's near-duplicate cluster size.

    The cluster size is an estimate of how many rows share more than a third of the row's fingerprint hashes.
    """
    fingerprinted = docs.select(
        "doc_id", "text", _minhash_fingerprint(text_or_empty()).alias("landmarks")
    )
    hash_counts = (
        docs.select(F.explode(_minhash_fingerprint(text_or_empty())).alias("landmark"))
        .groupBy("landmark")
        .count()
    )
    frequent_hashes = written(
        hash_counts.filter(
            F.col("count") > max(1, docs.count() // _CLUSTER_SAMPLING_INTERVAL)
        ),
        "landmarks",
    )
    count_cols = [f"count{i}" for i in range(_FINGERPRINT_SIZE)]
    for i, count_col in enumerate(count_cols):
        fingerprinted = fingerprinted.withColumn("landmark", F.get("landmarks", i))
        fingerprinted = fingerprinted.join(
            F.broadcast(frequent_hashes), "landmark", "left"
        ).withColumnRenamed("count", count_col)
    cluster_size = F.sort_array(F.array(*count_cols), asc=False)[
        (F.size("landmarks") / 3).cast("int")
    ]
    return fingerprinted.select(
        "doc_id",
        "text",
        F.ceil(_FULL_WEIGHT / F.coalesce(cluster_size, F.lit(1))).alias("weight"),
    )


@dataclass(frozen=True)
class LikelihoodRatioModel:
    """The log-likelihood ratio of the target distribution to the raw corpus for each n-gram bucket."""

    log_ratios: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        trusted: DataFrame,
        buckets: int = 1 << 14,
        prior: float = 5.0,
    ) -> LikelihoodRatioModel:
        """Fit the model from the n-gram counts of all ``docs`` and of those whose ``doc_id`` is in ``trusted``.

        The target distribution is smoothed towards the raw corpus with ``prior`` pseudo-counts per bucket, so a
        small target set rejects few documents and an empty one rejects none. Null and duplicate trusted IDs are
        ignored. Exact duplicates, and near-duplicates that share whole clauses, count as about one document in
        both multinomials.
        """
        if buckets < 1 or buckets & (buckets - 1):
            raise ValueError("The number of buckets must be a power of two.")
        token_pairs = F.arrays_zip(
            "tokens", F.slice("tokens", 2, F.size("tokens")).alias("next")
        )
        current_bucket, next_bucket = (
            F.when(F.isnotnull(name), _token_bucket(F.col(name), buckets))
            for name in ("tokens", "next")
        )
        trusted_ids = (
            trusted.select("doc_id").distinct().withColumn("is_trusted", F.lit(True))
        )
        ngram_buckets = F.array(
            current_bucket, _bigram_bucket(current_bucket, next_bucket, buckets)
        )
        with scratch_scope(docs.sparkSession):
            counts = (
                lookup_join(
                    _with_near_duplicate_weights(docs),
                    broadcast_if_small(trusted_ids),
                    "doc_id",
                    "left",
                )
                .selectExpr(
                    "weight AS raw", "IF(is_trusted, weight, 0) AS target", "text"
                )
                .select(
                    "raw",
                    "target",
                    extract_matches(text_or_empty(), _TOKEN_PATTERN).alias("tokens"),
                )
                .select("raw", "target", F.inline(token_pairs))
                .select("raw", "target", F.explode(ngram_buckets).alias("bucket"))
                .filter("bucket IS NOT NULL")
                .groupBy("bucket")
                .agg(
                    *[
                        (F.sum(name) / _FULL_WEIGHT).alias(name)
                        for name in ("raw", "target")
                    ]
                )
                .collect()
            )
        raw_total = math.fsum(row.raw for row in counts)
        target_total = math.fsum(row.target for row in counts)
        log_ratios = [0.0] * buckets
        for bucket, raw_count, target_count in counts:
            raw_prob = raw_count / raw_total
            target_prob = (target_count + prior * buckets * raw_prob) / (
                target_total + prior * buckets
            )
            log_ratios[bucket] = round(math.log(target_prob / raw_prob), 4)
        return cls(tuple(log_ratios))

    def score(self, text: Column) -> Column:
        """Return the mean log-likelihood ratio of the text's n-grams, or 0 if it has none."""
        n_buckets = len(self.log_ratios)

        def mean_log_ratio(tokens: Column, ratios: Column) -> Column:
            def score_ngrams_at(bucket: Column, i: Column) -> Column:
                return ratios[bucket] + F.coalesce(
                    ratios[_bigram_bucket(bucket, F.get(tokens, i + 1), n_buckets)],
                    F.lit(0.0),
                )

            total = F.aggregate(
                F.transform(tokens, score_ngrams_at), F.lit(0.0), lambda acc, x: acc + x
            )
            return total / F.greatest(2 * F.size(tokens) - 1, F.lit(1))

        token_buckets = F.transform(
            extract_matches(text, _TOKEN_PATTERN),
            lambda token: _token_bucket(token, n_buckets),
        )
        return let(
            token_buckets,
            lambda tokens: let(
                constant_array(self.log_ratios),
                lambda ratios: mean_log_ratio(tokens, ratios),
            ),
        )


def _sorted_ngrams(word_hashes: Column) -> Column:
    """Return each n-gram's word hashes and start, sorted so duplicates are adjacent. Trailing ones are null-padded."""
    shifted = [
        F.slice(word_hashes, offset + 1, F.size(word_hashes)).alias(f"word{offset}")
        for offset in range(_REPEAT_NGRAM_SIZE)
    ]
    return F.sort_array(
        F.arrays_zip(*shifted, index_range(F.size(word_hashes)).alias("start"))
    )


def _count_repeated_ngram_words(windows: Column) -> Column:
    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(_REPEAT_NGRAM_SIZE)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    def equals_next(i: Column) -> Column:
        return reduce(
            and_,
            (
                windows[i][f"word{n}"] == windows[i + 1][f"word{n}"]
                for n in reversed(range(_REPEAT_NGRAM_SIZE))
            ),
        )

    duplicate_indices = F.filter(index_range(F.size(windows) - 1), equals_next)
    starts = F.flatten(
        F.transform(
            duplicate_indices,
            lambda i: F.array(windows[i]["start"], windows[i + 1]["start"]),
        )
    )
    return let(F.sort_array(starts), count_covered_words)


def with_text_metrics(docs: DataFrame) -> DataFrame:
    """Add count metrics computed over the full ``text``. All are 0 for null text.

    The metrics are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (lines that
    contain a word and duplicate an earlier line) and ``n_repeat_words`` (words covered by a repeated trigram).
    """
    text = text_or_empty()
    words_col = unique_column_name(docs, "words")
    ngrams_col = unique_column_name(docs, "windows")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    # Referencing the n-gram column twice keeps it from being inlined, so codegen sorts it several times faster.
    n_repeat_words = F.when(
        F.size(ngrams_col) > _REPEAT_NGRAM_SIZE,
        let(F.col(ngrams_col), _count_repeated_ngram_words),
    ).otherwise(0)
    metrics = {
        "n_words": F.size(words_col),
        "word_chars": F.length(F.array_join(words_col, "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_dup_lines": let(
            lines, lambda arr: F.size(arr) - F.size(F.array_distinct(arr))
        ),
        "n_repeat_words": n_repeat_words,
    }
    return (
        docs.withColumn(words_col, extract_matches(text, WORD_PATTERN))
        .withColumn(ngrams_col, F.transform(words_col, lambda word: F.xxhash64(word)))
        .withColumn(ngrams_col, _sorted_ngrams(F.col(ngrams_col)))
        .withColumns({name: metric.cast("long") for name, metric in metrics.items()})
        .drop(words_col, ngrams_col)
    )


def evaluate_quality(
    docs: DataFrame,
    model: LikelihoodRatioModel,
    min_score: float = -0.2,
    min_words: int = 50,
    max_repeat_percent: int = 50,
) -> DataFrame:
    """Add the text metrics, ``quality_score``, ``base_failed`` (too short or too repetitive) and ``kept``.

    A document is kept if it passes both rules and scores at least ``min_score`` (inclusive). Evaluation is
    deterministic, so identical texts and duplicate rows get the same result. A null or empty text scores 0 and
    fails as too short, and empty input gives an empty result. Other columns pass through unless they share a name
    with an output column.
    """
    too_repetitive = 100 * F.col("n_repeat_words") > max_repeat_percent * F.col(
        "n_words"
    )
    return (
        with_text_metrics(docs)
        .withColumn("base_failed", (F.col("n_words") < min_words) | too_repetitive)
        .withColumn("quality_score", model.score(text_or_empty()))
        .withColumn(
            "kept", ~F.col("base_failed") & (F.col("quality_score") >= min_score)
        )
    )


def filter_by_quality(
    docs: DataFrame, model: LikelihoodRatioModel, **thresholds: float
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality`` with the given ``thresholds``, keeping only the input columns."""
    evaluated = evaluate_quality(
        docs.select("text", F.struct("*").alias("row")), model, **thresholds
    )
    # Avoid a filter: predicate pushdown would inline the intermediate columns and re-tokenize the text at each use.
    return evaluated.select(F.inline(F.when(F.col("kept"), F.array("row"))))
