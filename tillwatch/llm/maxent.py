"""Score texts with a hashed maximum-entropy language model that is trained on the corpus itself.

Texts are lower-cased (A-Z), split on whitespace and terminated with an end token. The model predicts an outcome
with a class-factored softmax: first its class, then its position within the class, both from hashed n-gram and
skip-gram features (Mikolov et al., "Strategies for Training Large Scale Neural Network Language Models", 2011).
Each frequent token has its own outcome. Other tokens are hashed by prefix into shared outcomes, whose
probability is split by discounted token counts, reserving some probability mass for unseen words.

The weights have a fixed size and are broadcast. The vocabulary grows with the corpus, so it stays a DataFrame:
only the most frequent tokens are broadcast, and the rest are looked up with a join. Tokens are compared by
64-bit hash.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.expressions import constant_array
from tillwatch.llm.words import (
    WHITESPACE_SPLIT_TABLE,
    hash_words,
    mix64,
    iter_text_chunks,
    concat_ranges,
    encode_utf8,
)
from tillwatch.operators.skew import lookup_join
from tillwatch.session import written

_DISCOUNT = 0.75
_TOKENS_PER_STEP = 512
_TOKENS_PER_FLUSH = 4_000_000
_ROWS_PER_BLOCK = 64


@dataclass(frozen=True)
class ModelConfig:
    """Model dimensions: ``width`` classes of ``width`` outcomes, of which ``spellings`` are rare-token prefix buckets.

    Each template lists the look-back distances of the tokens that form one feature: (1,) is a bigram, (1, 2) a
    trigram and (2,) a skip-gram. A template has ``feature_rows`` weight rows for each of the two softmaxes.
    """

    width: int = 64
    spellings: int = 1024
    feature_rows: int = 1 << 13
    templates: tuple[tuple[int, ...], ...] = ((1,), (1, 2), (2,))

    @property
    def frequent(self) -> int:
        return self.width**2 - self.spellings


class _TokenBatch(NamedTuple):
    hashes: np.ndarray
    spellings: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes], config: ModelConfig) -> _TokenBatch:
        words = hash_words(texts, WHITESPACE_SPLIT_TABLE)
        prefix_buckets = (
            mix64(words.first_bytes & np.uint64(0xFFFF)) % np.uint64(config.spellings)
        ).astype(np.int32)
        ends = words.offsets[1:]
        offsets = words.offsets + np.arange(len(words.offsets))
        return cls(
            np.insert(words.hashes.view(np.int64), ends, 0),
            np.insert(prefix_buckets, ends, 0),
            offsets,
        )


class _Lexicon(NamedTuple):
    """The most frequent tokens by descending count, plus the token and type counts of each prefix bucket."""

    hashes: np.ndarray
    counts: np.ndarray
    shared_tokens: np.ndarray
    shared_types: np.ndarray

    @classmethod
    def of(cls, vocabulary: DataFrame, config: ModelConfig, max_words: int) -> _Lexicon:
        histogram = (
            vocabulary.groupBy(
                "spelling", (F.length(F.bin("count")) - 1).alias("magnitude")
            )
            .agg(F.sum("count").alias("tokens"), F.count("*").alias("types"))
            .toArrow()
        )
        prefix_buckets, magnitude, tokens, types = (
            column.to_numpy() for column in histogram.columns
        )
        min_magnitude = next(
            level for level in range(63) if types[magnitude >= level].sum() <= max_words
        )
        top_tokens = vocabulary.where(F.col("count") >= 1 << min_magnitude).toArrow()
        top_tokens = top_tokens.sort_by(
            [("count", "descending"), ("token", "ascending")]
        )
        frequent_tokens = top_tokens[: config.frequent]

        def sum_rare(
            all_counts: np.ndarray, frequent_counts: np.ndarray | None
        ) -> np.ndarray:
            total = np.bincount(prefix_buckets, all_counts, config.spellings)
            return total - np.bincount(
                frequent_tokens["spelling"].to_numpy(),
                frequent_counts,
                config.spellings,
            )

        counts = top_tokens["count"].to_numpy()
        return cls(
            top_tokens["token"].to_numpy(),
            counts,
            sum_rare(tokens, counts[: config.frequent]),
            sum_rare(types, None),
        )


class _Softmax:
    """A task-local copy of the class-factored softmax model."""

    def __init__(
        self, config: ModelConfig, lexicon: _Lexicon, weights: np.ndarray
    ) -> None:
        self.design = config
        self.weights = weights
        self.index = pd.Index(lexicon.hashes)
        frequent_counts = lexicon.counts[: config.frequent]
        counts = np.concatenate(
            [
                frequent_counts,
                np.zeros(config.frequent - len(frequent_counts)),
                lexicon.shared_tokens + 1,
            ]
        )
        # Count-based priors replace the bias weights, so training starts from the best unigram model.
        self.place_priors = (
            (counts / counts.sum())
            .astype(np.float32)
            .reshape(config.width, config.width)
        )
        self.class_priors = self.place_priors.sum(axis=1)

    def encode(self, tokens: _TokenBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's lexicon rank (-1 if absent), outcome, and weight row indices by softmax and template."""
        config = self.design
        ranks = self.index.get_indexer(tokens.hashes)
        outcomes = np.where(
            (ranks >= 0) & (ranks < config.frequent),
            ranks,
            config.frequent + tokens.spellings,
        )
        positions = concat_ranges(0, np.diff(tokens.offsets))
        symbols = outcomes.astype(np.uint64) + np.uint64(1)
        rows = np.empty((2, len(config.templates), len(outcomes)), np.intp)
        for i, template in enumerate(config.templates):
            context = np.zeros(len(outcomes), np.uint64)
            for distance in template:
                context = mix64(
                    context + np.roll(symbols, distance) * (positions >= distance)
                )
            base_hash = (context >> np.uint64(2)).astype(np.intp)
            for softmax, feature_hash in enumerate(
                [base_hash, base_hash + outcomes // config.width]
            ):
                rows[softmax, i] = (
                    feature_hash % config.feature_rows
                    + (2 * i + softmax) * config.feature_rows
                )
        return ranks, outcomes, rows

    def run(
        self, outcomes: np.ndarray, rows: np.ndarray, learning_rate: float = 0.0
    ) -> np.ndarray:
        """Return each outcome's log10 probability, taking an SGD step per mini-batch if ``learning_rate`` is nonzero."""
        classes, positions = np.divmod(outcomes, self.design.width)
        probs = np.empty(len(outcomes))
        for start in range(0, len(outcomes), _TOKENS_PER_STEP):
            batch = slice(start, start + _TOKENS_PER_STEP)
            probs[batch] = self._predict(
                rows[0, :, batch], self.class_priors, classes[batch], learning_rate
            )
            probs[batch] *= self._predict(
                rows[1, :, batch],
                self.place_priors[classes[batch]],
                positions[batch],
                learning_rate,
            )
        return np.log10(probs)

    def _predict(
        self,
        rows: np.ndarray,
        priors: np.ndarray,
        targets: np.ndarray,
        learning_rate: float,
    ) -> np.ndarray:
        active_weights = self.weights.take(rows, axis=0)
        scores = np.exp(active_weights.sum(axis=0))
        scores *= priors
        totals = np.einsum("ij->i", scores)
        target_indices = (np.arange(len(targets)), targets)
        probs = scores[target_indices] / totals
        if learning_rate:
            scores *= (learning_rate / totals)[:, None]
            scores[target_indices] -= learning_rate
            active_weights -= scores
            # A row that occurs several times in a batch receives only one update, which damps frequent features.
            self.weights[rows] = active_weights
        return probs


def _count_tokens(
    config: ModelConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def aggregate_counts(chunks: list[_TokenBatch]) -> pa.RecordBatch:
        codes, hashes = pd.factorize(
            np.concatenate([chunk.hashes for chunk in chunks]), size_hint=1 << 16
        )
        prefix_buckets = np.empty(len(hashes), np.int32)
        prefix_buckets[codes] = np.concatenate([chunk.spellings for chunk in chunks])
        return pa.record_batch(
            {"token": hashes, "spelling": prefix_buckets, "count": np.bincount(codes)}
        )

    buffer: list[_TokenBatch] = []
    for batch in batches:
        for _, texts in iter_text_chunks(batch["text"]):
            buffer.append(_TokenBatch.of(texts, config))
            if sum(len(chunk.hashes) for chunk in buffer) >= _TOKENS_PER_FLUSH:
                yield aggregate_counts(buffer)
                buffer = []
    if buffer:
        yield aggregate_counts(buffer)


def _run_partition_sgd(
    config: ModelConfig,
    lexicon_bc: Broadcast,
    weights: Broadcast,
    learning_rate: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Run stochastic gradient descent over a partition and yield the delta of each updated weight block."""
    model, n_tokens = (
        _Softmax(config, _Lexicon(*lexicon_bc.value), weights.value.copy()),
        0,
    )
    rng = np.random.default_rng(0)
    for batch in batches:
        for _, texts in iter_text_chunks(batch["text"]):
            _, outcomes, rows = model.encode(_TokenBatch.of(texts, config))
            order = rng.permutation(len(outcomes))
            model.run(outcomes[order], rows.take(order, axis=2), learning_rate)
            n_tokens += len(outcomes)
    deltas = (model.weights - weights.value).astype(np.float16)
    block_starts = [
        row
        for row in range(0, len(deltas), _ROWS_PER_BLOCK)
        if n_tokens and deltas[row : row + _ROWS_PER_BLOCK].any()
    ]
    if block_starts:
        blocks = [deltas[row : row + _ROWS_PER_BLOCK].tobytes() for row in block_starts]
        yield pa.record_batch(
            {
                "row": block_starts,
                "tokens": [n_tokens] * len(block_starts),
                "move": blocks,
            }
        )


def _average_weight_deltas(deltas: pa.Table) -> pa.Table:
    stacked = np.array(
        [np.frombuffer(delta, np.float16) for delta in deltas["move"].to_pylist()],
        np.float32,
    )
    mean = np.average(stacked, axis=0, weights=deltas["tokens"].to_numpy()).astype(
        np.float32
    )
    return pa.table({"row": deltas["row"][:1], "move": [mean.tobytes()]})


def _score_partition(
    config: ModelConfig,
    lexicon_bc: Broadcast,
    weights: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Compute each text's partial scores from the broadcast lexicon, and list the tokens missing from it."""
    lexicon = _Lexicon(*lexicon_bc.value)
    model = _Softmax(config, lexicon, weights.value)
    # Both lookup arrays end with a 0, which rank -1 (not in the lexicon) selects.
    unigram_terms = np.append(np.log10(lexicon.counts + 0.5), 0)
    discounted_terms = np.append(np.log10(lexicon.counts - _DISCOUNT), 0)
    discounted_terms[: config.frequent] = 0
    outcome_terms = np.append(
        np.zeros(config.frequent), -np.log10(lexicon.shared_tokens + 1)
    )
    for batch in batches:
        for doc_range, texts in iter_text_chunks(batch["text"]):
            tokens = _TokenBatch.of(texts, config)
            ranks, outcomes, rows = model.encode(tokens)
            terms = (
                model.run(outcomes, rows)
                + outcome_terms[outcomes]
                + discounted_terms[ranks]
            )
            doc_starts = tokens.offsets[:-1]
            rare_idx = np.flatnonzero(ranks < 0)
            rare_tokens = pa.StructArray.from_arrays(
                [tokens.hashes[rare_idx], tokens.spellings[rare_idx]],
                ["token", "spelling"],
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][doc_range],
                    "n_tokens": np.diff(tokens.offsets),
                    "base_score": np.add.reduceat(unigram_terms[ranks], doc_starts),
                    "score": np.add.reduceat(terms, doc_starts),
                    "rare": pa.ListArray.from_arrays(
                        np.searchsorted(rare_idx, tokens.offsets).astype(np.int32),
                        rare_tokens,
                    ),
                }
            )


@dataclass(frozen=True)
class MaxEntModel:
    """A trained model, with its ``vocabulary`` (token, spelling, count) and training token and type counts."""

    design: ModelConfig
    vocabulary: DataFrame
    lexicon: Broadcast
    weights: np.ndarray
    train_tokens: int
    train_types: int

    @classmethod
    def train(
        cls,
        docs: DataFrame,
        config: ModelConfig = ModelConfig(),
        num_rounds: int = 2,
        learning_rate: float = 0.15,
        broadcast_words: int = 1 << 19,
        max_workers: int = 4096,
    ) -> MaxEntModel:
        """Build the vocabulary from the ``text`` column, then train for one epoch of stochastic gradient descent.

        The epoch is split into ``num_rounds`` rounds by ``doc_id`` hash. In each round, up to ``max_workers`` tasks
        start from the same weights and train on their own partitions, and their deltas are averaged in a shuffle
        (McDonald et al., "Distributed Training Strategies for the Structured Perceptron", 2010). The weights,
        unlike the counts, therefore vary slightly with partitioning. Null text is treated as empty, duplicate rows
        are counted each time, and empty input produces a model that treats every token as unseen.
        """
        sc = docs.sparkSession.sparkContext
        texts = docs.select("doc_id", encode_utf8().alias("text"))
        partial_counts = texts.select("text").mapInArrow(
            partial(_count_tokens, config), "token long, spelling int, count long"
        )
        vocabulary = written(
            partial_counts.groupBy("token", "spelling").agg(
                F.sum("count").alias("count")
            ),
            "vocabulary",
        )
        lexicon = _Lexicon.of(vocabulary, config, broadcast_words)
        lexicon_bc = sc.broadcast(tuple(lexicon))

        weights = np.zeros(
            (2 * len(config.templates) * config.feature_rows, config.width), np.float32
        )
        for round_idx in range(num_rounds):
            weights_bc = sc.broadcast(weights)
            run_sgd = partial(
                _run_partition_sgd,
                config,
                lexicon_bc,
                weights_bc,
                learning_rate / math.sqrt(round_idx + 1),
            )
            deltas = (
                texts.where(
                    F.pmod(F.xxhash64("doc_id"), F.lit(num_rounds)) == round_idx
                )
                .select("text")
                .coalesce(max_workers)
                .mapInArrow(run_sgd, "row long, tokens long, move binary")
                .groupBy("row")
                .applyInArrow(_average_weight_deltas, "row long, move binary")
            )
            for row, delta in deltas.collect():
                weights[row : row + _ROWS_PER_BLOCK] += np.frombuffer(
                    delta, np.float32
                ).reshape(-1, config.width)
            weights_bc.unpersist()

        frequent_counts = lexicon.counts[: config.frequent]
        n_tokens = frequent_counts.sum() + lexicon.shared_tokens.sum()
        n_types = len(frequent_counts) + lexicon.shared_types.sum()
        return cls(config, vocabulary, lexicon_bc, weights, int(n_tokens), int(n_types))

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` for each (doc_id, text) row.

        Known tokens are those seen in training. ``score`` is the model's log10 probability of the whole text,
        and ``base_score`` is its log10 probability under a unigram model with add-0.5 smoothing. A null or empty
        text consists of only the end token. Duplicate rows and null IDs are scored like any other row, empty
        input gives an empty result, and other columns are ignored.
        """
        weights = docs.sparkSession.sparkContext.broadcast(self.weights)
        partial_scores = docs.select(
            F.col("doc_id").cast("long").alias("doc_id"), encode_utf8().alias("text")
        ).mapInArrow(
            partial(_score_partition, self.design, self.lexicon, weights),
            "doc_id long, n_tokens long, base_score double, score double, rare array<struct<token:long,spelling:int>>",
        )
        scored = written(
            partial_scores.withColumn("row", F.monotonically_increasing_id()), "scores"
        )

        unseen_mass = constant_array(
            (_DISCOUNT * _Lexicon(*self.lexicon.value).shared_types + 1).tolist()
        )
        rare_scores = (
            lookup_join(
                scored.select("row", F.inline("rare")),
                self.vocabulary.drop("spelling"),
                "token",
                "left",
            )
            .groupBy("row")
            .agg(
                F.expr("count_if(count IS NULL) AS n_unknown"),
                F.expr("sum(log10(zeroifnull(count) + 0.5D)) AS rare_base"),
                F.sum(
                    F.log10(
                        F.coalesce(
                            F.col("count") - _DISCOUNT, unseen_mass[F.col("spelling")]
                        )
                    )
                ).alias("rare_score"),
            )
        )
        log_normalizer = math.log10(self.train_tokens + 0.5 * (self.train_types + 1))
        return scored.join(rare_scores, "row", "left").select(
            "doc_id",
            "n_tokens",
            (F.col("n_tokens") - F.zeroifnull("n_unknown")).alias("n_known"),
            (
                F.col("base_score")
                + F.zeroifnull("rare_base")
                - log_normalizer * F.col("n_tokens")
            ).alias("base_score"),
            (F.col("score") + F.zeroifnull("rare_score")).alias("score"),
        )
