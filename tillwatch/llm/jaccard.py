"""Group near-duplicate documents with an exact Jaccard self-join over word shingles.

The join searches count-vector R-trees (``count_tree``) for candidate pairs and verifies them on the full
shingle sets. The rest of this module partitions the sets across many small trees without missing a link:

1. Documents with identical sets are deduplicated into one node, so extra copies add no comparisons.
2. Prefix filtering: similar sets must share some of their rarest shingles, their prefix. Nodes are grouped into
   families by their most frequent prefix shingle and indexed in blocks of bounded size.
3. A family too large for one block first searches the tree of its most typical member, its centre. The nodes
   close to that centre form a clique (the ``crowd`` column): they are known to be in the same component, and
   are never compared with each other.
4. Each node probes its own block's tree, and that of every other block with which it shares enough prefix shingles.
5. Each task returns a label and a link count per node instead of the pairs. The labels are then merged into
   connected components.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.count_tree import CountTree, build_count_vectors
from tillwatch.llm.expressions import unique_column_name
from tillwatch.llm.words import (
    WHITESPACE_SPLIT_TABLE,
    hash_windows,
    hash_words,
    iter_text_chunks,
    concat_ranges,
    encode_utf8,
)
from tillwatch.operators.graph import connected_components
from tillwatch.operators.skew import broadcast_if_small, lookup_join
from tillwatch.session import scratch_scope, written

# Prefixes are long enough that similar sets share this many shingles, which rarely happens by chance.
_SHARED_PREFIX = 3

# Shingles are ordered by frequencies estimated from a sample. The order affects pruning, but never the results.
_SAMPLING_INTERVAL = 32
_MIN_OCCURRENCES = 3
_MAX_FREQUENT = 1 << 20
_FREQUENCY_TABLE_SIZE = 1 << 23

# Fixed per-node overhead, added to the shingle count when sizing blocks. It limits the number of short texts per task.
_NODE_WEIGHT = 512
_TOTAL_WEIGHT_EXPR = f"sum(size + {_NODE_WEIGHT})"


def _build_shingle_sets(
    texts: Sequence[bytes], width: int, log_freqs: np.ndarray | None = None
) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. With ``log_freqs``, the top bits sort rare shingles first."""
    words = hash_words(texts, WHITESPACE_SPLIT_TABLE)
    offsets = words.offsets[:-1] + (width - 1) * np.arange(len(texts))
    padded = np.zeros(len(words.hashes) + (width - 1) * len(texts), np.uint64)
    padded[concat_ranges(offsets, words.counts)] = words.hashes
    counts = np.maximum(words.counts - (width - 1), words.counts > 0)
    starts = concat_ranges(offsets, counts)
    shingles = hash_windows(padded, width)[starts]
    if log_freqs is not None:
        word_freq_sums = np.cumsum(np.append(0, log_freqs[_hash_to_slots(padded)]))
        shingle_freqs = np.minimum(log_freqs[_hash_to_slots(shingles)], 15).astype(
            np.int64
        )
        rank = shingle_freqs << 6 | np.minimum(
            2 * (word_freq_sums[starts + width] - word_freq_sums[starts]) // width, 63
        )
        shingles = rank.astype(np.uint64) << np.uint64(54) | shingles >> np.uint64(10)
    return [
        _deduplicate_sorted(hashes)
        for hashes in np.split(shingles, np.cumsum(counts)[:-1])
    ]


def _hash_to_slots(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64) & (_FREQUENCY_TABLE_SIZE - 1)


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _count_occurrences(
    width: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, texts in iter_text_chunks(batch["text"]):
            all_hashes = np.concatenate(
                [
                    hash_words(texts, WHITESPACE_SPLIT_TABLE).hashes,
                    *_build_shingle_sets(texts, width),
                ]
            )
            hashes, counts = np.unique(all_hashes.view(np.int64), return_counts=True)
            yield pa.record_batch({"hash": hashes, "count": counts})


def _build_frequency_table(texts: DataFrame, width: int) -> np.ndarray:
    """Build a fixed-size table of log2 word and shingle counts from a sample of ``texts``, indexed by hash."""
    frequent = (
        texts.filter(F.pmod(F.hash("key"), F.lit(_SAMPLING_INTERVAL)) == 0)
        .select("text")
        .mapInArrow(partial(_count_occurrences, width), "hash long, count long")
        .groupBy("hash")
        .agg(F.sum("count").alias("count"))
        .filter(F.col("count") >= _MIN_OCCURRENCES)
        .orderBy(F.desc("count"))
        .limit(_MAX_FREQUENT)
        .toArrow()
    )
    log_freqs = np.zeros(_FREQUENCY_TABLE_SIZE, np.uint8)
    np.maximum.at(
        log_freqs,
        _hash_to_slots(frequent["hash"].to_numpy()),
        np.log2(frequent["count"].to_numpy()).astype(np.uint8),
    )
    return log_freqs


def _compute_shingle_profiles(
    width: int,
    threshold: Fraction,
    log_freqs: Broadcast,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    slack = threshold.denominator - threshold.numerator
    for batch in batches:
        for rows, texts in iter_text_chunks(batch["text"]):
            sets = _build_shingle_sets(texts, width, log_freqs.value)
            prefixes = [
                shingles[
                    : len(shingles) * slack // threshold.denominator + _SHARED_PREFIX
                ]
                for shingles in sets
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][rows],
                    "key": batch["key"][rows],
                    "digest": pa.array(
                        [
                            hashlib.blake2b(shingles, digest_size=16).digest()
                            for shingles in sets
                        ]
                    ),
                    "size": pa.array(map(len, sets), pa.int64()),
                    "prefix": pa.array(
                        [prefix.view(np.int64) for prefix in prefixes],
                        pa.list_(pa.int64()),
                    ),
                }
            )


def _join_tile(width: int, threshold: Fraction, tile: pa.Table) -> pa.Table:
    """Build a tree of a tile's ``indexed`` nodes, probe it with the ``searching`` nodes, and verify the candidates."""
    tile = tile.sort_by([("indexed", "descending"), ("node", "ascending")])
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    sets = [
        shingles
        for _, texts in iter_text_chunks(tile["text"])
        for shingles in _build_shingle_sets(texts, width)
    ]
    points = build_count_vectors(sets)
    sizes = np.array([len(shingles) for shingles in sets])
    vocabulary, tokens = np.unique(np.concatenate(sets), return_inverse=True)
    offsets = np.cumsum(sizes) - sizes

    indexed = np.flatnonzero(tile["indexed"].to_numpy())
    queries = np.flatnonzero(tile["searching"].to_numpy())
    labels = nodes.copy()
    links = np.zeros(len(sets), np.int64)
    in_query = np.zeros(len(vocabulary), bool)
    for query, candidates in CountTree.build(points, indexed).search(
        queries, points[queries], sizes[queries], threshold
    ):
        query_tokens = tokens[offsets[query] : offsets[query] + sizes[query]]
        counts = sizes[candidates]
        in_query[query_tokens] = True
        overlap = np.add.reduceat(
            in_query[tokens[concat_ranges(offsets[candidates], counts)]],
            np.cumsum(counts) - counts,
            dtype=int,
        )
        in_query[query_tokens] = False
        matches = candidates[
            threshold.denominator * overlap
            >= threshold.numerator * (sizes[query] + counts - overlap)
        ]
        links[query] += copies[matches].sum()
        links[matches] += copies[query]
        if (labels[matches] != labels[query]).any():
            merged = np.append(labels[matches], labels[query])
            labels[np.isin(labels, merged)] = merged.min()
    return pa.table(
        {"node": nodes, "label": labels, "links": links, "block": tile["block"]}
    ).filter(links > 0)


def _row_key() -> Column:
    """Build a key from doc_id and a hash of the text, to distinguish rows with null or duplicate ids."""
    return F.concat_ws(":", "doc_id", F.xxhash64("text"))


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose sets of ``width``-word shingles have a Jaccard similarity of at least ``threshold``.

    Texts are lower-cased (A-Z) and split on whitespace. A text with fewer than ``width`` words is a single shingle,
    and one that is null or has no words has no links. Shingles are compared by hash. Each task holds one block and
    one shard of the nodes that probe it, each of about ``block_shingles`` shingles; this does not affect results.
    """

    width: int = 5
    threshold: float = 0.8
    block_shingles: int = 1 << 19

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need at least one word, and the threshold must be above 0 and at most 1."
            )

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return doc_id, ``n_shingles``, ``component_id`` and ``n_links`` for each row of ``docs`` (doc_id, text).

        The component id is the smallest doc_id in the connected component, and is null only if all its ids are null.
        Duplicate rows count as copies that link to each other. An empty input gives an empty result, and other
        columns are ignored.
        """
        # Jaccard distance is a metric, so sets within half the allowed distance of a centre all link to each other.
        components = self._classified(docs, closeness=(1 + self._ratio) / 2)
        return components.selectExpr(
            "doc_id", "size AS n_shingles", "component_id", "n_links"
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Return the row with the smallest doc_id in each component, with all columns. Duplicate rows are kept once."""
        key = unique_column_name(docs, "key")
        # Link counts are not needed here, so every node that links to a centre can be treated as part of its clique.
        key_stats = (
            self._classified(docs, closeness=self._ratio)
            .groupBy(F.col("key").alias(key))
            .agg(F.bool_or("is_first").alias("stays"), F.count("*").alias("rows"))
        )
        duplicate_keys = written(
            key_stats.filter("NOT stays OR rows > 1"), "duplicates"
        )
        keyed = docs.withColumn(key, _row_key())
        unique = keyed.join(
            broadcast_if_small(duplicate_keys.select(key)), key, "left_anti"
        )
        repeated = keyed.join(
            broadcast_if_small(duplicate_keys.filter("stays").select(key)),
            key,
            "left_semi",
        )
        return unique.union(repeated.dropDuplicates([key])).drop(key)

    @property
    def _ratio(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    @property
    def _shares_enough(self) -> str:
        """SQL predicate for whether ``count`` shared prefix shingles are enough for a set of this ``size`` to link."""
        return f"count >= {_SHARED_PREFIX} OR {self._ratio.denominator} * count >= {self._ratio.numerator} * size"

    @property
    def _parts(self) -> Column:
        """Aggregate expression for the number of blocks or shards that a group of nodes needs."""
        return F.ceil(F.expr(_TOTAL_WEIGHT_EXPR) / self.block_shingles)

    def _classified(self, docs: DataFrame, closeness: Fraction) -> DataFrame:
        """Compute each row's component and link count.

        Sets with a similarity of at least ``closeness`` to the same centre are treated as linked to each other.
        """
        texts = docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            _row_key().alias("key"),
            encode_utf8().alias("text"),
        )
        with scratch_scope(docs.sparkSession) as persist_result:
            log_freqs = docs.sparkSession.sparkContext.broadcast(
                _build_frequency_table(texts, self.width)
            )
            compute_profiles = partial(
                _compute_shingle_profiles, self.width, self._ratio, log_freqs
            )
            schema = (
                "doc_id long, key string, digest binary, size long, prefix array<long>"
            )
            profiles = written(texts.mapInArrow(compute_profiles, schema), "profiles")
            log_freqs.unpersist()
            nodes = written(_deduplicate_shingle_sets(profiles), "nodes")
            node_links = written(self._links(texts, nodes, closeness), "links")
            result = lookup_join(
                profiles.drop("prefix"),
                _summarize_components(nodes, node_links),
                "digest",
                "left",
            ).selectExpr(
                "doc_id",
                "key",
                "size",
                "IF(size > 0, first.doc_id, doc_id) AS component_id",
                "size = 0 OR first.key = key AS is_first",
                "zeroifnull(n_links) AS n_links",
            )
            return persist_result(result, "components")

    def _links(
        self, texts: DataFrame, nodes: DataFrame, closeness: Fraction
    ) -> DataFrame:
        """Return edges from each node to a ``label`` in its component, with partial ``links`` counts to sum per node."""
        search = partial(_search, texts, nodes, self.width)
        postings = written(_find_shared_prefixes(nodes), "postings")
        node_families = written(self._homes(postings), "homes")
        cliques = self._crowds(postings, node_families, partial(search, closeness))
        members = written(self._blocks(node_families, cliques), "blocks")
        matches = search(
            self._ratio, self._seats(members, self._meetings(postings, members))
        )
        return matches.drop("block").union(_link_within_cliques(cliques, nodes))

    def _homes(self, postings: DataFrame) -> DataFrame:
        """Assign a ``family`` (blocking key) to each node that may have links, and compute its prefix ``popularity``."""
        return (
            postings.groupBy("node", "size")
            .agg(
                F.count("*").alias("count"),
                F.sum("holders").alias("popularity"),
                F.expr("min(struct(-holders, token)).token AS token"),
            )
            .filter(self._shares_enough)
            .selectExpr(
                "node",
                "size",
                "popularity",
                "xxhash64(token, floor(log2(size))) AS family",
            )
        )

    def _crowds(
        self,
        postings: DataFrame,
        node_families: DataFrame,
        search: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Return the nodes that ``search`` matches to the centre of a large family, with that centre as ``crowd``.

        A node that matches several centres is assigned to the one with the most matches, to avoid splitting cliques.
        """
        centre = F.expr("max(struct(popularity, node)).node AS node")
        large_families = (
            node_families.groupBy("family")
            .agg(centre, self._parts.alias("blocks"))
            .filter("blocks > 1")
        )
        centres = written(
            large_families.selectExpr("node", "node AS crowd", "node AS block"),
            "centres",
        )
        if centres.isEmpty():
            return centres.drop("block")
        centre_tokens = written(
            postings.join(broadcast_if_small(centres), "node").select("token", "block"),
            "centre-prefixes",
        )
        matches = written(
            search(
                self._seats(
                    centres,
                    lookup_join(postings, broadcast_if_small(centre_tokens), "token"),
                )
            ),
            "close",
        )
        candidates = lookup_join(
            matches,
            matches.groupBy("block").agg(F.count("*").alias("followers")),
            "block",
        )
        return written(
            candidates.groupBy("node").agg(
                F.expr("max(struct(followers, block)).block AS crowd")
            ),
            "crowds",
        )

    def _blocks(self, node_families: DataFrame, cliques: DataFrame) -> DataFrame:
        """Return each node's ``block``, family ``weight`` and clique (``crowd``), if any. A clique is its own family."""
        node_families = node_families.join(cliques, "node", "left").selectExpr(
            "node",
            "size",
            "crowd",
            "IF(crowd IS NULL, family, xxhash64(crowd)) AS family",
        )
        family_stats = node_families.groupBy("family").agg(
            F.expr(_TOTAL_WEIGHT_EXPR).alias("weight"), self._parts.alias("blocks")
        )
        return lookup_join(node_families, family_stats, "family").selectExpr(
            "node",
            "weight",
            "crowd",
            "xxhash64(family, pmod(xxhash64(node), blocks)) AS block",
        )

    def _meetings(self, postings: DataFrame, members: DataFrame) -> DataFrame:
        """Return one row per prefix shingle that a node shares with a ``block`` outside its own block and clique.

        For any two blocks, the one with the lower family weight probes the other, so each pair is compared exactly once.
        """
        numerator = self._ratio.numerator
        denominator = self._ratio.denominator
        can_probe = F.expr(
            "(weight < host_weight OR weight = host_weight AND block < host)"
            f" AND {denominator} * size >= {numerator} * smallest AND {denominator} * largest >= {numerator} * size"
        )
        member_postings = postings.drop("holders").join(members, "node")
        target_blocks = (
            member_postings.withColumnsRenamed(
                {"block": "host", "weight": "host_weight", "crowd": "host_crowd"}
            )
            .groupBy("token", "host", "host_weight", "host_crowd")
            .agg(F.min("size").alias("smallest"), F.max("size").alias("largest"))
        )
        non_clique_postings = member_postings.filter("crowd IS NULL")
        clique_postings = member_postings.filter("crowd IS NOT NULL")
        # Filter out a clique's own blocks once per clique, before joining its individual members.
        clique_tokens = clique_postings.select("token", "crowd").distinct()
        external_blocks = lookup_join(
            target_blocks,
            clique_tokens,
            "token",
            where=F.expr("crowd IS DISTINCT FROM host_crowd"),
        )
        return (
            lookup_join(non_clique_postings, target_blocks, "token", where=can_probe)
            .unionByName(
                lookup_join(
                    clique_postings,
                    external_blocks,
                    ["token", "crowd"],
                    where=can_probe,
                )
            )
            .selectExpr("node", "size", "host AS block")
        )

    def _seats(self, members: DataFrame, prefix_matches: DataFrame) -> DataFrame:
        """Assign nodes to tiles (block, shard), flagging each assignment as ``indexed``, ``searching`` or both."""
        probes = written(
            prefix_matches.groupBy("node", "size", "block")
            .count()
            .filter(self._shares_enough),
            "visits",
        )
        shard_counts = probes.groupBy("block").agg(self._parts.alias("shards"))
        probe_side = lookup_join(probes, shard_counts, "block").selectExpr(
            "node",
            "block",
            "pmod(xxhash64(node, block), shards) AS shard",
            "false AS indexed",
            "true AS searching",
        )
        build_side = (
            lookup_join(members, shard_counts, "block", "left")
            .filter("crowd IS NULL OR shards IS NOT NULL")
            .selectExpr("*", "explode(sequence(0L, coalesce(shards, 1) - 1)) AS shard")
            .selectExpr(
                "node",
                "block",
                "shard",
                "true AS indexed",
                "crowd IS NULL AND shard = 0 AS searching",
            )
        )
        return written(build_side.union(probe_side), "seats")


def _search(
    texts: DataFrame,
    nodes: DataFrame,
    width: int,
    threshold: Fraction,
    seats: DataFrame,
) -> DataFrame:
    """Run the similarity join on each tile, using the tile assignments in ``seats``.

    For each tile and linked node, return the smallest node connected to it in that tile and its linked document count.
    """
    assigned_nodes = written(
        nodes.join(seats, "node", "left_semi").select("node", "copies", "first.key"),
        "wanted",
    )
    node_texts = (
        lookup_join(texts.drop("doc_id"), broadcast_if_small(assigned_nodes), "key")
        .drop("key")
        .dropDuplicates(["node"])
    )
    return (
        node_texts.join(seats, "node")
        .groupBy("block", "shard")
        .applyInArrow(
            lambda tile: _join_tile(width, threshold, tile),
            "node long, label long, links long, block long",
        )
    )


def _find_shared_prefixes(nodes: DataFrame) -> DataFrame:
    """Return each node's prefix shingles (``token``) that other nodes share, with their node counts (``holders``)."""
    prefixes = nodes.select("node", "size", F.explode("prefix").alias("token"))
    return lookup_join(
        prefixes,
        prefixes.groupBy("token")
        .agg(F.count("*").alias("holders"))
        .filter("holders > 1"),
        "token",
    )


def _link_within_cliques(cliques: DataFrame, nodes: DataFrame) -> DataFrame:
    """Label each clique member with its centre, and count the documents of all other members as its links."""
    members = cliques.join(nodes.select("node", "copies"), "node")
    totals = members.groupBy("crowd").agg(F.sum("copies").alias("total"))
    return lookup_join(members, totals, "crowd").selectExpr(
        "node", "crowd AS label", "total - copies AS links"
    )


def _deduplicate_shingle_sets(profiles: DataFrame) -> DataFrame:
    """Return one node per distinct non-empty set, with its number of ``copies`` and the ``first`` by id, nulls last."""
    return (
        profiles.filter("size > 0")
        .groupBy("digest", "size")
        .agg(
            F.count("*").alias("copies"),
            F.expr("min(struct(doc_id IS NULL AS nameless, doc_id, key)) AS first"),
            F.first("prefix").alias("prefix"),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )


def _summarize_components(nodes: DataFrame, node_links: DataFrame) -> DataFrame:
    """For each set digest, return the ``first`` document of its component and the ``n_links`` of each copy."""
    components = connected_components(node_links.selectExpr("node AS a", "label AS b"))
    link_counts = node_links.groupBy("node").agg(F.sum("links").alias("links"))
    labelled = (
        nodes.join(components, "node", "left")
        .join(link_counts, "node", "left")
        .selectExpr(
            "digest",
            "first",
            "coalesce(component, node) AS component",
            "zeroifnull(links) + copies - 1 AS n_links",
        )
    )
    labelled = written(labelled, "classes")
    first_docs = labelled.groupBy("component").agg(F.min("first").alias("first"))
    return lookup_join(labelled.drop("first"), first_docs, "component").drop(
        "component"
    )
