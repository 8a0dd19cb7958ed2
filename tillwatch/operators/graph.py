"""Iterative graph algorithms implemented with joins and aggregations.

Adjacency lists are never built, so a high-degree node with a third of all edges is handled like any
other node. Each iteration is checkpointed to shared storage, which truncates the query plan and
lets the result survive executor loss.
"""

from __future__ import annotations

from functools import partial
from itertools import count

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillwatch.operators.bags import union_all
from tillwatch.operators.skew import lookup_join
from tillwatch.session import run_concurrently, scratch_scope, written

_WALK_STEPS_PER_WRITE = 2

# Contracting a node adds shortcuts between its neighbours. Degree 6 is enough to shrink ladder graphs and adds few edges.
_MAX_BYPASSED_DEGREE = 6


def _write_and_count(rows: DataFrame, condition: str) -> tuple[DataFrame, int]:
    """Checkpoint one iteration and count the rows that match ``condition`` during the write."""
    observation = Observation()
    materialized_df = written(
        rows.observe(observation, F.expr(f"count_if({condition}) AS matches")), "graph"
    )
    return materialized_df, observation.get["matches"]


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected ``edges`` (a, b) with the minimum node id in its ``component``.

    Uses the alternating large-star/small-star algorithm from Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014). The number of iterations is logarithmic in the length of a chain.
    """
    links = edges.filter("a != b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b")
    while True:
        # Large-star: connect a node's larger neighbours to the minimum node in its neighbourhood.
        min_neighbours = links.groupBy(F.col("a").alias("b")).agg(
            F.min("b").alias("lowest")
        )
        large_star = lookup_join(links, min_neighbours, "b", "left").selectExpr(
            "a", "coalesce(lowest, b) AS b", "lowest IS NOT NULL AS moved"
        )
        # Small-star: connect a node and its smaller neighbours to the minimum among them.
        min_neighbours = large_star.groupBy("a").agg(F.min("b").alias("lowest"))
        small_star = lookup_join(large_star, min_neighbours, "a").selectExpr(
            "IF(b = lowest, a, b) AS a", "lowest AS b", "moved OR b != lowest AS moved"
        )
        links, num_changed = _write_and_count(
            small_star.groupBy("a", "b").agg(F.max("moved").alias("moved")), "moved"
        )
        if not num_changed:
            return links.selectExpr(
                "explode(array(a, b)) AS node", "b AS component"
            ).distinct()


def find_nearest_origins(edges: DataFrame, origins: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its nearest ``origin`` and the distance in ``hops``.

    ``origins`` has one row per source ``node``, labelled by ``origin``. Ties go to the lowest label.
    Each iteration propagates labels across one edge and concurrently contracts some low-degree nodes.
    Chains, trees and ladder graphs shrink geometrically, so they take a logarithmic number of iterations.
    """
    spark = edges.sparkSession
    with scratch_scope(spark) as persist_result:
        labels = written(
            origins.selectExpr("node", "struct(0 AS hops, origin) AS label"), "graph"
        )
        origin_nodes = labels.select("node")
        directed_edges = (
            edges.filter("a != b")
            .selectExpr("stack(2, a, b, b, a) AS (node, target)")
            .distinct()
        )
        weighted_edges = written(
            directed_edges.selectExpr(
                "node", "target", "1 AS length", "false AS bypassed"
            ),
            "graph",
        )
        for seed in count():
            tasks = [
                partial(_hand_on, labels, weighted_edges),
                partial(_contract_low_degree_nodes, weighted_edges, origin_nodes, seed),
            ]
            (labels, num_improved), weighted_edges = run_concurrently(spark, tasks)
            if not num_improved:
                return persist_result(labels.select("node", "label.*"), "graph")


def _hand_on(labels: DataFrame, edges: DataFrame) -> tuple[DataFrame, int]:
    """Relax every edge once and return the updated labels and the number of nodes whose label improved."""
    candidate_labels = lookup_join(
        edges, labels.selectExpr("node AS target", "label"), "target"
    ).selectExpr(
        "node", "struct(label.hops + length AS hops, label.origin AS origin) AS offer"
    )
    min_labels = (
        union_all([labels, candidate_labels])
        .groupBy("node")
        .agg(F.min("label").alias("held"), F.min("offer").alias("offer"))
    )
    updated_labels = min_labels.selectExpr(
        "node",
        "least(held, offer) AS label",
        "NOT least(held, offer) <=> held AS improved",
    )
    return _write_and_count(updated_labels, "improved")


def _contract_low_degree_nodes(
    edges: DataFrame, origin_nodes: DataFrame, seed: int
) -> DataFrame:
    """Select an independent set of low-degree nodes and replace their incoming edges with shortcuts to their targets.

    A contracted (``bypassed``) node keeps its outgoing edges. Its out-degree stays low because its targets
    then form a clique. ``origin_nodes`` are never contracted, and distances to them are preserved.
    """
    active_edges = edges.filter("NOT bypassed")
    candidates = (
        active_edges.groupBy("node")
        .count()
        .filter(F.col("count") <= _MAX_BYPASSED_DEGREE)
        .join(origin_nodes, "node", "left_anti")
        .selectExpr(
            "node", f"struct(count, xxhash64(node, {seed}) AS luck, node) AS lot"
        )
    )
    neighbour_priorities = lookup_join(
        active_edges, candidates.selectExpr("node AS target", "lot AS rival"), "target"
    )
    priorities = (
        union_all([candidates, neighbour_priorities])
        .groupBy("node")
        .agg(F.min("lot").alias("lot"), F.min("rival").alias("rival"))
    )
    selected_nodes = priorities.filter("lot <= least(lot, rival)").selectExpr(
        "node", "true AS drawn"
    )
    flagged_edges = written(lookup_join(edges, selected_nodes, "node", "left"), "graph")
    outgoing_edges = flagged_edges.filter("drawn").selectExpr(
        "node AS target", "struct(target, length) AS rest"
    )
    redirected_edges = lookup_join(
        flagged_edges, outgoing_edges, "target", "left"
    ).selectExpr(
        "node",
        "coalesce(rest.target, target) AS target",
        "length + zeroifnull(rest.length) AS length",
        "bypassed OR drawn IS TRUE AS bypassed",
    )
    parallel_edges = redirected_edges.filter("node != target").groupBy(
        "node", "target", "bypassed"
    )
    return written(parallel_edges.agg(F.min("length").alias("length")), "graph")


def personalized_pagerank(
    links: DataFrame,
    base_weights: DataFrame,
    node: str,
    hub: str,
    num_iterations: int,
    restart_prob: float,
) -> DataFrame:
    """Compute personalised PageRank on a bipartite graph of distinct ``links`` between nodes and hubs.

    ``base_weights`` gives every linked node its ``base`` weight. In each iteration, nodes split their
    ``weight`` evenly among their hubs and hubs distribute it evenly back, with a fraction ``restart_prob``
    reset to the base weights. Pairs of nodes that share a hub are never materialised.
    """
    nodes = written(
        links.groupBy(node).agg(F.count("*").alias("degree")).join(base_weights, node),
        "walk",
    )
    enriched_links = written(lookup_join(links, nodes, node), "walk")
    weights = nodes.selectExpr(node, "base AS weight")
    for iteration in range(1, num_iterations + 1):
        hub_shares = (
            lookup_join(enriched_links, weights, node)
            .groupBy(hub)
            .agg(F.expr("avg(weight / degree) AS share"))
        )
        weight = restart_prob * F.max("base") + (1 - restart_prob) * F.sum("share")
        weights = (
            lookup_join(enriched_links, hub_shares, hub)
            .groupBy(node)
            .agg(weight.alias("weight"))
        )
        if iteration % _WALK_STEPS_PER_WRITE == 0 and iteration < num_iterations:
            weights = written(weights, "walk")
    return weights
