"""Link analysis of clients who share passport or phone numbers.

Clients are never joined pairwise, since one phone number may be shared by millions. Instead, the graph's nodes
are the shared identifiers, and its edges are the few clients who share both their passport and their phone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.graph import connected_components, find_nearest_origins
from tillwatch.operators.skew import lookup_join
from tillwatch.session import written


def _find_shared_identifiers(clients: DataFrame) -> DataFrame:
    """Return a (``client_id``, ``node``) row for each identifier that a client shares with another client."""
    identifiers = clients.selectExpr(
        "client_id",
        "explode(array('passport:' || nullif(passport_num, ''), 'phone:' || nullif(phone, ''))) AS node",
    ).dropna()
    shared_nodes = identifiers.groupBy("node").count().filter("count > 1")
    return written(
        lookup_join(identifiers, shared_nodes, "node", "left_semi"), "shared-values"
    )


def _build_edges(shared_identifiers: DataFrame) -> DataFrame:
    return (
        shared_identifiers.groupBy("client_id")
        .agg(F.min("node").alias("a"), F.max("node").alias("b"))
        .select("a", "b")
    )


def find_linked_client_groups(clients: DataFrame) -> DataFrame:
    """Return each client with the lowest client ID (``group_id``) and the size of their connected component."""
    shared_identifiers = _find_shared_identifiers(clients)
    members = (
        lookup_join(
            shared_identifiers,
            connected_components(_build_edges(shared_identifiers)),
            "node",
            "left",
        )
        .selectExpr("client_id", "coalesce(component, node) AS component")
        .distinct()
    )
    groups = members.groupBy("component").agg(
        F.expr("min(client_id) AS group_id"), F.expr("count(*) AS group_size")
    )
    return clients.join(
        lookup_join(members, groups, "component"), "client_id", "left"
    ).selectExpr(
        "client_id",
        "coalesce(group_id, client_id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )


def compute_distance_to_blacklist(
    clients: DataFrame, blacklist: DataFrame
) -> DataFrame:
    """Return clients connected to a blacklisted client, with the number of ``hops`` to the ``nearest_listed`` one."""
    shared_identifiers = _find_shared_identifiers(clients)
    blacklisted_passports = blacklist.select("passport_num").distinct()
    blacklisted_clients = lookup_join(
        clients, blacklisted_passports, "passport_num", "left_semi"
    ).select("client_id")
    origins = (
        shared_identifiers.join(blacklisted_clients, "client_id")
        .groupBy("node")
        .agg(F.expr("min(client_id) AS origin"))
    )
    linked_clients = lookup_join(
        shared_identifiers,
        find_nearest_origins(_build_edges(shared_identifiers), origins),
        "node",
    )
    return (
        linked_clients.selectExpr(
            "client_id", "hops + 1 AS hops", "origin AS nearest_listed"
        )
        .unionByName(
            blacklisted_clients.selectExpr(
                "client_id", "0 AS hops", "client_id AS nearest_listed"
            )
        )
        .groupBy("client_id")
        .agg(F.expr("min(struct(hops, nearest_listed)) AS nearest"))
        .select("client_id", "nearest.*")
    )
