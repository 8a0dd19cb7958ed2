"""Test client linking and risk propagation against pure-Python reference implementations."""

import random
from collections import Counter, defaultdict
from unittest.mock import Mock

import pytest

from tests.helpers import (
    assert_same_rows,
    connect_duckdb,
    create_df,
    march_date,
    write_dataset,
)
from tillwatch.operators import graph
from tillwatch.plans import investigations
from tillwatch.plans.facts_sql import BLACKLIST_FACT, TRANSACTION_FACT


@pytest.fixture(scope="module")
def tangled_dir(tmp_path_factory):
    """Write a 300-client chain, two cycles (one blacklisted), a large group sharing one phone and a random graph."""
    rng = random.Random(1)
    identifiers = [(f"chain{i // 2}", f"chain{(i + 1) // 2}") for i in range(300)]
    identifiers += [
        (f"{prefix}{i // 2}", f"{prefix}{(i + 1) // 2 % 7}")
        for prefix in ("ring", "loop")
        for i in range(14)
    ]
    identifiers += [(f"crowd{i // 2}", "switchboard") for i in range(200)]
    identifiers += [
        (
            rng.choice([f"p{rng.randrange(90)}"] * 8 + ["", None]),
            rng.choice([f"p{rng.randrange(90)}", ""]),
        )
        for _ in range(250)
    ]
    rng.shuffle(identifiers)
    clients = [
        (str(i), None, None, None, None, passport, None, phone)
        for i, (passport, phone) in enumerate(identifiers)
    ]
    blacklisted = ["chain3", "chain40", "ring2", "crowd7", "p1", "p2", "p3", "nobody"]
    entries = [
        *[(passport, march_date(1), march_date(1), "file") for passport in blacklisted],
        ("loop1", None, march_date(1), "file"),
    ]
    return write_dataset(
        tmp_path_factory.mktemp("tangled"),
        dim_clients=clients,
        stg_passport_blacklist=entries,
    )


@pytest.fixture(params=["tangled_dir", "hostile_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def compute_client_distances(connection):
    clients = connection.execute(
        "SELECT client_id, passport_num, phone FROM dim_clients"
    ).fetchall()
    neighbours = {
        client[0]: {
            other[0]
            for other in clients
            if any(client[i] and client[i] == other[i] for i in (1, 2))
        }
        for client in clients
    }
    distances = {}
    for start in neighbours:
        visited, frontier, hops = {}, {start}, 0
        while frontier:
            visited |= dict.fromkeys(frontier, hops)
            frontier, hops = (
                set().union(*(neighbours[client] for client in frontier))
                - set(visited),
                hops + 1,
            )
        distances[start] = visited
    return distances


def test_linked_client_groups(spark, folder):
    expected = [
        (client, min(reachable), len(reachable))
        for client, reachable in compute_client_distances(
            connect_duckdb(folder)
        ).items()
    ]
    assert_same_rows(investigations.linked_client_groups(spark, folder), expected)


def test_distance_to_blacklist(spark, folder):
    connection, expected = connect_duckdb(folder), []
    connection.execute(
        f"SELECT client_id FROM dim_clients SEMI JOIN ({BLACKLIST_FACT}) USING (passport_num)"
    )
    blacklisted = connection.fetchall()
    for client, distances in compute_client_distances(connection).items():
        candidates = [
            (distances[other], other) for (other,) in blacklisted if other in distances
        ]
        expected += [(client, *min(candidates))] if candidates else []
    assert any(row[1] for row in expected)
    assert_same_rows(investigations.blacklist_link_distance(spark, folder), expected)


def test_long_branched_chain_converges_in_few_iterations(spark, monkeypatch):
    chain_edges = [(i, i + 1) for i in range(1000)]
    branch_edges = [(i, 2000 + i) for i in range(1000)]
    parallel_chain_edges = [(2000 + i, 2001 + i) for i in range(300, 600)]
    edges = chain_edges + branch_edges + parallel_chain_edges
    origins = {0: "b", 100: "a"}
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    expected = frontier = {node: (0, origin) for node, origin in origins.items()}
    while frontier:
        candidates = [
            ((hops + 1, origin), other)
            for node, (hops, origin) in frontier.items()
            for other in neighbours[node]
        ]
        frontier = {
            node: label
            for label, node in sorted(candidates, reverse=True)
            if node not in expected
        }
        expected = expected | frontier

    propagate_spy = Mock(wraps=graph._hand_on)
    monkeypatch.setattr(graph, "_hand_on", propagate_spy)
    actual_df = graph.find_nearest_origins(
        create_df(spark, edges, {"a": "int", "b": "int"}),
        create_df(spark, origins.items(), {"node": "int", "origin": "string"}),
    )
    assert_same_rows(actual_df, [(node, *label) for node, label in expected.items()])
    assert propagate_spy.call_count <= 30


def test_risk_propagation(spark, hostile_dir):
    connection = connect_duckdb(hostile_dir)
    edges = connection.execute(
        f"SELECT DISTINCT card_num, terminal FROM ({TRANSACTION_FACT})"
    ).fetchall()
    edges = [edge for edge in edges if None not in edge]
    card_degree = Counter(card for card, _ in edges)
    terminal_degree = Counter(terminal for _, terminal in edges)
    connection.execute(
        f"SELECT card_num FROM ({TRANSACTION_FACT}) SEMI JOIN chargebacks USING (trans_id)"
    )
    chargeback_cards = connection.fetchall()
    defrauded = {card for (card,) in chargeback_cards if card in card_degree}
    risk = seed_risk = {
        card: (card in defrauded) / len(defrauded) for card in card_degree
    }
    for _ in range(10):
        terminal_risk = defaultdict(float)
        for card, terminal in edges:
            terminal_risk[terminal] += risk[card] / card_degree[card]
        risk = {card: 0.15 * weight for card, weight in seed_risk.items()}
        for card, terminal in edges:
            risk[card] += 0.85 * terminal_risk[terminal] / terminal_degree[terminal]
    actual = investigations.card_risk_propagation(spark, hostile_dir).collect()
    assert {row.card_num: row.risk for row in actual} == pytest.approx(risk, abs=1e-12)
    assert {row.card_num for row in actual if row.defrauded} == defrauded
