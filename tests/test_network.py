"""Tests of the graph algorithms against in-memory references on random graphs, chains and cycles."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise
from random import Random

import pytest

from tallyhouse.analytics import network
from tests.support import make_dataframe, with_sequential_ids, rows_of


def tangle(seed, nodes, edges):
    rng = Random(seed)
    return [(rng.randrange(nodes), rng.randrange(nodes)) for _ in range(edges)]


def make_chained_cycles():
    cycle_edges = [
        (start + n, start + (n + 1) % 3) for start in range(0, 15, 3) for n in range(3)
    ]
    return cycle_edges + list(pairwise(range(0, 18, 3)))


GRAPHS = {
    "tangle": tangle(1, 40, 60) + [(3, 3)] * 2,
    "circles in a row": make_chained_cycles(),
    "one long circle": list(pairwise([*range(14), 0])),
    "no circle": [(0, 1), (1, 2), (0, 2), (2, 3), (7, 7)],
}


def compute_distances(edges, origin):
    distances, frontier = {origin: 0}, {origin}
    while frontier:
        hops = max(distances.values()) + 1
        frontier = {target for source, target in edges if source in frontier} - set(
            distances
        )
        distances |= dict.fromkeys(frontier, hops)
    return distances


@pytest.fixture(params=GRAPHS)
def edges(request):
    return [(str(source), str(target)) for source, target in GRAPHS[request.param]]


@pytest.fixture
def lines(spark, edges):
    debits = [
        {"sender_code": source, "receiver_code": target} for source, target in edges
    ]
    non_debits = [
        {"sender_code": target, "receiver_code": source, "amount": amount}
        for source, target in edges
        for amount in (0, -1)
    ]
    return make_dataframe(
        spark, "posted_lines", with_sequential_ids("line_id", debits + non_debits)
    )


def test_payment_hops_match_bfs_from_most_frequent_sender(lines, edges):
    out_degree = Counter(source for source, _ in edges)
    hops = compute_distances(
        edges, min(out_degree, key=lambda code: (-out_degree[code], code))
    )
    assert rows_of(network.trace_payment_hops(lines)) == [
        (
            code,
            n,
            min(
                (a for a, b in edges if b == code and hops.get(a) == n - 1),
                default=None,
            ),
        )
        for code, n in sorted(hops.items())
    ]


def test_circular_payment_groups_match_strongly_connected_components(lines, edges):
    reachable = {
        code: set(compute_distances(edges, code)) for edge in edges for code in edge
    }
    components = {
        code: {other for other in reachable[code] if code in reachable[other]}
        for code in reachable
    }
    assert rows_of(network.circular_payment_groups(lines)) == [
        (
            code,
            min(component),
            len(component),
            sum(10 for a, b in edges if a == code != b and b in component),
        )
        for code, component in sorted(components.items())
        if len(component) > 1
    ]


def test_client_identities_are_resolved_transitively(spark):
    chain = [
        (f"Firm {n // 2}", f"{'de' if n % 2 else ''}{100 + (n + 1) // 2}")
        for n in range(80)
    ]
    same_name_clients = [
        ("common name " if n % 2 else "Common Name", f"9{n}") for n in range(60)
    ]
    singletons = [("", ""), (" ", ""), ("Alone", "PL")]
    firms = [chain, same_name_clients, *([client] for client in singletons)]
    ids = iter(Random(2).sample(range(-50, 500), sum(map(len, firms))))
    components = [{next(ids): client for client in firm} for firm in firms]
    clients = [
        {"client_id": client_id, "client_name": name, "tax_id": tax_id}
        for firm in components
        for client_id, (name, tax_id) in firm.items()
    ]
    identities = network.group_client_identities(
        make_dataframe(spark, "client_register", clients)
    )
    assert rows_of(identities) == sorted(
        (client_id, max(firm), len(firm)) for firm in components for client_id in firm
    )
