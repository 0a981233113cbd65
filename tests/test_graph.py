"""Tests for the graph algorithms against breadth-first search, on a graph with long chains, cycles, a hub and a DAG."""

import random
from collections import defaultdict
from functools import cache

import pytest

from tabsync.operators import graph, skew
from tests.comparing import assert_rows_equal

_RNG = random.Random(0)
EDGES = sorted(
    {(f"chain{n * 37 % 71}", f"chain{(n + 1) * 37 % 71}") for n in range(70)}
    | {("chain0", "chain40")}
    | {(f"ring{n}", f"ring{(n + 1) % 3}") for n in range(3)}
    | {
        ("before", "ring0"),
        ("ring1", "after"),
        ("after", "later"),
        ("pair0", "pair1"),
        ("pair1", "pair0"),
    }
    | {edge for n in range(15) for edge in ((f"in{n}", "hub"), ("hub", f"out{n}"))}
    | {tuple(f"dag{n}" for n in sorted(_RNG.sample(range(15), 2))) for _ in range(25)}
)
NODES = sorted({node for edge in EDGES for node in edge})


def distances(start, edges):
    successors = defaultdict(set)
    for source, target in edges:
        successors[source].add(target)
    hops_by_node, frontier, hops = {}, {start}, 0
    while frontier:
        hops_by_node |= dict.fromkeys(frontier, hops)
        frontier, hops = {
            target for node in frontier for target in successors[node]
        } - set(hops_by_node), hops + 1
    return hops_by_node


@pytest.fixture(params=[False, True], ids=["plain", "salted"])
def links(request, frame, monkeypatch):
    if request.param:
        monkeypatch.setattr(skew, "ROWS_PER_SALT", 40)
    return frame("source STRING, target STRING", EDGES)


def test_shortest_paths(links):
    expected = [
        (start, node, hops)
        for start in NODES
        for node, hops in distances(start, EDGES).items()
        if hops
    ]
    assert_rows_equal(graph.shortest_paths(links), expected)


def test_shortest_paths_from_selected_sources(frame, links):
    sources = ["chain0", "before", "in3", "unlinked"]
    actual_df = graph.shortest_paths_from(
        frame("source STRING", [(source,) for source in sources]), links
    )
    assert_rows_equal(
        actual_df,
        [
            (start, *node_hops)
            for start in sources
            for node_hops in distances(start, EDGES).items()
        ],
    )


def test_connected_components(links):
    undirected_edges = EDGES + [(target, source) for source, target in EDGES]
    component_ids = {node: min(distances(node, undirected_edges)) for node in NODES}
    assert_rows_equal(
        graph.connected_groups(links),
        [
            (node, component_id)
            for node, component_id in component_ids.items()
            if node != component_id
        ],
    )


def test_longest_path_depths(links):
    cycle_nodes = {
        source for source, target in EDGES if source in distances(target, EDGES)
    }
    reachable_from_cycle = {
        node for start in cycle_nodes for node in distances(start, EDGES)
    }

    @cache
    def depth(node):
        return max(
            (depth(source) + 1 for source, target in EDGES if target == node), default=0
        )

    target_nodes = {target for _, target in EDGES}
    assert_rows_equal(
        graph.longest_path_depths(links),
        [
            (node, None if node in reachable_from_cycle else depth(node))
            for node in target_nodes
        ],
    )


def test_longest_path_depths_completes_when_many_iterations_are_needed(frame):
    edges_df = frame(
        "source STRING, target STRING",
        [(str(n), str(n + step)) for n in range(26) for step in (1, 2)],
    )
    assert_rows_equal(
        graph.longest_path_depths(edges_df),
        [(str(n), min(n, 26)) for n in range(1, 28)],
    )
