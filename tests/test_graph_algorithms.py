"""Test path, connected component and dominator algorithms against a reference breadth-first search."""

from collections import defaultdict
from itertools import pairwise
from random import Random

import pytest

from sensorweave.operators.components import component_roots
from sensorweave.operators.paths import ancestors, dominators, nearest_targets
from sensorweave.workspace import IterationState
from tests.building import table
from tests.comparing import to_tuples, sorted_rows


def _generate_graphs() -> tuple[list[tuple[str, str]], list[str]]:
    """Return edges and targets for disjoint random graphs of varying density, plus a chain, ring, ladder and hub."""
    rng, edges, targets = Random(1), [], ["alone"]
    for graph_id in range(60):
        nodes = [f"g{graph_id}-{n}" for n in range(rng.randint(2, 14))]
        edges += [
            tuple(rng.choices(nodes, k=2))
            for _ in range(int(len(nodes) * rng.uniform(0.8, 2.2)))
        ]
        targets += rng.choices(nodes, k=rng.choice([0, 1, 1, 2]))
    chain, ring, left, right = (
        [f"{name}-{n}" for n in rng.sample(range(size), size)]
        for name, size in (("chain", 120), ("ring", 9), ("left", 6), ("right", 6))
    )
    edges += [
        *pairwise(chain),
        *pairwise([*ring, ring[0]]),
        *pairwise(left),
        *pairwise(right),
    ]
    edges += [
        *zip(left, right),
        *zip(right, left),
        *((f"leaf-{n}", "hub") for n in range(50)),
        ("hub", left[0]),
    ]
    return edges, [*targets, chain[-1], right[-1]]


EDGES, TARGETS = _generate_graphs()
NODES = sorted({node for edge in EDGES for node in edge}.union(TARGETS))


def _build_adjacency(edges) -> dict[str, set[str]]:
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
    return adjacency


SUCCESSORS = _build_adjacency(EDGES)
PREDECESSORS = _build_adjacency(edge[::-1] for edge in EDGES)


def _shortest_distances(adjacency, sources, excluded_node=None) -> dict[str, int]:
    distances, frontier, distance = {}, set(sources) - {excluded_node}, 0
    while frontier:
        distances |= dict.fromkeys(frontier, distance)
        frontier = (
            {dst for node in frontier for dst in adjacency[node]}
            - distances.keys()
            - {excluded_node}
        )
        distance += 1
    return distances


@pytest.fixture
def edges(spark):
    return table(spark, "s string, o string", EDGES)


@pytest.fixture
def targets(spark):
    return table(spark, "node string", zip(TARGETS))


@pytest.fixture
def steps(monkeypatch):
    """Record each ``IterationState.store`` call in a list so tests can count iterations."""
    recorded_steps = []
    original_store = IterationState.store

    def record_and_store(self, state, pending):
        recorded_steps.append(self.steps)
        return original_store(self, state, pending)

    monkeypatch.setattr(IterationState, "store", record_and_store)
    return recorded_steps


def test_ancestors_returns_minimum_depth(edges, steps):
    expected = [
        (node, *entry)
        for node in NODES
        for entry in _shortest_distances(SUCCESSORS, [node]).items()
        if entry[1]
    ]
    assert sorted_rows(ancestors(edges)) == sorted(expected)
    assert len(steps) <= 8


def test_nearest_targets_ranks_by_distance_then_node_id(edges, targets, steps):
    expected = []
    for node in NODES:
        reachable = [
            (hops, dst)
            for dst, hops in _shortest_distances(SUCCESSORS, [node]).items()
            if dst in TARGETS
        ]
        if reachable:
            expected.append((node, *min(reachable)))
    assert sorted_rows(nearest_targets(edges, targets)) == expected
    assert len(steps) <= 12


def test_dominators_match_brute_force_node_removal(edges, targets):
    connected = _shortest_distances(PREDECESSORS, TARGETS).keys()
    expected = [
        (node, removed)
        for removed in connected
        for node in connected
        - _shortest_distances(PREDECESSORS, TARGETS, removed).keys()
        - {removed}
    ]
    assert sorted_rows(dominators(edges, targets)) == sorted(expected)


def test_component_root_is_minimum_node_id(edges, steps):
    undirected_adjacency = _build_adjacency([*EDGES, *(edge[::-1] for edge in EDGES)])
    roots = [
        (node, min(_shortest_distances(undirected_adjacency, [node]))) for node in NODES
    ]
    assert sorted_rows(component_roots(edges)) == [
        (node, root) for node, root in roots if node != root
    ]
    assert len(steps) <= 12


def test_self_loops_are_ignored(spark):
    self_loops_df = table(spark, "s string, o string", [("a", "a")])
    assert (
        to_tuples(ancestors(self_loops_df))
        == to_tuples(component_roots(self_loops_df))
        == []
    )
