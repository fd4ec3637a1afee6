"""Tests for connected components and shortest paths against a reference breadth-first search in Python."""

import re
from collections import defaultdict
from itertools import batched, pairwise, product
from random import Random

import pytest

from tests.support import plain
from tests.support.compare import as_sorted_tuples
from tests.support.tables import read_table
from wagemill.operators import graph
from wagemill.operators.components import connected_components
from wagemill.operators.graph import find_nearest_targets
from wagemill.plans.analysis.careers import career_families, steps_to_high_pay
from wagemill.storage import files
from wagemill.storage.scratch import scratch_root


def all_pairs_distances(edges, nodes):
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
    result = {}
    for start in nodes:
        distances, frontier, hops = {}, {start}, 0
        while frontier:
            distances |= dict.fromkeys(frontier, hops)
            frontier, hops = {
                dst for src in frontier for dst in adjacency[src]
            } - distances.keys(), hops + 1
        result[start] = distances
    return result


def expected_components(edges, nodes):
    reachable = all_pairs_distances([*edges, *(edge[::-1] for edge in edges)], nodes)
    return {node: frozenset(distances) for node, distances in reachable.items()}


def expected_routes(edges, nodes, targets):
    return sorted(
        (
            node,
            *min(
                ((hops, dst) for dst, hops in distances.items() if dst in targets),
                default=(None, None),
            ),
        )
        for node, distances in all_pairs_distances(edges, nodes).items()
    )


def read_edges_and_nodes(source):
    rows = read_table(source, "related_occupations")
    edges = [
        tuple(plain.clean_row(row, ["onet_soc_code", "related_code", "tier"]).values())
        for row in rows
    ]
    edges = [
        edge
        for edge in edges
        if all(re.fullmatch(plain.CHILD_CODE_PATTERN, code or "") for code in edge[:2])
    ]
    return edges, {code for edge in edges for code in edge[:2]}


def test_career_families(spark, source):
    edges, codes = read_edges_and_nodes(source)
    components = expected_components(
        [edge[:2] for edge in edges if edge[2] == "close"], codes
    )
    assert as_sorted_tuples(career_families(spark, source)) == sorted(
        (code, min(members), len(members)) for code, members in components.items()
    )


def test_steps_to_high_pay(spark, source):
    edges, codes = read_edges_and_nodes(source)
    mean_wages = plain.mean_wage_by_occupation(source)
    targets = {
        code for code in codes if round(mean_wages.get(code[:7], 0), 2) >= 90_000
    }
    transition_edges = [edge[:2] for edge in edges if edge[2] in ("close", "near")]
    assert targets
    assert as_sorted_tuples(steps_to_high_pay(spark, source)) == expected_routes(
        transition_edges, codes, targets
    )


@pytest.fixture
def tangle():
    """Return the edges and nodes of a graph with shuffled node IDs.

    The graph contains a long chain, a hub, a cycle, random edges, a self-loop and duplicate edges.
    """
    rng = Random(4)
    nodes = [f"n{number:03}" for number in rng.sample(range(400), 400)]
    edges = [*pairwise(nodes[:90]), *((node, nodes[100]) for node in nodes[101:200])]
    edges += pairwise([*nodes[200:206], nodes[200]])
    edges += [
        (rng.choice(nodes[180:199] + nodes[210:390]), rng.choice(nodes[210:390]))
        for _ in range(260)
    ]
    return [*edges, *edges[:30], (nodes[399], nodes[399])], nodes


@pytest.mark.usefixtures("like_a_cluster")
def test_connected_components_match_reference_and_leave_one_scratch_table(
    spark, tangle
):
    edges, nodes = tangle
    scratch_dir = f"{scratch_root(spark)}/wagemill"
    tables_before = files.names(spark, scratch_dir)
    components_df = connected_components(spark.createDataFrame(edges, ["src", "dst"]))
    assert as_sorted_tuples(components_df) == sorted(
        (node, min(members))
        for node, members in expected_components(edges, nodes).items()
        if min(members) < node
    )
    assert len(files.names(spark, scratch_dir)) == len(tables_before) + 1


def test_nearest_targets_match_reference(spark, tangle):
    edges, nodes = tangle
    targets = {nodes[89], nodes[100], *nodes[300:306]}
    routes_df = find_nearest_targets(
        spark.createDataFrame(edges, ["src", "dst"]),
        spark.createDataFrame(zip(targets), ["node"]),
    )
    assert as_sorted_tuples(routes_df) == [
        route
        for route in expected_routes(edges, nodes, targets)
        if route[1] is not None
    ]


def test_nearest_targets_converge_quickly_on_shuffled_chain_and_ladder_graphs(
    spark, monkeypatch
):
    nodes = [f"n{number:04}" for number in Random(9).sample(range(1500), 1500)]
    chain, bidirectional_chain, ladder = batched(nodes, 500)
    edges = [
        *pairwise(chain),
        *pairwise(bidirectional_chain),
        *pairwise(bidirectional_chain[::-1]),
    ]
    edges += [
        edge for layers in pairwise(batched(ladder, 2)) for edge in product(*layers)
    ]
    targets = {chain[-1], bidirectional_chain[0], *ladder[-2:]}
    calls = []
    original_improved = graph._improved
    monkeypatch.setattr(
        graph, "_improved", lambda *args: calls.append(args) or original_improved(*args)
    )
    routes_df = find_nearest_targets(
        spark.createDataFrame(edges, ["src", "dst"]),
        spark.createDataFrame(zip(targets), ["node"]),
    )
    assert as_sorted_tuples(routes_df) == expected_routes(edges, nodes, targets)
    assert len(calls) < 20
