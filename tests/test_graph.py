"""Check the graph algorithms against pure Python reference implementations."""

import random

import pyarrow as pa
import pytest

from catalog_press.operators.graph import (
    connected_components,
    nearest_targets,
    page_rank,
)
from tests.support import find_connected_components, group_by_label


def make_edge_df(spark, edges):
    return spark.createDataFrame(pa.table(list(zip(*edges)), names=["src", "dst"]))


def make_node_df(spark, nodes):
    return spark.createDataFrame(pa.table({"node": list(nodes)}))


@pytest.fixture
def edges():
    """Generate random edges with cycles, a high in-degree node and a high out-degree node."""
    rng = random.Random(5)
    random_edges = {(rng.randrange(80), rng.randrange(80)) for _ in range(70)}
    hub_edges = {(node, 0) for node in range(1, 15)} | {
        (20, node) for node in range(21, 35)
    }
    return sorted(
        {
            (src, dst)
            for src, dst in random_edges | hub_edges | {(40, 41), (41, 42), (42, 40)}
            if src != dst
        }
    )


def test_connected_components_handles_long_chain(spark, edges):
    edges = [*edges, *((node, node + 1) for node in range(100, 400))]
    labels = connected_components(make_edge_df(spark, [*edges, (500, 500)])).collect()
    assert group_by_label(labels) == find_connected_components(
        {node for edge in edges for node in edge}, edges
    )


def test_page_rank_matches_power_iteration(spark, either_route, edges):
    nodes, iterations = range(85), 7
    out_neighbors = {node: [dst for src, dst in edges if src == node] for node in nodes}
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(scores[node] for node in nodes if not out_neighbors[node])
        contributions = {
            node: sum(
                scores[src] / len(out_neighbors[src])
                for src, dst in edges
                if dst == node
            )
            for node in nodes
        }
        scores = {
            node: 0.15 / len(nodes)
            + 0.85 * (contributions[node] + dangling_mass / len(nodes))
            for node in nodes
        }

    ranks_df = page_rank(
        make_node_df(spark, nodes), make_edge_df(spark, edges), iterations, damping=0.85
    )
    assert dict(ranks_df.collect()) == pytest.approx(scores, rel=1e-12)


def test_nearest_targets_breaks_ties_by_smallest_target_id(spark, either_route, edges):
    targets = [3, 22, 23, 41, 99]
    expected = {target: (0, target) for target in targets}
    for _ in edges:
        for src, dst in edges:
            if dst in expected:
                candidate = (expected[dst][0] + 1, expected[dst][1])
                expected[src] = min(candidate, expected.get(src, candidate))

    result_df = nearest_targets(
        make_edge_df(spark, edges), make_node_df(spark, targets)
    )
    assert {row.node: (row.hops, row.target) for row in result_df.collect()} == expected
