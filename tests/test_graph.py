"""Tests for graph operators on long paths and large star graphs."""

import random
from collections import defaultdict

import pytest

from tablesync.operators import graph
from tablesync.operators.graph import find_terminal_nodes, connected_components
from tests.support import to_multiset, create_df


def test_finds_terminal_nodes_of_long_chains(spark, each_route):
    successors = {node: node + 1 for node in range(70)} | {
        node: 35 for node in range(100, 130)
    }

    def traverse(node):
        hops = 0
        while node in successors:
            node, hops = successors[node], hops + 1
        return node, hops

    actual_df = find_terminal_nodes(
        create_df(spark, successors.items(), "node long, next long")
    )
    assert to_multiset(actual_df) == to_multiset(
        [(node, *traverse(node)) for node in successors]
    )


@pytest.mark.parametrize("edges_per_chunk", [40, 10_000])
def test_connected_components_are_independent_of_chunk_size(
    spark, each_route, configure, monkeypatch, edges_per_chunk
):
    monkeypatch.setattr(graph, "_BATCHES_PER_CHUNK", 1)
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", edges_per_chunk)
    nodes = random.Random(0).sample(range(-(2**61), 2**61), 262)
    path = nodes[:200]
    star = nodes[200:260]
    pair = nodes[260:]
    edges = [
        *zip(path, path[1:]),
        *((leaf, star[0]) for leaf in star),
        pair,
        pair[::-1],
        (5, 5),
    ]

    nodes_by_component = defaultdict(list)
    for node, component in connected_components(
        create_df(spark, edges, "node long, other long")
    ).collect():
        nodes_by_component[component].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, [path, star, pair])
    )
