"""Tests comparing the graph algorithms with pure Python reference implementations."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kitsplit.operators.graphs import (
    connected_components,
    find_cycle_members,
    distances_to,
    simple_paths,
)
from kitsplit.sources.scratch import materialize
from tests.shop import values


def create_edges_df(spark, edges) -> DataFrame:
    return materialize(
        spark.createDataFrame(list(edges), "src long, dst long").coalesce(2)
    )


def generate_random_edges(
    seed: int, node_id_limit: int, max_edges: int
) -> set[tuple[int, int]]:
    rng = random.Random(seed)
    return {
        (rng.randrange(-3, node_id_limit), rng.randrange(-3, node_id_limit))
        for _ in range(max_edges)
    }


def shortest_path_lengths(start: int, edges) -> dict[int, int]:
    """Return the length of the shortest path with at least one edge to each reachable node."""
    distances, frontier, distance = {}, {start}, 0
    while frontier:
        distance += 1
        frontier = {dst for src, dst in edges if src in frontier} - distances.keys()
        distances |= dict.fromkeys(frontier, distance)
    return distances


def test_connected_components_on_star_chain_and_random_graphs(any_size):
    chain = random.Random(1).sample(range(1000, 1100), 100)
    star = {(500, leaf) for leaf in range(501, 570)}
    edges = generate_random_edges(1, 60, 40) | set(zip(chain, chain[1:])) | star
    undirected_edges = {pair for a, b in edges if a != b for pair in ((a, b), (b, a))}
    components = defaultdict(set)
    for node, component in values(
        connected_components(create_edges_df(any_size, edges))
    ):
        components[component].add(node)
    assert set().union(*components.values()) == {node for node, _ in undirected_edges}
    assert all(
        members == set(shortest_path_lengths(label, undirected_edges))
        for label, members in components.items()
    )


def test_cycles_and_distances_match_brute_force(any_size):
    # A chain of three cycles, connected by nodes that do not belong to any cycle.
    walk = [41, 42, 41, 30, 43, 44, 43, 31, 45, 45]
    edges = generate_random_edges(5, 22, 32) | set(zip(walk, walk[1:]))
    distances_by_node = {node: shortest_path_lengths(node, edges) for node, _ in edges}
    expected = {
        node: min(
            other for other in distances if node in distances_by_node.get(other, ())
        )
        for node, distances in distances_by_node.items()
        if node in distances
    }
    edges_df = create_edges_df(any_size, edges)
    members_df = find_cycle_members(edges_df)
    assert values(members_df) == sorted(expected.items())
    assert dict(values(distances_to(edges_df, members_df))) == {
        node: (
            0
            if node in expected
            else min(distances[other] for other in distances.keys() & expected)
        )
        for node, distances in distances_by_node.items()
        if distances.keys() & expected
    }


def collect_path_totals(spark, edges) -> dict[tuple, tuple]:
    paths_df = simple_paths(
        create_edges_df(spark, edges).selectExpr("*", "1L AS paths", "0.5D AS weight")
    )
    totals_df = paths_df.groupBy("src", "dst", "steps").agg(
        F.sum("paths"), F.sum("weight")
    )
    return {row[:3]: row[3:] for row in values(totals_df)}


@pytest.mark.parametrize("count", [14, 45])
def test_simple_paths_match_brute_force_on_sparse_and_dense_graphs(spark, count):
    edges = generate_random_edges(2, 6, count) | {
        (20, 21),
        (20, 22),
        (21, 0),
        (22, 0),
        (1, 30),
    }
    counts, paths = Counter(), [(src,) for src in {src for src, _ in edges}]
    while paths:
        paths = [
            (*p, dst)
            for p in paths
            for src, dst in edges
            if src == p[-1] and dst not in p
        ]
        counts.update((path[0], path[-1], len(path) - 1) for path in paths)
    assert collect_path_totals(spark, edges) == {
        key: (n, n * 0.5 ** key[2]) for key, n in counts.items()
    }


def test_counts_trillion_paths_without_enumeration(spark):
    layers = [range(10 * layer, 10 * layer + 10) for layer in range(14)]
    edges = [
        (a, b)
        for src_layer, dst_layer in zip(layers, layers[1:])
        for a in src_layer
        for b in dst_layer
    ]
    assert collect_path_totals(spark, edges)[0, 130, 13] == (10**12, 10**12 * 0.5**13)
