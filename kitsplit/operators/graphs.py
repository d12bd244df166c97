"""Graph algorithms as iterative joins on an edge DataFrame with integer `src` and `dst` columns.

Each iteration is materialised to truncate lineage, so losing an executor costs at most one
iteration. The algorithms run to convergence with no depth limit.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, least, max_by, min_by

from kitsplit.operators.skew import lookup_join
from kitsplit.session import HOT_KEY_ROWS, get_setting
from kitsplit.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

_OPPOSITE_ENDPOINT = {"src": "dst", "dst": "src"}
_EDGE_BATCH_SIZE = 1 << 19

# Enumerate paths individually only while their count per node pair and length stay in these limits.
_PATH_COUNT_THRESHOLD = 8
_PATH_LENGTH_THRESHOLD = 32


def _join_endpoints(
    edges: DataFrame, nodes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join a table keyed by `node` to both endpoints, prefixing its columns `src_` and `dst_`."""
    for endpoint, opposite in _OPPOSITE_ENDPOINT.items():
        names = [
            endpoint if name == "node" else f"{endpoint}_{name}"
            for name in nodes.columns
        ]
        edges = lookup_join(
            edges, nodes.toDF(*names), [endpoint], how, spread_by=[opposite]
        )
    return edges


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each non-isolated `node` with a representative node of its connected `component`.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into the node
    with the lowest hash among itself and its neighbours. This shrinks every component by a constant
    factor, so even a long chain takes a logarithmic number of progressively cheaper iterations.
    Before each iteration, every task drops its locally redundant edges. Once the edge count is
    within the hot key threshold, a single task resolves the remaining edges.
    """
    mappings = []
    hot_key_threshold = get_setting(edges.sparkSession, HOT_KEY_ROWS)
    batch_size = max(hot_key_threshold, _EDGE_BATCH_SIZE)
    while True:
        edges, edge_count = materialize_with_count(
            _contract_to_stars(edges, batch_size).filter("src != dst")
        )
        if edge_count <= hot_key_threshold:
            break
        hash_sql = f"xxhash64({len(mappings)}, {{}})".format
        min_hash_endpoint = (
            f"if({hash_sql('src')} < {hash_sql('dst')}, src, dst) AS winner"
        )
        mapping = (
            edges.selectExpr("explode(array(src, dst)) AS node", min_hash_endpoint)
            .groupBy("node")
            .agg(expr(f"min_by(winner, {hash_sql('winner')}) AS component"))
        )
        mappings.append(mapping)
        edges = _join_endpoints(edges, mapping).selectExpr(
            "src_component src", "dst_component dst"
        )

    components = materialize(
        _contract_to_stars(edges.coalesce(1), batch_size).toDF("node", "component")
    )
    for mapping in reversed(mappings):
        final_components = components.toDF("component", "final")
        resolved = lookup_join(
            mapping, final_components, ["component"], "left", spread_by=["node"]
        )
        components = resolved.selectExpr(
            "node", "coalesce(final, component) AS component"
        )
    return components


def _contract_to_stars(edges: DataFrame, batch_size: int) -> DataFrame:
    """Link each node to the minimum node of its component within a chunk of a partition.

    Edges are buffered into a chunk until their count exceeds `batch_size` or the partition ends.
    """

    # Nested functions are serialised with the job, so executors need only NumPy and PyArrow.
    def contract_batches(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        endpoints = [
            batch[endpoint].to_numpy()
            for endpoint in ("src", "dst")
            for batch in batches
        ]
        nodes, node_indices = np.unique(np.concatenate(endpoints), return_inverse=True)
        local_edges = node_indices.reshape(2, -1)
        parents = np.arange(len(nodes))
        while (local_edges[0] != local_edges[1]).any():
            np.minimum.at(parents, local_edges.max(axis=0), local_edges.min(axis=0))
            while (parents[parents] != parents).any():
                parents = parents[parents]
            local_edges = parents[local_edges]
        return pa.record_batch([nodes, nodes[parents]], ["src", "dst"])

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) > batch_size:
                yield contract_batches(buffer)
                buffer = []
        if buffer:
            yield contract_batches(buffer)

    non_loop_edges = edges.filter("src != dst").selectExpr(
        "bigint(src) AS src", "bigint(dst) AS dst"
    )
    return non_loop_edges.mapInArrow(contract_partition, "src long, dst long")


def min_component_labels(
    edges: DataFrame, labels: DataFrame | None = None
) -> DataFrame:
    """Return each non-isolated `node` with the minimum label in its component as `least`.

    `labels` maps each `node` to a `label`. If omitted, node IDs are used as labels.
    """
    members = connected_components(edges)
    if labels is None:
        members = materialize(members.withColumn("label", col("node")))
    else:
        members = materialize(members.join(labels, "node"))
    min_labels = members.groupBy("component").agg(F.min("label").alias("least"))
    return lookup_join(members, min_labels, ["component"], spread_by=["node"]).select(
        "node", "least"
    )


def find_cycle_members(edges: DataFrame) -> DataFrame:
    """Label each `node` on a cycle with the minimum node of its strongly connected `component`.

    If a node's minimum descendant and minimum ancestor are equal, it belongs to that node's
    component. Nodes that differ on either value cannot share a cycle, so the search repeats on the
    unresolved nodes using only edges whose endpoints match on both.
    """
    results = [edges.selectExpr("src AS node", "dst AS component").limit(0)]
    while (edges := _trim_sources_and_sinks(edges.select("src", "dst"))) is not None:
        labels = _min_descendant_and_ancestor(edges)
        results.append(
            labels.filter("ahead = behind").selectExpr("node", "ahead AS component")
        )
        unresolved = _join_endpoints(edges, labels.filter("ahead != behind"))
        edges = unresolved.filter("src_ahead = dst_ahead AND src_behind = dst_behind")
    return reduce(DataFrame.union, results)


def _trim_sources_and_sinks(edges: DataFrame) -> DataFrame | None:
    """Remove source and sink nodes until there are none. Return None if no edges remain."""
    previous_count = None
    while True:
        internal_nodes = (
            edges.selectExpr("posexplode(array(src, dst)) AS (side, node)")
            .groupBy("node")
            .agg(expr("min(side) < max(side) AS passable"))
            .filter("passable")
        )
        edges, count = materialize_with_count(
            _join_endpoints(edges, internal_nodes, "semi")
        )
        if count in (0, previous_count):
            return edges if count else None
        previous_count = count


def _min_descendant_and_ancestor(edges: DataFrame) -> DataFrame:
    """Find each node's minimum descendant (`ahead`) and ancestor (`behind`) in a trimmed graph."""
    neighbours = edges.selectExpr(
        "stack(2, true, src, dst, false, dst, src) AS (forward, node, next)"
    )
    labels = neighbours.groupBy("forward", "node").agg(F.min("next").alias("label"))
    previous_metrics = None
    while True:
        # Pointer jumping: also follow each node's current label to converge faster on long paths.
        pointers = neighbours.union(labels)
        next_labels = labels.toDF("forward", "next", "label")
        labels, metrics = materialize_with_metrics(
            lookup_join(pointers, next_labels, ["forward", "next"], spread_by=["node"])
            .groupBy("forward", "node")
            .agg(F.min(least("next", "label")).alias("label")),
            total=expr("sum(CAST(label AS decimal(20,0)))"),
        )
        if metrics == previous_metrics:
            return labels.groupBy("node").agg(
                max_by("label", "forward").alias("ahead"),
                min_by("label", "forward").alias("behind"),
            )
        previous_metrics = metrics


def distances_to(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """Return the shortest distance in `steps` for each `node` that can reach a target `node`."""
    visited = materialize(targets.selectExpr("node", "0 AS steps"))
    distance = 0
    while True:
        frontier = visited.filter(f"steps = {distance}").toDF("dst", "steps")
        predecessors = lookup_join(
            edges, frontier, ["dst"], spread_by=["src"]
        ).selectExpr("src", "steps + 1")
        visited, metrics = materialize_with_metrics(
            visited.union(predecessors)
            .groupBy("node")
            .agg(F.min("steps").alias("steps")),
            farthest=F.max("steps"),
        )
        distance += 1
        if metrics["farthest"] != distance:
            return visited


def simple_paths(edges: DataFrame) -> DataFrame:
    """Aggregate counts and weights over all simple paths (those with no repeated node).

    Each edge has a number of parallel `paths` and their summed `weight`; both multiply along a
    path. Returns one row per `src`, `dst`, `steps` and `passed`, which contains at least the
    previously visited nodes that lie on a cycle. Only those nodes can be revisited, so with many
    paths it is cheaper to detect cycles first and merge paths that differ only in other nodes.
    """
    edges = materialize(edges.filter("src != dst"))
    enumerated_paths = _extend_paths_by_doubling(
        edges.withColumn("passed", array("src")), only_if_few=True
    )
    if enumerated_paths is not None:
        return enumerated_paths
    cycle_members = find_cycle_members(edges).selectExpr(
        "node AS src", "array(node) AS passed"
    )
    edges = lookup_join(edges, cycle_members, ["src"], "left", spread_by=["dst"])
    return _extend_paths_by_doubling(
        materialize(edges.withColumn("passed", expr("coalesce(passed, array())")))
    )


def _extend_paths_by_doubling(
    edges: DataFrame, only_if_few: bool = False
) -> DataFrame | None:
    """Extend the longest paths with all known paths, doubling the maximum length each iteration."""
    paths = edges.selectExpr("src", "dst", "1 AS steps", "passed", "paths", "weight")
    longest_paths, length = paths, 1
    while True:
        suffixes = paths.selectExpr("src AS dst", "struct(*) AS rest")
        extended = (
            lookup_join(longest_paths, suffixes, ["dst"], spread_by=["src"])
            .filter("NOT arrays_overlap(passed, array_append(rest.passed, rest.dst))")
            .selectExpr(
                "src",
                "rest.dst",
                "steps + rest.steps AS steps",
                "sort_array(concat(passed, rest.passed)) AS passed",
                "paths * rest.paths AS paths",
                "weight * rest.weight AS weight",
            )
            .groupBy("src", "dst", "steps", "passed")
            .agg(F.sum("paths").alias("paths"), F.sum("weight").alias("weight"))
        )
        extended, metrics = materialize_with_metrics(extended, steps=F.max("steps"))
        paths, length = paths.union(extended), length * 2
        if metrics["steps"] != length:
            return paths
        if only_if_few and (
            length >= _PATH_LENGTH_THRESHOLD
            or _max_rows_per_node_pair(extended) > _PATH_COUNT_THRESHOLD
        ):
            return None
        longest_paths = extended.filter(f"steps = {length}")


def _max_rows_per_node_pair(paths: DataFrame) -> int:
    """Return the maximum row count for any (`src`, `dst`) pair."""
    return paths.groupBy("src", "dst").count().agg(F.max("count")).first()[0]
