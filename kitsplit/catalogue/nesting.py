"""Flattening and cycle detection for nested bundles.

An item references a bundle when its code matches that bundle's product code. If several bundles
match, it resolves to the non-empty bundle with the highest id.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count

from kitsplit.catalogue.pricing import (
    ITEM_ID,
    item_key,
    join_bundles,
    with_line_price,
    with_weights,
)
from kitsplit.functions.text import normalise_key
from kitsplit.operators.graphs import find_cycle_members, distances_to, simple_paths
from kitsplit.operators.groups import Groups
from kitsplit.operators.skew import lookup_join
from kitsplit.sources.scratch import materialize


def _with_nested_bundle(bundles: DataFrame, items: DataFrame) -> DataFrame:
    """Drop orphaned items and add `item_upc` and `inner_id`, the referenced bundle if any."""
    bundle_lookup = (
        bundles.filter("bundle_upc IS NOT NULL")
        .join(items.select("bundle_id").distinct(), "bundle_id")
        .groupBy(normalise_key("bundle_upc").alias("item_upc"))
        .agg(F.max("bundle_id").alias("inner_id"))
    )
    matched_items = join_bundles(items, bundles.select("bundle_id")).select(
        "*", item_key()
    )
    return lookup_join(
        matched_items, bundle_lookup, ["item_upc"], "left", spread_by=ITEM_ID
    )


def resolve_leaf_items(bundles: DataFrame, items: DataFrame) -> DataFrame:
    """Return the paths from each bundle to its leaf items.

    An item is a leaf if it references no bundle, or references one already on the path (flagged
    `cyclic`). A bundle-item pair can have several rows, each aggregating a number of `paths` of
    the same `depth` and their total `weight`.
    """
    contents = materialize(
        _with_nested_bundle(bundles, with_weights(items)).select(
            "bundle_id", "bundle_item_id", "item_upc", "weight", "inner_id"
        )
    )
    edges = (
        contents.filter("inner_id IS NOT NULL")
        .groupBy(col("bundle_id").alias("src"), col("inner_id").alias("dst"))
        .agg(count("*").alias("paths"), F.sum("weight").alias("weight"))
    )
    item_exprs = ["bundle_item_id", "item_upc", "inner_id IS NOT NULL AS cyclic"]
    direct_leaves = contents.filter(
        "inner_id IS NULL OR inner_id = bundle_id"
    ).selectExpr("bundle_id", *item_exprs, "1 AS depth", "1L AS paths", "weight")
    dst_items = contents.withColumnsRenamed(
        {"bundle_id": "dst", "weight": "item_weight"}
    )
    nested_leaves = (
        lookup_join(simple_paths(edges), dst_items, ["dst"], spread_by=["src"])
        .filter(
            "inner_id IS NULL OR inner_id = dst OR array_contains(passed, inner_id)"
        )
        .selectExpr("src", *item_exprs, "steps + 1", "paths", "weight * item_weight")
    )
    return direct_leaves.union(nested_leaves)


def flatten_bundles(bundles: DataFrame, items: DataFrame) -> DataFrame:
    """Return one row per bundle and leaf item, with weight summed over paths and line price."""
    lines = (
        resolve_leaf_items(bundles, items)
        .groupBy("bundle_id", "bundle_item_id")
        .agg(
            F.sum("paths").alias("paths"),
            F.min("depth").alias("depth"),
            F.sum("weight").alias("weight"),
            bool_or("cyclic").alias("cyclic"),
        )
    )
    priced_lines = with_line_price(
        join_bundles(lines, bundles.select("bundle_id", "bundle_price"))
    )
    return priced_lines.select(
        "bundle_id",
        "bundle_item_id",
        "paths",
        "depth",
        "weight",
        "line_price",
        "cyclic",
    )


def find_cycles(bundles: DataFrame, items: DataFrame) -> DataFrame:
    """Find bundles that are part of a cycle or transitively contain a bundle that is.

    `cycle_id` and `cycle_size` describe the strongly connected component. Both are null for
    bundles that reach a cycle without being part of one.
    """
    references = _with_nested_bundle(bundles, items).filter("inner_id IS NOT NULL")
    edges = materialize(
        references.selectExpr("bundle_id AS src", "inner_id AS dst").distinct()
    )
    members = find_cycle_members(edges)
    members_with_size = Groups(members, "component").totals(
        members, ["node"], cycle_size=count("*")
    )
    return (
        distances_to(edges, members)
        .join(members_with_size, "node", "left")
        .toDF("bundle_id", "steps_to_cycle", "cycle_id", "cycle_size")
    )
