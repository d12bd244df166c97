"""Item overlap between bundles: duplicates, near duplicates and families (connected components)."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct

from kitsplit.catalogue.pricing import bundle_codes, item_key
from kitsplit.functions.sales import variant_key
from kitsplit.functions.text import normalise_key
from kitsplit.operators.graphs import connected_components
from kitsplit.operators.groups import Groups
from kitsplit.operators.similarity import fingerprint, rank_tokens, find_similar_pairs
from kitsplit.operators.skew import lookup_join
from kitsplit.sources.scratch import materialize

SIMILARITY_THRESHOLD = Fraction("0.6")


def find_duplicates(bundles: DataFrame, items: DataFrame) -> DataFrame:
    """Find bundles with the same multiset of item codes as another bundle.

    Bundles with a null item code are excluded because their content is unknown.
    """
    variants = bundles.select("bundle_id", *variant_key("bundle_upc", "bundle_variant"))
    fingerprints = (
        items.select("bundle_id", item_key())
        .groupBy("bundle_id")
        .agg(
            count("*").alias("item_count"),
            count("item_upc").alias("coded"),
            fingerprint("item_upc").alias("content"),
        )
        .filter("coded = item_count")
        .join(variants, "bundle_id")
    )
    grouped = Groups(fingerprints, "content", "item_count").totals(
        fingerprints,
        ["bundle_id"],
        group_size=count("*"),
        earliest=F.min(struct("bundle_id", "product", "variant")),
    )
    return grouped.filter("group_size > 1").selectExpr(
        "bundle_id",
        "earliest.bundle_id AS first_bundle_id",
        "group_size",
        "item_count",
        "(product = earliest.product AND variant = earliest.variant) IS TRUE AS same_variant",
    )


def find_near_duplicates(
    bundles: DataFrame, items: DataFrame, threshold: Fraction = SIMILARITY_THRESHOLD
) -> DataFrame:
    """Find pairs of bundles from different products with similar sets of two or more item codes.

    The similarity join runs on one canonical bundle per product and content, so duplicates add
    no work beyond the output pairs they appear in.
    """
    codes = materialize(bundle_codes(bundles, items))
    canonical_ids = materialize(_with_canonical_id(bundles, codes))
    canonical_bundles = canonical_ids.filter("id = bundle_id").select("id", "product")
    tokens = lookup_join(
        codes.toDF("id", "token"), canonical_bundles, ["id"], spread_by=["token"]
    )
    ranked_tokens = materialize(rank_tokens(tokens))

    pairs = find_similar_pairs(
        ranked_tokens, ranked_tokens, threshold, differing_in="product"
    )
    return _join_both_sides(pairs, canonical_ids.drop("product")).selectExpr(
        "least(left_bundle_id, right_bundle_id) AS bundle_a",
        "greatest(left_bundle_id, right_bundle_id) AS bundle_b",
        "shared AS shared_items",
        "similarity",
    )


def _with_canonical_id(bundles: DataFrame, codes: DataFrame) -> DataFrame:
    """Map each multi-code bundle to `id`, the lowest bundle id with its product and content."""
    # Fall back to the bundle id so that null product codes are not grouped together.
    product_key = struct(
        normalise_key("bundle_upc"), expr("if(bundle_upc IS NULL, bundle_id, NULL)")
    )
    fingerprints = (
        codes.groupBy("bundle_id")
        .agg(count("*").alias("size"), fingerprint("item_upc").alias("content"))
        .filter("size > 1")
        .join(bundles.select("bundle_id", product_key.alias("product")), "bundle_id")
    )
    groups = Groups(fingerprints, "product", "content")
    return groups.totals(fingerprints, ["bundle_id"], id=F.min("bundle_id")).drop(
        "size", "content"
    )


def _join_both_sides(pairs: DataFrame, lookup: DataFrame) -> DataFrame:
    """Join `lookup` on `id` to both sides of each pair, with `left_` and `right_` prefixes."""
    for side, other_side in (("left", "right"), ("right", "left")):
        prefixed = lookup.toDF(*[f"{side}_{name}" for name in lookup.columns])
        pairs = lookup_join(
            pairs, prefixed, [f"{side}_id"], spread_by=[f"{other_side}_id"]
        )
    return pairs


def find_bundle_families(bundles: DataFrame, items: DataFrame) -> DataFrame:
    """Assign each bundle to a family: its connected component over shared item codes.

    For each code, a bundle is linked only to the lowest bundle id containing that code. This gives
    the same components as linking all pairs, with one edge per item rather than per pair.
    """
    codes = bundle_codes(bundles, items)
    edges = Groups(items.select(item_key()), "item_upc").totals(
        codes, ["bundle_id"], dst=F.min("bundle_id")
    )
    edges = materialize(edges.selectExpr("bundle_id AS src", "dst"))
    new_code_counts = (
        edges.filter("src = dst").groupBy(col("src").alias("node")).count()
    )
    members = (
        bundles.selectExpr("bundle_id AS node")
        .join(connected_components(edges), "node", "left")
        .join(new_code_counts, "node", "left")
        .selectExpr(
            "node AS bundle_id",
            "coalesce(component, node) AS family",
            "coalesce(count, 0) AS new_codes",
        )
    )
    return (
        Groups(members, "family")
        .totals(
            members,
            ["bundle_id"],
            family_id=F.min("bundle_id"),
            family_bundles=count("*"),
            family_items=F.sum("new_codes"),
        )
        .drop("family", "new_codes")
    )
