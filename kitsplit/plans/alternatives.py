"""Alternative splits and weights that reflect each sale more accurately than the standard split."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from kitsplit.catalogue import pricing
from kitsplit.catalogue.entries import (
    IS_REMOVAL,
    variant_entries,
    explode_weighted_components,
)
from kitsplit.functions.money import zero_if_null
from kitsplit.functions.sales import (
    SALE_ID,
    VARIANT_KEY,
    account_key,
    is_sale_kind,
    variant_key,
)
from kitsplit.functions.text import normalise_key
from kitsplit.operators.apportion import apportion, apportion_packed, is_packable
from kitsplit.operators.groups import Groups, join_as_of, medians
from kitsplit.operators.skew import fan_out_join, lookup_join
from kitsplit.sources.inputs import Catalogue
from kitsplit.sources.scratch import materialize, materialize_with_metrics
from kitsplit.sources.tables import NO_ACCOUNT

PRORATED_COLUMNS = (
    "gross_sales",
    "discounts",
    "returns",
    "net_sales",
    "shipping",
    "taxes",
    "total_sales",
)

_PART_COLUMNS = ("bundle_item_id", "bundle_item_upc", "basis")

# Strict split outcomes, indexed by the number of checks that a sale's best-matching bundle passes.
_OUTCOMES = ("no_product", "no_variant", "not_listed", "no_items", "split")


def prorate(parents: DataFrame, bundles: DataFrame, items: DataFrame) -> DataFrame:
    """Allocate each parent's actual sales, discounts, returns, shipping and taxes to its items.

    Every total is preserved to the cent. A parent whose bundle is unknown or has no item with a
    positive price keeps its amounts on one row without an item.
    """
    bases = pricing.join_bundles(
        pricing.with_allocation_basis(items), pricing.latest_bundle_per_variant(bundles)
    )
    bases = bases.select(
        *VARIANT_KEY,
        *_PART_COLUMNS,
        "basis_total",
        is_packable("paying_items").alias("packable"),
    )
    bases, metrics = materialize_with_metrics(
        bases, oversized=expr("count_if(NOT packable)")
    )
    # The rare bundle that is too large for an array gets an empty one, and is split row by row.
    parts = sort_array(collect_list(when(col("packable"), struct(*_PART_COLUMNS))))
    packed = bases.groupBy(*VARIANT_KEY, "basis_total").agg(parts.alias("parts"))
    default_parts = (
        "array(struct(NULL AS bundle_item_id, NULL AS bundle_item_upc, 1L AS basis))"
    )
    sales = parents.select("recordseq", *variant_key(), *PRORATED_COLUMNS)
    packed_sales = lookup_join(
        sales, packed, VARIANT_KEY, "left", spread_by=SALE_ID
    ).fillna(1, "basis_total")
    packed_sales = packed_sales.withColumn(
        "parts", expr(f"coalesce(parts, {default_parts})")
    )
    allocations = apportion_packed(packed_sales, PRORATED_COLUMNS).select(
        "recordseq", "part.bundle_item_id", "part.bundle_item_upc", *PRORATED_COLUMNS
    )
    if not metrics["oversized"]:
        return allocations
    oversized = lookup_join(
        sales, bases.filter("NOT packable"), VARIANT_KEY, spread_by=SALE_ID
    )
    oversized = apportion(
        oversized, Groups(oversized, "recordseq"), PRORATED_COLUMNS, "bundle_item_id"
    )
    return allocations.union(oversized.select(*allocations.columns))


def split_strictly(parents: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Split each parent only by the variant sold, as listed for its account or for all accounts.

    A parent that cannot be split keeps its own values, and `outcome` gives the reason.
    """
    keyed = parents.withColumn("sold", struct(*variant_key(), account_key()))
    bundle_matches = materialize(
        _choose_bundles(keyed.select("sold").distinct(), catalogue)
    )
    lines = fan_out_join(
        bundle_matches,
        catalogue.items,
        ["bundle_id"],
        spread_by=["sold"],
        part_id=pricing.ITEM_ID,
    )
    return lookup_join(keyed, lines, ["sold"], spread_by=SALE_ID).selectExpr(
        "recordseq AS source_recordseq",
        "outcome",
        "bundle_id",
        "bundle_item_id",
        "if(outcome = 'split', bundle_item_name, product_title) AS product_title",
        "if(outcome = 'split', bundle_item_upc, fix_upc) AS fix_upc",
        "if(outcome = 'split', bundle_item_price, net_sales) AS net_sales",
    )


def _choose_bundles(sold_keys: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Return the `outcome` and `bundle_id` for each distinct product, variant and account sold."""
    non_empty_bundles = (
        catalogue.items.select("bundle_id")
        .distinct()
        .selectExpr("*", "bundle_id AS usable")
    )
    bundles = catalogue.bundles.select(
        "bundle_id", *variant_key("bundle_upc", "bundle_variant")
    )
    accounts = catalogue.listings.select(
        "bundle_id", normalise_key("bundle_dist_acct").alias("account")
    )
    candidates = bundles.join(non_empty_bundles, "bundle_id", "left")
    listings = lookup_join(
        accounts.distinct(), candidates, ["bundle_id"], spread_by=["account"]
    )
    # Map each key prefix in the catalogue to the number of checks that a matching sale passes.
    prefix_index = (
        listings.selectExpr(
            "array(product, variant, account) AS codes",
            "if(usable IS NULL, 3, 4) passed",
            "usable",
        )
        .union(bundles.selectExpr("array(product, variant)", "2", "NULL"))
        .union(bundles.selectExpr("array(product)", "1", "NULL"))
        .filter("codes = array_compact(codes)")
        .groupBy("codes")
        .agg(F.max("passed").alias("passed"), F.max("usable").alias("usable"))
    )
    prefixes_sql = f"""array(
        array(product), array(product, variant), array(product, variant, account),
        array(product, variant, '{NO_ACCOUNT.lower()}'))"""
    lookup_keys = (
        materialize(sold_keys)
        .select("*", "sold.*")
        .withColumn("codes", explode(expr(prefixes_sql)))
    )
    outcome = lit(list(_OUTCOMES))[zero_if_null(F.max("passed"))]
    return (
        lookup_join(lookup_keys, prefix_index, ["codes"], "left", spread_by=["sold"])
        .groupBy("sold")
        .agg(outcome.alias("outcome"), F.max("usable").alias("bundle_id"))
    )


def split_as_of(parents: DataFrame, entries: DataFrame) -> DataFrame:
    """Split each parent using its variant's components and price as of the sale date.

    A parent produces no rows if its variant was not active on that date.
    """
    versions = variant_entries(entries).selectExpr(
        *VARIANT_KEY,
        "effective_at AS day",
        f"struct(entry_id, bundle_price, if({IS_REMOVAL}, NULL, components) AS components) version",
    )
    sales = parents.select("recordseq", *variant_key(), "day").dropna()
    versioned_sales = join_as_of(sales, versions, VARIANT_KEY, "day").select(
        "recordseq", "version.*"
    )
    return explode_weighted_components(versioned_sales).select(
        "recordseq", "position", "entry_id", "item_upc", "line_price"
    )


def standalone_weights(
    sales: DataFrame, bundles: DataFrame, items: DataFrame
) -> DataFrame:
    """Weight each item by its median standalone price, or its list price if never sold alone."""
    standalone = sales.filter(
        "product_price > 0 AND fix_upc IS NULL AND variant_sku IS NOT NULL"
    )
    standalone = standalone.filter(is_sale_kind("order")).withColumn(
        "item_upc", normalise_key("variant_sku")
    )
    median_prices = medians(standalone, "item_upc", "product_price")
    keyed = items.select("*", pricing.item_key())
    priced = lookup_join(
        keyed, median_prices, ["item_upc"], "left", spread_by=pricing.ITEM_ID
    )
    priced = priced.withColumn("basis_price", coalesce("median", "bundle_item_price"))
    return pricing.weighted_items(bundles, priced, "basis_price").selectExpr(
        "bundle_item_id",
        "bundle_id",
        "coalesce(observations, 0) AS observations",
        "basis_price",
        "weight",
        "line_price",
    )
