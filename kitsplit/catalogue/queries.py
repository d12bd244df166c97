"""Catalogue queries that run against a directory of input tables."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from kitsplit.catalogue import entries, nesting, overlap, pricing
from kitsplit.sources.inputs import Inputs
from kitsplit.sources.scratch import report
from kitsplit.sources.tables import CATALOGUE_TABLES


def scan_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the three catalogue tables, tagging each row with its source table."""
    inputs = Inputs(spark, data_dir)
    dfs = [
        inputs.read(table).selectExpr(f"'{table.name}' AS table_name", "*")
        for table in CATALOGUE_TABLES
    ]
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_bundle_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join items to bundles, dropping empty bundles and orphaned items."""
    inputs = Inputs(spark, data_dir)
    return pricing.join_bundles(inputs.items, inputs.bundles)


def join_distributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per item and listing of each existing bundle."""
    catalogue = Inputs(spark, data_dir).catalogue
    items = pricing.join_bundles(catalogue.items, catalogue.bundles)
    listed_items = pricing.explode_by_listing(items, catalogue.listings)
    return listed_items.select(
        "bundle_id", "bundle_upc", "bundle_item_id", "bundle_item_upc", "copy_no"
    )


def sum_item_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum item list prices per bundle id, including orphaned items."""
    return pricing.sum_item_prices(Inputs(spark, data_dir).items)


def join_item_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item with its bundle's item total."""
    return _weighted_items(spark, data_dir, "bundle_item_price", "item_total")


def item_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's list price as a share of its bundle's item total."""
    return _weighted_items(spark, data_dir, "weight")


def weighted_line_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's weighted share of its bundle's price, including unlisted bundles."""
    return _weighted_items(spark, data_dir, "bundle_price", "line_price")


def _weighted_items(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    weighted = pricing.weighted_items(inputs.bundles, inputs.items)
    return weighted.select("bundle_item_id", "bundle_id", *columns)


def column_defaults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview each entry's listing, defaulting omitted accounts and preserving explicit nulls."""
    listings = entries.entries_to_listings(Inputs(spark, data_dir).entries)
    return listings.select(
        "entry_id", "bundle_dist_id", "bundle_dist_name", "bundle_dist_acct"
    ).distinct()


def bundle_item_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bundle's total item list price, the denominator of its weights."""
    inputs = Inputs(spark, data_dir)
    return pricing.item_totals(inputs.bundles, inputs.items)


def bundle_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listed item's weight and weighted price, and report zero-total bundles."""
    catalogue = Inputs(spark, data_dir).catalogue
    zero_total_bundles = pricing.find_zero_total_bundles(
        catalogue.bundles, catalogue.items
    )
    report(zero_total_bundles, "bundles have an item total of zero and get no weights")
    return pricing.weighted_lines(catalogue)


def bundle_lines_to_cents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bundle's line prices in whole cents that sum to the bundle price."""
    inputs = Inputs(spark, data_dir)
    return pricing.build_price_cards(inputs.bundles, inputs.items)


def catalogue_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each variant's SCD Type 2 price history and return the stored table."""
    inputs = Inputs(spark, data_dir)
    with inputs.working_copy().transaction() as txn:
        txn.replace("bundle_price_history", entries.build_price_history(inputs.entries))
    return txn.read("bundle_price_history")


def duplicate_bundle_definitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate bundles with identical item codes."""
    inputs = Inputs(spark, data_dir)
    return overlap.find_duplicates(inputs.bundles, inputs.items)


def similar_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of bundles from different products that share at least 60% of their items."""
    inputs = Inputs(spark, data_dir)
    return overlap.find_near_duplicates(inputs.bundles, inputs.items)


def bundle_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group bundles connected by shared items, to show which ones a price change could affect."""
    inputs = Inputs(spark, data_dir)
    return overlap.find_bundle_families(inputs.bundles, inputs.items)


def nested_bundle_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each bundle to its leaf items, multiplying weights along each path."""
    inputs = Inputs(spark, data_dir)
    return nesting.flatten_bundles(inputs.bundles, inputs.items)


def nested_bundle_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bundles that are part of a cycle, and all bundles that transitively contain them."""
    inputs = Inputs(spark, data_dir)
    return nesting.find_cycles(inputs.bundles, inputs.items)
