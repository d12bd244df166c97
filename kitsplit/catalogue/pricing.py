"""Item totals, weights, weighted prices and lookup tables for joining sales to items."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from kitsplit.functions.money import share, to_cents
from kitsplit.functions.sales import VARIANT_KEY, variant_key
from kitsplit.functions.text import normalise_key
from kitsplit.operators.apportion import apportion, price_to_basis
from kitsplit.operators.groups import Groups
from kitsplit.operators.skew import HotKeys, lookup_join
from kitsplit.session import HOT_KEY_ROWS, get_setting
from kitsplit.sources.inputs import Catalogue

ITEM_ID = ["bundle_item_id"]
LINE_ID = ["bundle_item_id", "copy_no"]


def item_key() -> Column:
    """Return the normalised item code as the join key `item_upc`."""
    return normalise_key("bundle_item_upc").alias("item_upc")


def join_bundles(
    items: DataFrame, bundle_lookup: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join item rows to a table with one row per `bundle_id`."""
    return lookup_join(items, bundle_lookup, ["bundle_id"], how, spread_by=ITEM_ID)


def bundle_codes(bundles: DataFrame, items: DataFrame) -> DataFrame:
    """Return the distinct, non-null item codes of each existing bundle."""
    codes = join_bundles(items, bundles.select("bundle_id")).select(
        "bundle_id", item_key()
    )
    return codes.dropna().distinct()


def sum_item_prices(items: DataFrame) -> DataFrame:
    """Sum non-null item prices per `bundle_id`. `item_total` is null if all prices are null."""
    return items.groupBy("bundle_id").agg(
        F.sum("bundle_item_price").alias("item_total")
    )


def item_totals(bundles: DataFrame, items: DataFrame) -> DataFrame:
    """Return the item total of each non-empty bundle, excluding orphaned items."""
    return bundles.select("bundle_id", "bundle_upc").join(
        sum_item_prices(items), "bundle_id"
    )


def find_zero_total_bundles(bundles: DataFrame, items: DataFrame) -> DataFrame:
    """Find bundles whose weights are undefined because their item prices sum to zero."""
    return item_totals(bundles, items).filter("item_total = 0")


def with_weights(items: DataFrame, price_col: str = "bundle_item_price") -> DataFrame:
    """Add the bundle's `item_total` and each item's share of that total as `weight`."""
    with_totals = Groups(items, "bundle_id").totals(
        items, ITEM_ID, item_total=F.sum(price_col)
    )
    return with_totals.withColumn("weight", share(price_col, "item_total"))


def with_line_price(df: DataFrame) -> DataFrame:
    """Add `line_price`: the item's weighted share of the bundle price, unrounded."""
    return df.withColumn("line_price", expr("weight * bundle_price"))


def weighted_items(
    bundles: DataFrame, items: DataFrame, price_col: str = "bundle_item_price"
) -> DataFrame:
    """Inner join items to their bundles and add each item's weight and line price."""
    return with_line_price(join_bundles(with_weights(items, price_col), bundles))


def explode_by_listing(items: DataFrame, listings: DataFrame) -> DataFrame:
    """Replicate each item once per listing of its bundle, across all accounts, adding `copy_no`.

    Listings are pre-aggregated to avoid a many-to-many join. If listing counts are skewed, the
    copies are generated in chunks that are repartitioned across tasks.
    """
    listing_counts = listings.groupBy("bundle_id").agg(count("*").alias("listings"))
    listed_items = join_bundles(items, listing_counts)
    bounds_sql = "1, int(listings)"
    if HotKeys(listings, ["bundle_id"]):
        spark = items.sparkSession
        chunk_size = get_setting(spark, HOT_KEY_ROWS)
        # Use an explicit partition count, or AQE would coalesce the small pre-explode partitions.
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        chunks = listed_items.withColumn(
            "first_no", expr(f"explode(sequence({bounds_sql}, {chunk_size}))")
        )
        listed_items = chunks.repartition(num_partitions, *ITEM_ID, "first_no")
        bounds_sql = f"first_no, int(least(first_no + {chunk_size - 1}L, listings))"
    copy_no = expr(f"explode(sequence({bounds_sql}))")
    return listed_items.withColumn("copy_no", copy_no).drop("listings", "first_no")


def weighted_lines(catalogue: Catalogue) -> DataFrame:
    """Return one row per bundle, item and listing, with the item's weight and weighted price."""
    items = weighted_items(catalogue.bundles, catalogue.items)
    return explode_by_listing(items, catalogue.listings).selectExpr(
        "bundle_upc",
        "bundle_item_upc",
        "bundle_item_name",
        "bundle_price",
        "bundle_item_price",
        "weight AS bundle_weight",
        "line_price AS bundle_line_price",
    )


def product_lines(
    catalogue: Catalogue, weighted: bool = False, sales: DataFrame | None = None
) -> DataFrame:
    """Return the lines a sale of each `product` splits into: the items of all its listed variants.

    `booked_price` is the item's list price, or its weighted price if `weighted` is true. If
    `sales` is provided, only the products it contains are included.
    """
    bundles = catalogue.bundles.filter("bundle_upc IS NOT NULL")
    bundles = bundles.select(
        "bundle_id", normalise_key("bundle_upc").alias("product"), "bundle_price"
    )
    if sales is not None:
        products = sales.select("product").distinct()
        bundles = lookup_join(
            bundles, products, ["product"], "semi", spread_by=["bundle_id"]
        )
    if weighted:
        items = weighted_items(bundles, catalogue.items)
        price_col = "line_price"
    else:
        items = join_bundles(catalogue.items, bundles)
        price_col = "bundle_item_price"
    return explode_by_listing(items, catalogue.listings).selectExpr(
        "product",
        *LINE_ID,
        "bundle_item_upc",
        "bundle_item_name",
        f"{price_col} AS booked_price",
    )


def latest_bundle_per_variant(bundles: DataFrame) -> DataFrame:
    """Return the latest (highest) `bundle_id` for each `product` and `variant`."""
    bundle_keys = bundles.select(
        *variant_key("bundle_upc", "bundle_variant"), "bundle_id"
    ).dropna()
    return bundle_keys.groupBy(*VARIANT_KEY).agg(F.max("bundle_id").alias("bundle_id"))


def variant_items(bundles: DataFrame, items: DataFrame) -> DataFrame:
    """Aggregate each variant's latest bundle by `item_upc` into `pieces` and total `weight`."""
    code_totals = (
        with_weights(items)
        .groupBy("bundle_id", item_key())
        .agg(
            count("*").alias("pieces"),
            F.sum("weight").alias("weight"),
            F.max("item_total").alias("item_total"),
        )
    )
    return lookup_join(
        code_totals,
        latest_bundle_per_variant(bundles),
        ["bundle_id"],
        spread_by=["item_upc"],
    )


def with_allocation_basis(items: DataFrame) -> DataFrame:
    """Keep items with a positive `basis` and add per-bundle `basis_total` and `paying_items`."""
    eligible_items = items.withColumn("basis", price_to_basis("bundle_item_price"))
    eligible_items = eligible_items.filter("basis > 0 AND bundle_id IS NOT NULL")
    return Groups(eligible_items, "bundle_id").totals(
        eligible_items, ITEM_ID, basis_total=F.sum("basis"), paying_items=count("*")
    )


def build_price_cards(bundles: DataFrame, items: DataFrame) -> DataFrame:
    """Allocate each bundle's price to its items pro rata, in whole cents that sum exactly to it."""
    bundle_prices = bundles.filter("bundle_price IS NOT NULL")
    bundle_prices = bundle_prices.select(
        "bundle_id", to_cents("bundle_price").alias("bundle_price")
    )
    lines = join_bundles(with_allocation_basis(items), bundle_prices).withColumn(
        "line_price", col("bundle_price")
    )
    return apportion(
        lines, Groups(items, "bundle_id"), ["line_price"], "bundle_item_id"
    ).select(
        "bundle_item_id", "bundle_id", "bundle_item_upc", "bundle_price", "line_price"
    )
