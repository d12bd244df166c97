"""Reports that allocate bundle revenue and units to items using their weights.

A sale is attributed to the latest bundle for its product and variant. Sales are pre-aggregated per
variant, so a best seller contributes only a few rows to the join instead of fanning out per sale.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    row_number,
    to_date,
    trunc,
    unix_date,
    when,
)

from kitsplit.catalogue import pricing
from kitsplit.catalogue.entries import (
    IS_REMOVAL,
    latest_entries,
    explode_weighted_components,
)
from kitsplit.catalogue.nesting import resolve_leaf_items
from kitsplit.functions.money import REVENUE_DECIMALS, sum_or_zero, sum_revenue
from kitsplit.functions.sales import (
    BATCH_KEY,
    VARIANT_KEY,
    account_key,
    is_true,
    is_item_row,
    is_unsplit_bundle_sale,
    month_of,
    variant_key,
)
from kitsplit.functions.text import article_kind, normalise_key
from kitsplit.operators.skew import fan_out_join
from kitsplit.plans.breakout import unsplit_bundle_sales
from kitsplit.sources.scratch import materialize

# Article kinds classified as music. Everything else is merchandise.
MUSIC_KINDS = ("cd", "lp", "cassette", "download")


def aggregate_variant_sales(parents: DataFrame, *keys: Column | str) -> DataFrame:
    """Aggregate the `sales` count, `quantity` and `net` amount by variant and `keys`."""
    return parents.groupBy(*variant_key(), *keys).agg(
        count("*").alias("sales"),
        F.sum("net_quantity").alias("quantity"),
        F.sum("net_sales").alias("net"),
    )


def aggregate_item_sales(
    parents: DataFrame, bundles: DataFrame, items: DataFrame, *keys: Column | str
) -> DataFrame:
    """Aggregate sales by variant and `keys`, then allocate them to each item that has a UPC."""
    return allocate_to_items(
        aggregate_variant_sales(parents, *keys), pricing.variant_items(bundles, items)
    )


def allocate_to_items(variant_sales: DataFrame, variant_items: DataFrame) -> DataFrame:
    """Compute `lines`, `units` and `revenue` for each variant item that has a UPC.

    Takes the precomputed results of `aggregate_variant_sales` and `pricing.variant_items`.
    """
    return variant_sales.join(
        variant_items.filter("item_upc IS NOT NULL"), VARIANT_KEY
    ).selectExpr(
        "*",
        "sales * pieces AS lines",
        "quantity * pieces AS units",
        "net * weight AS revenue",
    )


def monthly_statements(
    sales: DataFrame, bundles: DataFrame, items: DataFrame
) -> DataFrame:
    """Aggregate bundled and direct units and revenue by account, month and item.

    A bundle sale that cannot be weighted counts as direct, so no revenue is lost.
    """
    own_code = normalise_key(coalesce("fix_upc", "variant_sku")).alias("own_code")
    keys = [account_key(), month_of("day").alias("month"), own_code]
    variant_items = pricing.variant_items(bundles, items).filter("item_total != 0")
    is_parent = is_true(is_unsplit_bundle_sale())
    # Only parents need the variant key. Nulling it lets other sales aggregate to far fewer rows.
    variant_cols = {
        name: when(is_parent, col(name)) for name in ("product_id", "variant_id")
    }
    flagged = sales.withColumns({**variant_cols, "is_parent": is_parent})
    aggregated = materialize(aggregate_variant_sales(flagged, *keys, "is_parent"))
    bundle_sales = aggregated.filter("is_parent")
    joined = fan_out_join(
        bundle_sales,
        variant_items,
        VARIANT_KEY,
        spread_by=["own_code", "month"],
        part_id=["item_upc"],
    )
    bundled = joined.selectExpr(
        "account",
        "month",
        "if(bundle_id IS NULL, own_code, item_upc) AS item_upc",
        "quantity * pieces AS bundled_units",
        "net * weight AS bundled_revenue",
        "if(bundle_id IS NULL, quantity, NULL) AS direct_units",
        "if(bundle_id IS NULL, net, NULL) AS direct_revenue",
    )
    direct = aggregated.filter("NOT is_parent").selectExpr(
        "account", "month", "own_code", "NULL", "NULL", "quantity", "net"
    )
    return (
        bundled.union(direct)
        .groupBy("account", "month", "item_upc")
        .agg(
            sum_or_zero("bundled_units").alias("bundled_units"),
            sum_revenue("bundled_revenue").alias("bundled_revenue"),
            sum_or_zero("direct_units").alias("direct_units"),
            sum_revenue("direct_revenue").alias("direct_revenue"),
        )
    )


def top_items(
    sales: DataFrame, bundles: DataFrame, items: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each account's `top_n` items by bundle revenue.

    Spark keeps only the `top_n` rows per account in each task before shuffling for the ranking.
    """
    parents = unsplit_bundle_sales(sales).filter("accountname IS NOT NULL")
    rank_window = Window.partitionBy("account").orderBy(desc("revenue"), "item_upc")
    return (
        aggregate_item_sales(parents, bundles, items, account_key())
        .groupBy("account", "item_upc")
        .agg(
            sum_revenue("revenue").alias("revenue"),
            sum_or_zero("units").alias("units"),
            count("*").alias("bundles"),
        )
        .withColumn("rank", row_number().over(rank_window))
        .filter(col("rank") <= top_n)
        .select("account", "rank", "item_upc", "revenue", "units", "bundles")
    )


def music_and_merchandise(
    sales: DataFrame, bundles: DataFrame, items: DataFrame
) -> DataFrame:
    """Break down each batch's bundle revenue into music, merchandise and unallocated revenue."""
    is_music = article_kind("bundle_item_name").isin(*MUSIC_KINDS)
    category_weights = (
        pricing.with_weights(items)
        .filter("weight IS NOT NULL")
        .groupBy("bundle_id")
        .agg(
            F.sum(when(is_music, col("weight")).otherwise(0)).alias("music"),
            F.sum(when(is_music, 0).otherwise(col("weight"))).alias("merch"),
        )
        .join(pricing.latest_bundle_per_variant(bundles), "bundle_id")
    )
    return (
        aggregate_variant_sales(unsplit_bundle_sales(sales), "filedate", account_key())
        .join(category_weights, VARIANT_KEY, "left")
        .groupBy(*BATCH_KEY)
        .agg(
            F.sum("sales").alias("parents"),
            sum_revenue(expr("net * music")).alias("music_revenue"),
            sum_revenue(expr("net * merch")).alias("merch_revenue"),
            sum_revenue(expr("if(bundle_id IS NULL, net, 0)")).alias("unallocated"),
        )
    )


def weekly_units(sales: DataFrame, bundles: DataFrame, items: DataFrame) -> DataFrame:
    """Compute weekly bundled units per item, with prior-week, four-week and cumulative totals.

    An item has at most one row per week, so window partitions stay small at any sales volume.
    """
    week_start = trunc(to_date("day"), "week").alias("week")
    weekly = (
        aggregate_item_sales(
            unsplit_bundle_sales(sales).filter("day IS NOT NULL"),
            bundles,
            items,
            week_start,
        )
        .groupBy("item_upc", "week")
        .agg(sum_or_zero("units").alias("units"))
        .withColumn("day_number", unix_date("week"))
    )

    def sum_units_between(start_day: int, end_day: int) -> Column:
        window = Window.partitionBy("item_upc").orderBy("day_number")
        return coalesce(
            F.sum("units").over(window.rangeBetween(start_day, end_day)), lit(0)
        )

    window_totals = {
        "previous_units": sum_units_between(-7, -7),
        "four_week_units": sum_units_between(-21, 0),
        "units_to_date": sum_units_between(Window.unboundedPreceding, 0),
    }
    return weekly.withColumns(window_totals).drop("day_number")


def discount_depth(sales: DataFrame, bundles: DataFrame, items: DataFrame) -> DataFrame:
    """Compute each bundle's list price and average paid unit price as ratios of its item total."""
    purchases = unsplit_bundle_sales(sales).filter(
        "net_quantity > 0 AND net_sales IS NOT NULL"
    )
    variant_sales = aggregate_variant_sales(purchases)
    return (
        pricing.sum_item_prices(items)
        .filter("item_total > 0")
        .join(bundles, "bundle_id")
        .join(
            variant_sales.join(pricing.latest_bundle_per_variant(bundles), VARIANT_KEY),
            "bundle_id",
            "left",
        )
        .selectExpr(
            "bundle_id",
            "item_total",
            "bundle_price",
            "coalesce(quantity, 0) AS units",
            "net / quantity AS paid_per_unit",
            "bundle_price / item_total AS list_ratio",
            "net / quantity / item_total AS paid_ratio",
        )
    )


def nested_item_sales(
    sales: DataFrame, bundles: DataFrame, items: DataFrame
) -> DataFrame:
    """Aggregate units and revenue by file date and leaf item, for bundles nested to any depth."""
    leaf_items = pricing.join_bundles(
        resolve_leaf_items(bundles, items), pricing.latest_bundle_per_variant(bundles)
    )
    return (
        aggregate_variant_sales(unsplit_bundle_sales(sales), "filedate")
        .join(leaf_items, VARIANT_KEY)
        .groupBy("filedate", "item_upc")
        .agg(
            sum_or_zero(expr("quantity * paths")).alias("units"),
            sum_revenue(expr("net * weight")).alias("revenue"),
        )
    )


def restatement(
    sales: DataFrame, archive: DataFrame, bundles: DataFrame, items: DataFrame
) -> DataFrame:
    """Compute booked revenue, weighted revenue and their difference per batch and item."""
    replaced_sales = (
        archive.filter("recordseq IS NOT NULL")
        .select("recordseq", "filedate", account_key(), *variant_key(), "amount")
        .distinct()
        .join(sales.select("recordseq"), "recordseq", "anti")
        .groupBy(*BATCH_KEY, *VARIANT_KEY)
        .agg(F.sum("amount").cast("double").alias("net"))
    )
    weighted = replaced_sales.join(
        pricing.variant_items(bundles, items), VARIANT_KEY
    ).selectExpr(*BATCH_KEY, "item_upc", "net * weight AS weighted")
    booked = sales.filter(is_item_row()).select(
        "filedate",
        account_key(),
        normalise_key("fix_upc").alias("item_upc"),
        expr("net_sales AS booked"),
    )
    adjustment = F.round(
        sum_or_zero("weighted") - sum_or_zero("booked"), REVENUE_DECIMALS
    )
    return (
        weighted.unionByName(booked, allowMissingColumns=True)
        .groupBy(*BATCH_KEY, "item_upc")
        .agg(
            sum_revenue("booked").alias("booked"),
            sum_revenue("weighted").alias("weighted"),
            adjustment.alias("adjustment"),
        )
    )


def change_impact(
    sales: DataFrame, bundles: DataFrame, items: DataFrame, entries: DataFrame
) -> DataFrame:
    """Compare current and proposed revenue per item for variants with pending catalogue entries."""
    latest = latest_entries(entries, "entry_kind", "bundle_price", "components")
    proposed = explode_weighted_components(latest.filter(f"NOT {IS_REMOVAL}")).select(
        *VARIANT_KEY,
        normalise_key("item_upc").alias("item_upc"),
        col("weight").alias("proposed"),
    )
    current = (
        pricing.variant_items(bundles, items)
        .join(latest, VARIANT_KEY, "semi")
        .selectExpr(*VARIANT_KEY, "item_upc", "weight AS current")
    )
    return (
        current.unionByName(proposed, allowMissingColumns=True)
        .groupBy(*VARIANT_KEY, "item_upc")
        .agg(F.sum("current").alias("current"), F.sum("proposed").alias("proposed"))
        .join(aggregate_variant_sales(unsplit_bundle_sales(sales)), VARIANT_KEY)
        .groupBy("item_upc")
        .agg(
            count("*").alias("variants"),
            sum_revenue(expr("net * current")).alias("current_revenue"),
            sum_revenue(expr("net * proposed")).alias("proposed_revenue"),
        )
    )
