"""Order-level reports on bundle sales."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    expr,
    isnull,
    lit,
    percentile_approx,
    struct,
    theta_sketch_agg,
    theta_union_agg,
    xxhash64,
)

from kitsplit.catalogue import pricing
from kitsplit.functions.money import share, sum_amounts
from kitsplit.functions.sales import (
    SALE_ID,
    VARIANT_KEY,
    account_key,
    is_sale_kind,
    is_unsplit_bundle_sale,
    variant_key,
)
from kitsplit.functions.text import normalise_key
from kitsplit.operators.groups import join_as_of
from kitsplit.operators.itemsets import find_frequent_itemsets
from kitsplit.operators.skew import lookup_join
from kitsplit.plans.breakout import unsplit_bundle_sales

# A theta sketch of 2**14 hashes is exact up to that many orders, with about 0.8% error above it.
_SKETCH_BITS = 14
# The relative rank error of the quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000


def bundle_share(sales: DataFrame) -> DataFrame:
    """Roll up the bundle share of sales and orders by account and country, account, and overall."""
    order_lines = sales.select(
        account_key(),
        normalise_key("shipping_country").alias("country"),
        "order_id",
        "net_sales",
        is_unsplit_bundle_sale().alias("is_bundle"),
    )
    orders = order_lines.groupBy("account", "country", "order_id").agg(
        count("*").alias("sales"),
        count_if("is_bundle").alias("bundle_sales"),
        sum_amounts("net_sales").alias("net_sales"),
        sum_amounts(expr("if(is_bundle, net_sales, NULL)")).alias("bundle_net_sales"),
    )
    sums = {name: F.sum(name).alias(name) for name in orders.columns[3:]}
    # An order can span accounts and countries, so each rollup level needs its own row per order.
    grouping_sets = [
        ["account", "country", "order_id"],
        ["account", "order_id"],
        ["order_id"],
    ]
    level = expr("int(2 - grouping(account) - grouping(country)) AS level")
    # A row of zeros guarantees a grand total even when the input is empty.
    zero_row = sales.sparkSession.range(1).selectExpr(
        *[f"0 AS {name}" for name in ("level", *sums)]
    )
    return (
        orders.groupingSets(grouping_sets, *grouping_sets[0])
        .agg(level, *sums.values())
        .unionByName(zero_row, allowMissingColumns=True)
        .groupBy("level", "account", "country")
        .agg(
            sums["sales"],
            sums["bundle_sales"],
            count("order_id").alias("order_count"),
            expr(
                "count_if(order_id IS NOT NULL AND bundle_sales > 0) AS bundle_orders"
            ),
            sums["net_sales"],
            sums["bundle_net_sales"],
        )
        .withColumn(
            "bundle_share", share(col("bundle_net_sales").cast("double"), "net_sales")
        )
    )


def match_returns(sales: DataFrame) -> DataFrame:
    """Match each bundle return to the latest sale of its order and variant as of the return day."""
    join_keys = ["account", "order", "variant"]
    parents = unsplit_bundle_sales(sales).select(
        "*",
        account_key(),
        normalise_key("order_id").alias("order"),
        normalise_key("variant_id").alias("variant"),
    )
    returns = parents.filter(is_sale_kind("return"))
    returns = returns.select(*join_keys, "day", "recordseq", "filedate", "net_sales")
    # Bitwise NOT reverses the key order, so same-day ties resolve to the lowest key.
    orders = parents.filter(is_sale_kind("order")).selectExpr(
        *join_keys,
        "day",
        "struct(~recordseq AS priority, recordseq, filedate, day) AS version",
    )
    return join_as_of(returns, orders, join_keys, "day").selectExpr(
        "recordseq AS return_recordseq",
        "filedate AS return_filedate",
        "net_sales AS refund",
        "version.recordseq AS sale_recordseq",
        "version.filedate AS sale_filedate",
        "datediff(date(day), date(version.day)) AS days_to_return",
    )


def propose_bundles(
    sales: DataFrame,
    bundles: DataFrame,
    items: DataFrame,
    min_support: int = 3,
    max_size: int = 4,
) -> DataFrame:
    """Find frequent itemsets of standalone items in orders and flag those already in one bundle."""
    purchases = sales.filter(is_sale_kind("order") & isnull("fix_upc"))
    purchases = purchases.select(
        normalise_key("order_id").alias("basket"),
        normalise_key("variant_sku").alias("item"),
    )
    itemsets = find_frequent_itemsets(purchases.dropna(), min_support, max_size)
    covered = _find_covered_itemsets(itemsets, pricing.bundle_codes(bundles, items))
    return itemsets.join(
        covered.withColumn("covered", lit(True)), "items", "left"
    ).selectExpr(
        "array_join(items, '|') AS item_upcs",
        "size(items) AS set_size",
        "support AS order_count",
        "covered IS NOT NULL AS already_bundled",
    )


def _find_covered_itemsets(itemsets: DataFrame, bundle_codes: DataFrame) -> DataFrame:
    """Return itemsets contained in one bundle, checking only bundles with their rarest item."""
    members = itemsets.selectExpr("items", "explode(items) AS item_upc")
    bundle_counts = bundle_codes.groupBy("item_upc").agg(count("*").alias("holders"))
    rarest_items = (
        lookup_join(members, bundle_counts, ["item_upc"], spread_by=["items"])
        .groupBy("items")
        .agg(
            F.min(struct("holders", "item_upc")).alias("rarest"),
            count("*").alias("held"),
        )
        .filter("held = size(items)")
        .select("items", "rarest.item_upc")
    )
    candidates = lookup_join(
        bundle_codes, rarest_items, ["item_upc"], spread_by=["bundle_id"]
    )
    return (
        candidates.withColumn("item_upc", explode("items"))
        .join(bundle_codes, ["bundle_id", "item_upc"])
        .groupBy("items", "bundle_id")
        .count()
        .filter("count = size(items)")
        .select("items")
        .distinct()
    )


def order_reach(sales: DataFrame, bundles: DataFrame, items: DataFrame) -> DataFrame:
    """Estimate distinct orders containing each item in a bundle, with account and overall totals.

    Orders are aggregated into theta sketches per variant, so only sketches are joined to items.
    """
    variant_items = pricing.join_bundles(
        items, pricing.latest_bundle_per_variant(bundles)
    )
    variant_items = (
        variant_items.select(*VARIANT_KEY, pricing.item_key()).dropna().distinct()
    )
    sketches = (
        unsplit_bundle_sales(sales)
        .dropna(subset=["order_id", "accountname"])
        .groupBy(account_key(), *variant_key())
        .agg(theta_sketch_agg(xxhash64("order_id"), _SKETCH_BITS).alias("orders"))
    )
    sketch_union = theta_union_agg("orders", _SKETCH_BITS).alias("orders")
    per_item = (
        sketches.join(variant_items, VARIANT_KEY)
        .groupBy("account", "item_upc")
        .agg(sketch_union)
    )
    per_account = per_item.groupBy("account").agg(sketch_union)
    estimate = "coalesce(theta_sketch_estimate(orders), 0) AS order_count"
    return (
        per_item.selectExpr("2 AS level", "account", "item_upc", estimate)
        .union(per_account.selectExpr("1", "account", "NULL", estimate))
        .union(per_account.agg(sketch_union).selectExpr("0", "NULL", "NULL", estimate))
    )


def unit_price_quantiles(
    sales: DataFrame, bundles: DataFrame, items: DataFrame
) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of each item's weighted unit price."""
    weights = pricing.join_bundles(
        pricing.with_weights(items), pricing.latest_bundle_per_variant(bundles)
    )
    weights = weights.select(*VARIANT_KEY, pricing.item_key(), "weight").dropna()
    purchases = sales.filter("net_quantity > 0 AND net_sales IS NOT NULL").filter(
        is_unsplit_bundle_sale()
    )
    unit_price = expr("net_sales * weight / net_quantity")
    return (
        lookup_join(
            purchases.select("*", *variant_key()),
            weights,
            VARIANT_KEY,
            spread_by=SALE_ID,
        )
        .groupBy("item_upc")
        .agg(
            count("*").alias("observations"),
            percentile_approx(unit_price, [0.1, 0.5, 0.9], _QUANTILE_ACCURACY).alias(
                "p"
            ),
        )
        .selectExpr(
            "item_upc", "observations", "p[0] AS p10", "p[1] AS p50", "p[2] AS p90"
        )
    )
