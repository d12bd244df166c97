"""Imputation of missing item prices and estimation of the values implied by bundle prices."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit

from kitsplit.catalogue.audit import IS_PRICED
from kitsplit.catalogue.pricing import ITEM_ID, item_key, join_bundles, with_weights
from kitsplit.functions.text import article_kind
from kitsplit.operators.groups import Groups, medians
from kitsplit.operators.ridge import solve_ridge
from kitsplit.operators.skew import lookup_join
from kitsplit.sources.scratch import materialize

# A UPC median over 10x or under 0.1x its article kind's median is treated as a decimal point error.
_MAX_LOG_DEVIATION = "ln(10)"
_VALUE_TOLERANCE = 1e-5


def impute_prices(bundles: DataFrame, items: DataFrame) -> DataFrame:
    """Predict every item's price and compute bundle weights with missing prices imputed.

    The prediction is the median price for the item's UPC, falling back to the median for its
    article kind, then the overall geometric mean. A fifth of the priced rows have `role` "test"
    and are excluded from training.
    """
    role = f"""CASE WHEN NOT {IS_PRICED} THEN 'missing' WHEN bundle_item_id % 5 = 0 THEN 'test'
                    ELSE 'train' END AS role"""
    kind = article_kind("bundle_item_name").alias("kind")
    df = items.select("*", expr(role), item_key(), kind)
    train = df.filter("role = 'train'")
    geometric_mean = (
        train.agg(expr("exp(avg(ln(bundle_item_price)))")).first()[0] or 1.0
    )
    for key in ("kind", "item_upc"):
        median_prices = medians(train, key, "bundle_item_price").selectExpr(
            key, f"median AS by_{key}"
        )
        df = lookup_join(df, median_prices, [key], "left", spread_by=ITEM_ID)

    valid_upc_price = expr(
        f"if(abs(ln(by_item_upc / by_kind)) > {_MAX_LOG_DEVIATION}, NULL, by_item_upc)"
    )
    df = df.withColumn(
        "predicted_price", coalesce(valid_upc_price, "by_kind", lit(geometric_mean))
    )
    df = df.selectExpr(
        "*", "if(role = 'missing', predicted_price, bundle_item_price) AS price"
    )
    known_bundles = bundles.selectExpr("bundle_id", "true AS known")
    return join_bundles(with_weights(df, "price"), known_bundles, "left").selectExpr(
        "bundle_item_id",
        "bundle_id",
        "bundle_item_price",
        "role",
        "predicted_price",
        "if(known, weight, NULL) AS weight",
    )


def estimate_implied_values(bundles: DataFrame, items: DataFrame) -> DataFrame:
    """Estimate each item UPC's value from bundle prices, regularised towards its list price.

    Ridge regression minimises the squared differences between each bundle's price and the sum of
    its item values, plus those between each value and the UPC's mean list price. Bundles with any
    missing price or item UPC are excluded.
    """
    complete_bundles = (
        items.groupBy("bundle_id")
        .agg(expr(f"bool_and(bundle_item_upc IS NOT NULL AND {IS_PRICED}) AS complete"))
        .filter("complete")
        .join(
            bundles.filter("bundle_price > 0").select("bundle_id", "bundle_price"),
            "bundle_id",
        )
    )
    bundle_items = (
        join_bundles(items, complete_bundles)
        .groupBy("bundle_id", "bundle_price", item_key())
        .agg(
            expr("double(count(*)) AS pieces"),
            F.sum("bundle_item_price").alias("listed"),
        )
    )
    bundle_items = Groups(items.select(item_key()), "item_upc").totals(
        bundle_items,
        ["bundle_id"],
        bundles=count("*"),
        total=F.sum("listed"),
        count=F.sum("pieces"),
    )
    bundle_items = materialize(
        bundle_items.withColumn("list_price", expr("total / count"))
    )
    terms = (
        Groups(bundle_items, "bundle_id")
        .totals(bundle_items, ["item_upc"], at_list=expr("sum(pieces * list_price)"))
        .selectExpr(
            "bundle_id AS equation",
            "item_upc AS unknown",
            "pieces AS factor",
            "bundle_price - at_list AS target",
        )
    )
    adjustments = solve_ridge(terms, _VALUE_TOLERANCE).toDF("item_upc", "shift")
    return (
        bundle_items.select("item_upc", "bundles", "list_price")
        .dropDuplicates(["item_upc"])
        .join(adjustments, "item_upc")
        .selectExpr(
            "item_upc", "bundles", "list_price", "list_price + shift AS implied_value"
        )
    )
