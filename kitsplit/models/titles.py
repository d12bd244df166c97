"""Fuzzy matching of uncatalogued products to catalogue bundles by title."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, isnotnull

from kitsplit.functions.sales import is_unsplit_bundle_sale
from kitsplit.functions.text import normalise_key, distinct_words
from kitsplit.operators.similarity import find_best_matches
from kitsplit.operators.skew import lookup_join
from kitsplit.sources.scratch import materialize

TITLE_SIMILARITY_THRESHOLD = Fraction("0.7")


def suggest_bundles(
    sales: DataFrame,
    bundles: DataFrame,
    threshold: Fraction = TITLE_SIMILARITY_THRESHOLD,
) -> DataFrame:
    """Match each uncatalogued bundle product to the closest bundle name by token similarity.

    Uses each product's most frequent title. Products with no match meeting `threshold` are omitted.
    """
    uncatalogued = materialize(
        sales.filter(is_unsplit_bundle_sale() & isnotnull("product_id"))
        .groupBy(
            normalise_key("product_id").alias("product"),
            col("product_title").alias("title"),
        )
        .count()
        .groupBy("product")
        .agg(expr("min_by(title, struct(-count, title)) AS title"))
        .join(
            bundles.select(normalise_key("bundle_upc").alias("product")).distinct(),
            "product",
            "anti",
        )
        .withColumn("tokens", distinct_words("title"))
    )
    bundle_tokens = bundles.select(
        col("bundle_id").alias("id"), distinct_words("bundle_name").alias("tokens")
    )
    matches = find_best_matches(uncatalogued, bundle_tokens, threshold)
    return lookup_join(
        uncatalogued, matches, ["tokens"], spread_by=["product"]
    ).selectExpr("product", "title", "id AS bundle_id", "similarity")
