"""Level-wise frequent itemset mining with a maximum itemset size.

MLlib's FP-growth has no limit on itemset size, so a few large, similar baskets produce
exponentially many itemsets, and it collects all frequent items to the driver. Here each level is a
join and a count, and only frequent itemsets are extended. The pairs of a large basket are
distributed across all tasks.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_or, col, desc, expr, lit, sort_array, when

from kitsplit.operators.pairs import pair_join
from kitsplit.operators.skew import lookup_join
from kitsplit.sources.scratch import materialize, materialize_with_count

_MASK_BITS = 63


def find_frequent_itemsets(
    basket_items: DataFrame, min_support: int, max_size: int
) -> DataFrame:
    """Find itemsets of 2 to `max_size` items that occur in at least `min_support` baskets.

    `basket_items` must have non-null `basket` and `item` columns. Returns sorted `items` and their
    `support`.
    """
    results = []
    occurrences = _find_frequent_items(basket_items, min_support)
    for size in range(2, max_size + 1):
        prefix_cols = [f"item_{position}" for position in range(1, size)]
        prefixes = occurrences.toDF("basket", *prefix_cols, "stem_rarity", "stem_mask")
        rarest_first = (
            f"stem_rarity < rarity OR stem_rarity = rarity AND {prefix_cols[-1]} < item"
        )
        candidates = pair_join(
            prefixes,
            occurrences,
            ["basket", *prefix_cols[:-1]],
            rarest_first,
            spread_by=(prefix_cols[-1], "item"),
        ).selectExpr(
            "basket", *prefix_cols, "item", "rarity", "stem_mask & mask AS mask"
        )
        frequent, count = materialize_with_count(
            candidates.groupBy(*prefix_cols, "item")
            .agg(expr("count(*) + bit_count(max(mask)) AS support"))
            .filter(f"support >= {min_support}")
        )
        items = sort_array(array(*prefix_cols, "item")).alias("items")
        results.append(frequent.select(items, "support"))
        if not count or size == max_size:
            break
        frequent_occurrences = lookup_join(
            candidates, frequent, [*prefix_cols, "item"], "semi", spread_by=["basket"]
        )
        occurrences = materialize(frequent_occurrences.select(*candidates.columns))
    return reduce(DataFrame.union, results)


def _find_frequent_items(basket_items: DataFrame, min_support: int) -> DataFrame:
    """Return the occurrences of frequent items, excluding the largest baskets.

    A frequent itemset cannot occur only in the `min_support` - 1 largest baskets, so candidate
    generation can skip them. Each item instead has a bit `mask` of the skipped baskets containing
    it, and a skipped basket counts towards an itemset's support if it contains all its items. The
    cost of one very large basket is therefore linear in its row count.
    """
    basket_items = materialize(basket_items.select("basket", "item").distinct())
    basket_sizes = (
        basket_items.groupBy("basket").count().orderBy(desc("count"), "basket")
    )
    basket_bit = lit(0).cast("long")
    for position, row in enumerate(basket_sizes.take(min(min_support - 1, _MASK_BITS))):
        basket_bit = when(col("basket") == row.basket, 1 << position).otherwise(
            basket_bit
        )
    frequent_items = (
        basket_items.groupBy("item")
        .agg(F.count("*").alias("rarity"), bit_or(basket_bit).alias("mask"))
        .filter(f"rarity >= {min_support}")
    )
    occurrences = lookup_join(
        basket_items.filter(basket_bit == 0),
        frequent_items,
        ["item"],
        spread_by=["basket"],
    )
    return materialize(occurrences.select("basket", "item", "rarity", "mask"))
