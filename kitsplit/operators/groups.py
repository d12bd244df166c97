"""Skew-tolerant window functions over groups of any size.

Spark runs each window partition in one task. `Groups` checks once for hot keys whose groups are too
large for that. If there are none, its methods use plain windows that share one shuffle. Otherwise
they split the groups into slices, process them in parallel, and combine the few partial results.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    greatest,
    isnull,
    least,
    lit,
    spark_partition_id,
    struct,
    when,
)

from kitsplit.functions.money import zero_if_null
from kitsplit.operators.skew import HotKeys
from kitsplit.sources.scratch import materialize

Order = Sequence[Column | str]

# The 1-based positions of the two middle values, which are equal for an odd count.
LOWER_MIDDLE = "(observations + 1) div 2"
UPPER_MIDDLE = "observations div 2 + 1"


class Groups:
    """Window operations over `df` grouped by `keys`, with null keys grouped together.

    Each method takes its own DataFrame, so one skew check can be reused for any DataFrame derived
    from `df` whose groups are no larger.
    """

    def __init__(self, df: DataFrame, *keys: str):
        self._keys = keys
        self._hot = HotKeys(df, keys)

    def totals(
        self, df: DataFrame, spread_by: Sequence[str], **aggregates: Column
    ) -> DataFrame:
        """Add group-level aggregates. `spread_by` should distinguish the rows within a group."""
        if not self._hot:
            window = Window.partitionBy(*self._keys)
            return df.withColumns(
                {name: agg.over(window) for name, agg in aggregates.items()}
            )
        agg_exprs = [agg.alias(name) for name, agg in aggregates.items()]
        totals = df.groupBy(*self._keys).agg(*agg_exprs)
        # Struct equality treats null fields as equal, which makes the join key null-safe.
        group_key = struct(*self._keys).alias("_group")
        replicated = self._hot.copy(totals).select(group_key, "_salt", *aggregates)
        salted = self._hot.cut(df, spread_by).select(group_key, "*")
        return salted.join(replicated, ["_group", "_salt"]).drop("_group", "_salt")

    def rank(self, df: DataFrame, output_col: str, order_by: Order) -> DataFrame:
        """Add the 1-based row number within each group."""
        if not self._hot:
            row_number = F.row_number().over(
                Window.partitionBy(*self._keys).orderBy(*order_by)
            )
            return df.withColumn(output_col, row_number.cast("long"))
        return self.sum_before(df, output_col, lit(1), order_by).withColumn(
            output_col, col(output_col) + 1
        )

    def sum_before(
        self, df: DataFrame, output_col: str, value: Column, order_by: Order
    ) -> DataFrame:
        """Add the sum of `value` over the group's preceding rows, or 0 for the first row."""
        summed = self._before(
            df,
            output_col,
            value,
            order_by,
            F.sum,
            lambda a, b: zero_if_null(a) + zero_if_null(b),
        )
        return summed.withColumn(output_col, zero_if_null(output_col))

    def max_before(
        self, df: DataFrame, output_col: str, value: Column, order_by: Order
    ) -> DataFrame:
        """Add the maximum of `value` over the group's preceding rows."""
        return self._before(df, output_col, value, order_by, F.max, greatest)

    def min_before(
        self, df: DataFrame, output_col: str, value: Column, order_by: Order
    ) -> DataFrame:
        """Add the minimum of `value` over the group's preceding rows."""
        return self._before(df, output_col, value, order_by, F.min, least)

    def _before(
        self,
        df: DataFrame,
        output_col: str,
        value: Column,
        order_by: Order,
        aggregate: Callable[[Column | str], Column],
        combine: Callable[[str, str], Column],
    ) -> DataFrame:
        if not self._hot:
            return df.withColumn(
                output_col,
                aggregate(value).over(preceding_rows_window(self._keys, order_by)),
            )
        # Range boundaries are sampled, so materialise the slices to keep both reads consistent.
        partitioned = df.repartitionByRange(*self._keys, *order_by)
        sliced = materialize(partitioned.withColumn("_slice", spark_partition_id()))
        sliced = sliced.withColumn("_group", struct(*self._keys))
        slice_keys = ["_group", "_slice"]
        # Only a slice's first group can start in an earlier slice, so at most one row per slice
        # is broadcast.
        carry_over = (
            sliced.groupBy(*slice_keys)
            .agg(aggregate(value).alias("_own"))
            .withColumn(
                "_carried",
                aggregate("_own").over(preceding_rows_window(["_group"], ["_slice"])),
            )
            .filter("_carried IS NOT NULL")
        )
        return (
            sliced.withColumn(
                output_col,
                aggregate(value).over(preceding_rows_window(slice_keys, order_by)),
            )
            .join(broadcast(carry_over), slice_keys, "left")
            .withColumn(output_col, combine(output_col, "_carried"))
            .drop(*slice_keys, "_own", "_carried")
        )


def preceding_rows_window(keys: Sequence[Column | str], order_by: Order) -> WindowSpec:
    """Return a window over all preceding rows in the group, excluding the current row."""
    return (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def join_as_of(
    events: DataFrame, versions: DataFrame, on: Sequence[str], time_col: str
) -> DataFrame:
    """Join each event to the latest `version` of its key at or before the event's time.

    Both sides must have the columns `on` and `time_col`. Ties on time resolve to the greatest
    `version`. Unmatched events, including those with a null key or time, get null. Events and
    versions are merged in time order to avoid a many-to-many join.
    """
    dated_versions = versions.select(
        *on, time_col, struct(time_col, "version").alias("_dated")
    )
    timeline = events.unionByName(
        dated_versions.dropna(subset=[*on, time_col]), allowMissingColumns=True
    )
    versions_first = [time_col, isnull("_dated")]
    merged = Groups(timeline, *on).max_before(
        timeline, "_latest", col("_dated"), versions_first
    )
    return merged.filter("_dated IS NULL").select(*events.columns, "_latest.version")


def value_counts(
    df: DataFrame, key_col: str, value_col: str, *aggregates: Column
) -> DataFrame:
    """Compute the exact distribution of `value_col` per key, for finding medians with `value_at`.

    Returns one row per key and distinct value, with its `occurrences`, the number of `smaller`
    values, the key's number of `observations`, and any additional aggregates.
    """
    counts = df.groupBy(key_col, value_col).agg(
        count("*").alias("occurrences"), *aggregates
    )
    groups = Groups(counts, key_col)
    counts = groups.sum_before(counts, "smaller", col("occurrences"), [value_col])
    return groups.totals(counts, [value_col], observations=F.sum("occurrences"))


def value_at(value_col: str, position: str) -> Column:
    """Build an aggregate over `value_counts` selecting the value at a 1-based sorted position."""
    return F.max(when(expr(f"smaller < {position}"), col(value_col)))


def medians(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Compute the exact `median` of non-null values per key and their number of `observations`."""
    median = (value_at(value_col, LOWER_MIDDLE) + value_at(value_col, UPPER_MIDDLE)) / 2
    return (
        value_counts(df, key_col, value_col)
        .groupBy(key_col)
        .agg(median.alias("median"), F.sum("occurrences").alias("observations"))
    )
