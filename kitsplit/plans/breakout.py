"""The standard split: a parent becomes one child per catalogue line of its product.

This is deliberately simplistic, because existing accounting records depend on it. Matching ignores
the variant and account, each child records one unit's price regardless of the amount paid, and the
parent's quantities, discounts and taxes are copied to every child. See
`kitsplit.plans.alternatives` for more accurate splits.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, lit

from kitsplit.catalogue.pricing import LINE_ID, product_lines
from kitsplit.functions.sales import (
    ITEM_CODE_COLUMNS,
    ITEM_NAME_COLUMNS,
    ITEM_PRICE_COLUMNS,
    SALE_ID,
    is_unsplit_bundle_sale,
)
from kitsplit.functions.text import normalise_key
from kitsplit.operators.groups import Groups
from kitsplit.operators.numbering import Bounds, add_prefix_sums
from kitsplit.operators.skew import HotKeys, MaterializedTable, fan_out_join
from kitsplit.sources.conform import cast_strictly
from kitsplit.sources.inputs import Catalogue
from kitsplit.sources.scratch import materialize
from kitsplit.sources.tables import ARCHIVE

# Default ids for archived sales.
DISTRIBUTOR_ID = 207
FORMAT_TYPE_ID = 1


class SurrogateKeySpec(NamedTuple):
    """Child surrogate keys starting at `after` + 1, for parents with keys in `parent_bounds`."""

    after: int
    parent_bounds: Bounds

    def reserve(self, parents: DataFrame, child_count: Column) -> DataFrame:
        """Reserve `child_count` consecutive keys per parent, in key order, after `key_before`."""
        value_exprs = {"key_before": child_count}
        with_offsets = add_prefix_sums(
            parents, value_exprs, by="recordseq", bounds=self.parent_bounds
        )
        return with_offsets.withColumn("key_before", col("key_before") + self.after)


def unsplit_bundle_sales(sales: DataFrame) -> DataFrame:
    """Return bundle sales from all batches, excluding item rows from earlier splits."""
    return sales.filter(is_unsplit_bundle_sale())


def join_product_lines(
    parents: DataFrame, lines: DataFrame, hot: HotKeys | None = None
) -> DataFrame:
    """Left join each parent to its `product_lines`."""
    keyed = parents.withColumn("product", normalise_key("product_id"))
    joined = fan_out_join(
        keyed, lines, ["product"], spread_by=SALE_ID, part_id=LINE_ID, hot=hot
    )
    return joined.fillna(1, "copy_no")


def to_child_rows(
    joined: DataFrame,
    code_col: str = "bundle_item_upc",
    name_col: str = "bundle_item_name",
    price_col: str = "booked_price",
) -> DataFrame:
    """Convert joined parent-item rows to child rows using the item's code, name and price.

    The parent's key moves to `source_recordseq`, which leaves the child without a key.
    """
    sources = {
        ITEM_CODE_COLUMNS: code_col,
        ITEM_NAME_COLUMNS: name_col,
        ITEM_PRICE_COLUMNS: price_col,
    }
    overrides = {
        target: joined[source]
        for targets, source in sources.items()
        for target in targets
    }
    return joined.withColumns(
        {**overrides, "source_recordseq": joined["recordseq"]}
    ).drop("recordseq")


def split(
    parents: DataFrame, catalogue: Catalogue, weighted: bool = False
) -> DataFrame:
    """Split parents into children. A parent without lines gets one child with null item values."""
    return to_child_rows(
        join_product_lines(parents, product_lines(catalogue, weighted))
    )


def split_with_keys(
    parents: DataFrame,
    catalogue: Catalogue,
    key_spec: SurrogateKeySpec,
    weighted: bool = False,
    parent_keys: DataFrame | None = None,
) -> DataFrame:
    """Like `split`, but assign consecutive surrogate keys ordered by parent, item and copy.

    Key ranges are reserved on `parent_keys`, a materialized table of the parents' `recordseq` and
    `product_id` that is built here if not provided. The 52-column parents are then shuffled exactly
    once, by their key, which must be unique. The far more numerous children are never shuffled.
    """
    if parent_keys is None:
        parent_keys = materialize(parents.select("recordseq", "product_id"))
    parent_keys = parent_keys.select(
        "recordseq", normalise_key("product_id").alias("product")
    )
    hot_products = HotKeys(parent_keys, ["product"])
    lines = MaterializedTable(
        _with_line_numbers(product_lines(catalogue, weighted, parent_keys))
    )
    counts = lines.hinted.filter("line_no = 1").select("product", "lines")
    child_count = expr("coalesce(lines, 1)")
    # Repartition so that a batch with few input files does not limit the fan-out's parallelism.
    parents = parents.repartition("recordseq")
    if lines.is_small:
        key_ranges = key_spec.reserve(
            parent_keys.join(counts, "product", "left"), child_count
        ).drop("lines")
        joined = parents.join(key_ranges, "recordseq").join(
            lines.hinted, "product", "left"
        )
    else:
        key_ranges = key_spec.reserve(
            hot_products.join(parent_keys, counts, "left", SALE_ID), child_count
        ).drop("lines")
        items = fan_out_join(
            key_ranges,
            lines.rows,
            ["product"],
            spread_by=SALE_ID,
            part_id=LINE_ID,
            hot=hot_products,
        )
        joined = parents.join(items, "recordseq")
    child_key = expr("key_before + coalesce(line_no, 1)")
    return to_child_rows(joined.fillna(1, "copy_no")).withColumn("recordseq", child_key)


def _with_line_numbers(lines: DataFrame) -> DataFrame:
    """Add each line's `line_no` within its product, and the product's number of `lines`."""
    products = Groups(lines, "product")
    return products.totals(
        products.rank(lines, "line_no", LINE_ID), LINE_ID, lines=count("*")
    )


def archive_rows(
    parents: DataFrame,
    distributor_id: int | Column = DISTRIBUTOR_ID,
    format_type_id: int | Column = FORMAT_TYPE_ID,
) -> DataFrame:
    """Project parents onto the archive schema, leaving the audit columns to their defaults.

    Amounts are not currency-converted, and the sale's own distributor and format ids are ignored.
    A value that does not fit the archive schema fails the query.
    """
    id_cols = {"_distributor": lit(distributor_id), "_format_type": lit(format_type_id)}
    projected = parents.withColumns(id_cols).selectExpr(
        "recordseq",
        "_distributor AS distributorid",
        "_format_type AS formattypeid",
        "filedate",
        "product_id",
        "variant_id",
        "variant_title AS variant_type",
        "product_title AS description",
        "net_sales AS amount",
        "net_sales AS amountusd",
        "net_quantity AS quantity",
        "accountname",
    )
    return cast_strictly(projected, ARCHIVE)


def semi_join_on_key(sales: DataFrame, other: DataFrame) -> DataFrame:
    """Return the sales whose key appears at least once in `other`. Null keys never match."""
    return sales.join(
        other.select("recordseq").dropna().distinct(), "recordseq", "semi"
    )
