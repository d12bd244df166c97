"""Repair the partial writes, blank rows and duplicates left by legacy breakout runs.

Those runs were not transactional, and their child rows do not reference a parent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, lit, max_by, size, struct

from kitsplit.catalogue.audit import product_profiles
from kitsplit.catalogue.entries import IS_ADDITION, explode_components
from kitsplit.functions.sales import SALE_ID, account_key, is_blank_row, is_item_row
from kitsplit.functions.text import normalise_key
from kitsplit.jobs.rewrite import dates_of, extents_of, new_keys, store_children
from kitsplit.operators.skew import lookup_join
from kitsplit.plans.breakout import to_child_rows, split_with_keys, semi_join_on_key
from kitsplit.sources.inputs import Catalogue
from kitsplit.sources.scratch import materialize
from kitsplit.sources.tables import ARCHIVE, BIGINT, SALES
from kitsplit.sources.warehouse import Warehouse, in_partitions

_AUDIT_COLUMNS = ("createdate", "createuser")


def finish_interrupted_calls(warehouse: Warehouse) -> DataFrame:
    """Delete sales that were archived but never removed, splitting any that are still unsplit.

    A run wrote all children of its batch at once, so if the batch has any child, only the delete
    is outstanding. The archive is not modified. Returns the action taken for each parent.
    """
    with warehouse.transaction() as txn:
        sales, archive = txn.read(SALES.name), txn.read(ARCHIVE.name)
        catalogue = Catalogue.stored_in(txn)
        repairs = materialize(_plan_repairs(sales, archive, catalogue))
        extents = extents_of(repairs)
        sales = sales.filter(in_partitions(SALES, dates_of(extents)))
        unsplit = sales.join(repairs.filter("children_added > 0"), "recordseq", "semi")
        # A child that reused an archived key would be mistaken for a leftover parent.
        txn.reserve_ids(SALES.name, archive.agg(F.max("recordseq")).first()[0])
        retained_sales = sales.join(repairs, "recordseq", "anti")
        children = split_with_keys(
            unsplit, catalogue, new_keys(txn, SALES.name, extents)
        )
        store_children(txn, SALES.name, extents, retained_sales, children)
    return repairs


def _plan_repairs(
    sales: DataFrame, archive: DataFrame, catalogue: Catalogue
) -> DataFrame:
    batch = struct("filedate", account_key()).alias("batch")
    is_child = is_item_row() | expr("product_title IS NULL AND total_sales IS NULL")
    split_batches = (
        sales.filter(is_child).select(batch, lit(True).alias("is_split")).distinct()
    )
    products = product_profiles(catalogue).select("product", "lines", "booked_per_sale")

    parents = sales.select(
        "recordseq", batch, normalise_key("product_id").alias("product"), "net_sales"
    )
    parents = semi_join_on_key(parents, archive)
    parents = lookup_join(parents, split_batches, ["batch"], "left", spread_by=SALE_ID)
    return lookup_join(
        parents, products, ["product"], "left", spread_by=SALE_ID
    ).selectExpr(
        "recordseq",
        "batch.*",
        "if(is_split, 'delete_only', 'split_and_delete') AS action",
        "if(is_split, 0, greatest(lines, 1)) AS children_added",
        "net_sales AS net_removed",
        "if(is_split, 0, coalesce(booked_per_sale, 0)) AS net_added",
    )


def backfill_blank_rows(warehouse: Warehouse, entries: DataFrame) -> DataFrame:
    """Replace blank rows with item rows for bundles that have since been entered.

    A blank row has no variant id, so it is joined on product and size to the latest add entry
    that has components. Its parent sale is already archived. Returns the new rows.
    """
    join_keys = ["product", "size"]
    latest_additions = (
        entries.filter(f"{IS_ADDITION} AND size(components) > 0")
        .groupBy(
            normalise_key("bundle_upc").alias("product"),
            normalise_key("bundle_size").alias("size"),
        )
        .agg(max_by(struct("entry_id", "components"), "entry_id").alias("entry"))
        .select(*join_keys, "entry.*")
    )
    with warehouse.transaction() as txn:
        sales = txn.read(SALES.name)
        blanks = sales.filter(is_blank_row()).withColumns(
            {
                "product": normalise_key("product_id"),
                "size": normalise_key("variant_title"),
            }
        )
        blanks = materialize(
            lookup_join(blanks, latest_additions, join_keys, "left", spread_by=SALE_ID)
        )
        matched = blanks.filter("entry_id IS NOT NULL")
        extents = extents_of(matched)
        matched = new_keys(txn, SALES.name, extents).reserve(
            matched, size("components")
        )
        children = to_child_rows(
            explode_components(matched), "item_upc", "item_name", "item_price"
        )
        children = children.withColumn("recordseq", expr("key_before + position"))
        retained_sales = sales.filter(~is_blank_row()).union(
            blanks.filter("entry_id IS NULL").to(sales.schema)
        )
        store_children(txn, SALES.name, extents, retained_sales, children)
    return children


def compact_archive(warehouse: Warehouse) -> DataFrame:
    """Rewrite the archive without the duplicates written by retried runs, and return it."""
    with warehouse.transaction() as txn:
        compacted = deduplicate_archive(txn.read(ARCHIVE.name))
        txn.create(ARCHIVE.plus(copies=BIGINT))
        txn.append(ARCHIVE.name, compacted.hint("rebalance", "filedate"))
    return txn.read(ARCHIVE.name)


def deduplicate_archive(archive: DataFrame) -> DataFrame:
    """Deduplicate on all non-audit columns, keeping the earliest row and a count of `copies`.

    Rows with a null key may be distinct sales, so they are all kept.
    """
    content_columns = [
        name for name in ARCHIVE.schema.names if name not in _AUDIT_COLUMNS
    ]
    nulls_last = ", ".join(f"{name} IS NULL, {name}" for name in _AUDIT_COLUMNS)
    keyed = (
        archive.filter("recordseq IS NOT NULL")
        .groupBy(*content_columns)
        .agg(expr(f"min(struct({nulls_last})) AS audit"), count("*").alias("copies"))
        .selectExpr(
            *content_columns, *[f"audit.{name}" for name in _AUDIT_COLUMNS], "copies"
        )
    )
    return keyed.union(
        archive.filter("recordseq IS NULL").selectExpr(*ARCHIVE.schema.names, "1L")
    )
