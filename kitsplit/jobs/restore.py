"""Roll back breakout runs: restore bundle sales to the sales table and remove their item rows.

The archive stores only nine columns of a sale, but each child copied 44, so a sale can be rebuilt
from its archive row and one child (the donor). Children written by this library reference their
parent; legacy children do not. When a legacy child has several candidate parents, they are paired
in key order and the result is flagged as a guess.
"""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, isnotnull, lit, struct, when

from kitsplit.functions.sales import (
    ITEM_COLUMNS,
    ITEM_PRICE_COLUMNS,
    SALE_ID,
    account_key,
    is_true,
    in_batch,
    is_item_row,
)
from kitsplit.functions.text import normalise_key
from kitsplit.jobs.rewrite import SUPERSEDED_SALES, in_bounded_tasks
from kitsplit.operators.groups import Groups
from kitsplit.operators.skew import lookup_join
from kitsplit.plans.breakout import semi_join_on_key
from kitsplit.sources.scratch import materialize
from kitsplit.sources.tables import ARCHIVE, SALES
from kitsplit.sources.warehouse import (
    Snapshot,
    Warehouse,
    in_partitions,
    get_partition_values,
)

UNDONE_CHILDREN = "undone_children"
UNDONE_ARCHIVE = "undone_archive"

_COPIED_COLUMNS = [
    name for name in SALES.schema.names if name not in ("recordseq", *ITEM_COLUMNS)
]

# Maps each archive column or expression to its sales column.
_ARCHIVE_COLUMN_MAP = {
    "filedate": "filedate",
    "accountname": "accountname",
    "product_id": "product_id",
    "variant_id": "variant_id",
    "variant_type": "variant_title",
    "description": "product_title",
    "double(amount)": "net_sales",
    "quantity": "net_quantity",
}


def undo_calls(
    warehouse: Warehouse, batch: tuple[datetime.date, str] | None = None
) -> DataFrame:
    """Roll back the runs for one (file date, account) batch, or for all archived batches.

    The batches are removed from the archive so they can be broken out again. Removed item rows and
    archive rows are moved to side tables. Returns one row per archived sale, with its `action`:

    - "restored": rebuilt from the archive and one of its children;
    - "restored_by_guess": as above, but the child may belong to another sale with the same batch,
      product, size and quantity, so the order and address columns need checking;
    - "restored_from_archive": rebuilt from the archived columns only, as no child was matched;
    - "still_present": the original run never removed it;
    - "superseded": skipped, because a later delivery replaced its batch;
    - "item_row": skipped, because it is itself a child that a second run split again;
    - "no_key": skipped, because a row with a null key may be a duplicate.
    """
    in_scope = is_true(in_batch(*batch)) if batch else lit(True)
    with warehouse.transaction() as txn:
        archive = txn.read(ARCHIVE.name)
        archived = materialize(_archived_sales(txn, archive.filter(in_scope)))
        dates = get_partition_values(archived, "filedate")
        sales = txn.read(SALES.name)
        partition_sales = sales.filter(in_partitions(SALES, dates))
        not_superseded = archived.filter("NOT is_superseded")
        children = materialize(
            semi_join_on_key(
                partition_sales, _child_keys(partition_sales, not_superseded)
            )
        )
        children = children.withColumn("batch", _batch_key())
        retained_sales = sales.join(children, "recordseq", "anti")

        plan = materialize(
            _with_restore_blockers(
                not_superseded.dropna(subset=SALE_ID), retained_sales, children
            )
        )
        plan = materialize(_with_donor_columns(plan, children))
        updated_sales = in_bounded_tasks(retained_sales, dates).unionByName(
            _rebuild_sales(plan), allowMissingColumns=True
        )
        txn.replace_partitions(SALES.name, dates, updated_sales)
        retained_archive = in_bounded_tasks(archive.filter(~in_scope), dates)
        txn.replace_partitions(ARCHIVE.name, dates, retained_archive)
        txn.append(UNDONE_CHILDREN, children.to(sales.schema))
        txn.append(UNDONE_ARCHIVE, archive.filter(in_scope))
    skipped = archived.filter("is_superseded OR recordseq IS NULL").withColumn(
        "obstacle", expr("if(is_superseded, 'superseded', 'no_key')")
    )
    return plan.unionByName(skipped, allowMissingColumns=True).selectExpr(
        "recordseq",
        "batch.*",
        """CASE WHEN obstacle IS NOT NULL THEN obstacle
                WHEN donor IS NULL THEN 'restored_from_archive'
                WHEN is_guess THEN 'restored_by_guess' ELSE 'restored' END AS action""",
        "donor.order_id",
        "product_id",
        "variant_id",
        "product_title",
        "net_sales",
        "net_quantity",
    )


def _batch_key() -> Column:
    return struct("filedate", account_key())


def _child_keys(sales: DataFrame, archived: DataFrame) -> DataFrame:
    """Return the keys of the child rows in the archived batches.

    A child normally references its parent or has its item code in both `variant_id` and `fix_upc`.
    A legacy child of an item with no code has neither, so it is identified heuristically: all four
    amounts are equal and its product is archived, but neither its key nor its title matches an
    archived bundle sale.
    """
    product = struct(_batch_key(), normalise_key("product_id"))
    join_keys = {
        "batch": _batch_key(),
        "product": product,
        "title": struct(product, "product_title"),
    }
    sales = sales.withColumns(join_keys)
    archived = archived.withColumns(join_keys)

    def filter_by_key(
        df: DataFrame, key: str, lookup: DataFrame, how: str = "semi"
    ) -> DataFrame:
        return lookup_join(
            df, lookup.select(key).distinct(), [key], how, spread_by=SALE_ID
        )

    is_definite_child = is_true(isnotnull("source_recordseq") | is_item_row())
    definite = filter_by_key(sales.filter(is_definite_child), "batch", archived)

    has_no_code = "variant_id IS NULL AND fix_upc IS NULL AND variant_title IS NOT NULL"
    amounts_equal = " AND ".join(f"net_sales <=> {name}" for name in ITEM_PRICE_COLUMNS)
    inferred = filter_by_key(
        sales.filter(~is_definite_child).filter(has_no_code).filter(amounts_equal),
        "product",
        archived,
    )
    inferred = filter_by_key(inferred, "recordseq", archived, "anti")
    inferred = filter_by_key(
        inferred,
        "title",
        archived.dropna(subset=["variant_id", "product_title"]),
        "anti",
    )
    return definite.select("recordseq").union(inferred.select("recordseq"))


def _archived_sales(snapshot: Snapshot, archive: DataFrame) -> DataFrame:
    """Map archive rows to sales column names and deduplicate by key, keeping all null-key rows."""
    fields = ", ".join(
        f"{source} AS {name}" for source, name in _ARCHIVE_COLUMN_MAP.items()
    )
    renamed = archive.selectExpr("recordseq", f"struct({fields}) AS sale", "createdate")
    earliest_sale = expr(
        "min_by(sale, struct(createdate IS NULL, createdate, sale)) AS sale"
    )
    keyed = (
        renamed.filter("recordseq IS NOT NULL").groupBy("recordseq").agg(earliest_sale)
    )
    superseded = (
        snapshot.read(SUPERSEDED_SALES)
        if SUPERSEDED_SALES in snapshot
        else renamed.limit(0)
    )
    keyed = keyed.join(
        superseded.selectExpr("recordseq", "true AS is_superseded"), SALE_ID, "left"
    )
    keyless = renamed.filter("recordseq IS NULL").selectExpr(
        "recordseq", "sale", "false"
    )
    sales = keyed.fillna(False, "is_superseded").union(keyless)
    return sales.select("recordseq", "sale.*", "is_superseded").withColumn(
        "batch", _batch_key()
    )


def _with_restore_blockers(
    archived: DataFrame, retained_sales: DataFrame, children: DataFrame
) -> DataFrame:
    """Add `obstacle`: the reason an archived sale cannot be restored, or null if it can."""
    # Re-splitting a child yields every line of its product, so one of the new children matches it.
    line_key = struct(
        "batch", normalise_key("product_id"), "variant_id", "product_title"
    ).alias("line")
    child_lines = children.select(line_key, lit(True).alias("is_item")).distinct()
    blocker = when(col("is_present"), "still_present").when(col("is_item"), "item_row")
    flagged = lookup_join(
        archived.select("*", line_key), child_lines, ["line"], "left", spread_by=SALE_ID
    )
    flagged = flagged.join(
        retained_sales.selectExpr("recordseq", "true AS is_present"),
        "recordseq",
        "left",
    )
    return flagged.withColumn("obstacle", blocker).drop("line", "is_item", "is_present")


def _with_donor_columns(archived: DataFrame, children: DataFrame) -> DataFrame:
    """Add `donor`: the copied columns from one child of each restorable sale, if one matches."""
    parents = archived.filter("obstacle IS NULL")
    parent_keys = parents.selectExpr(
        "recordseq AS source_recordseq", "true AS names_parent"
    )
    joined = lookup_join(
        children, parent_keys, ["source_recordseq"], "left", spread_by=SALE_ID
    )
    explicit_pairs = (
        joined.filter("names_parent")
        .groupBy("source_recordseq")
        .agg(F.min("recordseq"))
    )
    explicit_pairs = explicit_pairs.toDF("recordseq", "child_key").withColumn(
        "is_guess", lit(False)
    )
    inferred_pairs = _pair_in_key_order(
        parents.join(explicit_pairs, "recordseq", "anti"),
        joined.filter("names_parent IS NULL"),
    )
    child_values = children.selectExpr(
        "recordseq AS child_key", f"struct({', '.join(_COPIED_COLUMNS)}) AS donor"
    )
    donors = (
        explicit_pairs.union(inferred_pairs)
        .join(child_values, "child_key")
        .drop("child_key")
    )
    return archived.join(donors, "recordseq", "left")


def _pair_in_key_order(parents: DataFrame, children: DataFrame) -> DataFrame:
    """Pair each parent's `recordseq` with the `child_key` of a child with no parent reference.

    Sales are grouped into lots by batch, product, size and quantity. Parents in a lot have the
    same number of children, most likely written in parent order, so `is_guess` is set unless the
    lot has a single parent. A lot whose children cannot be divided evenly is left unpaired.
    """
    lot_key = struct("batch", "product_id", "variant_title", "net_quantity").alias(
        "lot"
    )
    parents = parents.select("recordseq", lot_key)
    children = children.selectExpr(
        "*", f"md5(to_json(struct({', '.join(_COPIED_COLUMNS)}))) AS sale"
    )
    children = children.select(col("recordseq").alias("child_key"), lot_key, "sale")
    # A rerun appends more children for the same sale; sort them next to the original ones.
    children = Groups(children, "sale").totals(
        children, ["child_key"], first=F.min("child_key")
    )

    def rank_within_lot(
        df: DataFrame, order_by: list[str], count_column: str
    ) -> DataFrame:
        lots = Groups(df, "lot")
        return lots.totals(
            lots.rank(df, "place", order_by), order_by, **{count_column: count("*")}
        )

    child_counts = children.groupBy("lot").agg(count("*").alias("children"))
    target_ranks = (
        lookup_join(
            rank_within_lot(parents, ["recordseq"], "parents"),
            child_counts,
            ["lot"],
            spread_by=SALE_ID,
        )
        .filter("children % parents = 0")
        .withColumn("place", expr("place * (children div parents)"))
    )
    pairs = target_ranks.join(
        rank_within_lot(children, ["first", "child_key"], "children"), ["lot", "place"]
    )
    return pairs.selectExpr("recordseq", "child_key", "parents > 1 AS is_guess")


def _rebuild_sales(plan: DataFrame) -> DataFrame:
    """Rebuild the restorable sales, deriving the amounts that neither archive nor donor stores."""
    donor_columns = [
        f"donor.{name}"
        for name in _COPIED_COLUMNS
        if name not in _ARCHIVE_COLUMN_MAP.values()
    ]
    gross = "net_sales - discounts - returns"
    units = "ordered_item_quantity + returned_item_quantity"
    return (
        plan.filter("obstacle IS NULL")
        .selectExpr("recordseq", *_ARCHIVE_COLUMN_MAP.values(), *donor_columns)
        .selectExpr(
            "*",
            f"round({gross}, 4) AS gross_sales",
            "round(net_sales + shipping + taxes, 4) AS total_sales",
            f"round(try_divide(net_sales - discounts, {units}), 4) AS product_price",
        )
    )
