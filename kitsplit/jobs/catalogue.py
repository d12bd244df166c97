"""Apply manual entries to the stored catalogue, updating its three tables atomically."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    struct,
    when,
)

from kitsplit.catalogue.audit import IS_PRICED
from kitsplit.catalogue.entries import (
    HAS_CODES,
    HAS_KNOWN_KIND,
    IS_ADDITION,
    IS_REMOVAL,
    has_overlong_text,
    latest_entries,
    entries_to_listings,
    explode_components,
)
from kitsplit.catalogue.pricing import join_bundles, latest_bundle_per_variant
from kitsplit.functions.sales import VARIANT_KEY, variant_key
from kitsplit.operators.numbering import Bounds, get_bounds, add_prefix_sums
from kitsplit.operators.skew import lookup_join
from kitsplit.sources.inputs import Catalogue
from kitsplit.sources.scratch import materialize, materialize_with_metrics, report
from kitsplit.sources.tables import BUNDLES, ENTRIES, ITEMS, LISTINGS
from kitsplit.sources.warehouse import Transaction, Warehouse

LOADED_ENTRIES = "loaded_entry"

_UPDATABLE = ("bundle_size", "bundle_name", "bundle_price")


def load_additions(warehouse: Warehouse, entries: DataFrame) -> DataFrame:
    """Insert a bundle, its items and its listing for each addition not yet loaded.

    Entries with overlong text are reported and rejected entirely. Returns the inserted rows,
    one per item with its `entry_id` and `position`; a bundle without items has position 0.
    """
    additions, id_bounds = _materialise_with_id_bounds(
        entries.filter(IS_ADDITION).dropDuplicates(["entry_id"])
    )
    report(
        additions.filter(has_overlong_text()),
        "additions were rejected for over-long text",
    )
    with warehouse.transaction() as txn:
        inserts = additions.filter(~has_overlong_text())
        if LOADED_ENTRIES in txn:
            inserts = inserts.join(txn.read(LOADED_ENTRIES), "entry_id", "anti")
        inserts = _with_new_ids(
            txn, inserts.withColumn("bundle_id", lit(None).cast("long")), id_bounds
        )
        loaded_entries = inserts.select("entry_id", "bundle_id", "last_item_id")
        txn.append(BUNDLES.name, inserts)
        txn.append(ITEMS.name, _build_item_rows(inserts))
        txn.append(LISTINGS.name, entries_to_listings(inserts))
        txn.append(LOADED_ENTRIES, loaded_entries)
    return (
        loaded_entries.join(txn.written(BUNDLES.name), "bundle_id")
        .join(txn.written(LISTINGS.name).drop("bundle_dist_id"), "bundle_id")
        .join(txn.written(ITEMS.name), "bundle_id", "left")
        .selectExpr(
            "entry_id",
            "coalesce(int(bundle_item_id - last_item_id), 0) AS position",
            *BUNDLES.schema.names,
            "bundle_dist_name",
            "bundle_dist_acct",
            *[name for name in ITEMS.schema.names if name != "bundle_id"],
        )
    )


def _materialise_with_id_bounds(entries: DataFrame) -> tuple[DataFrame, Bounds]:
    """Materialise the entries for reuse and return them with their min and max `entry_id`."""
    df, metrics = materialize_with_metrics(
        entries, low=F.min("entry_id"), high=F.max("entry_id")
    )
    return df, (metrics["low"] or 0, metrics["high"] or 0)


def _with_new_ids(
    txn: Transaction, changes: DataFrame, entry_id_bounds: Bounds
) -> DataFrame:
    """Assign a new id where `bundle_id` is null, and add `last_item_id` as the item id offset.

    `changes` must have at most one row per entry. Ids are assigned in `entry_id` order.
    """
    catalogue = Catalogue.stored_in(txn)
    # Reserve ids referenced by orphaned items and listings so they never join to a new bundle.
    referenced_ids = catalogue.items.select("bundle_id").union(
        catalogue.listings.select("bundle_id")
    )
    txn.reserve_ids(BUNDLES.name, get_bounds(referenced_ids, "bundle_id")[1])
    increments = {
        "earlier_bundles": expr("int(bundle_id IS NULL)"),
        "earlier_items": array_size("components"),
    }
    with_offsets = add_prefix_sums(
        changes, increments, by="entry_id", bounds=entry_id_bounds
    )
    new_id = col("earlier_bundles") + (txn.last_id(BUNDLES.name) + 1)
    id_columns = {
        "bundle_id": coalesce("bundle_id", new_id),
        "last_item_id": col("earlier_items") + txn.last_id(ITEMS.name),
    }
    return materialize(with_offsets.withColumns(id_columns).drop(*increments))


def _build_item_rows(changes: DataFrame) -> DataFrame:
    return explode_components(changes).selectExpr(
        "last_item_id + position AS bundle_item_id",
        "item_upc AS bundle_item_upc",
        "item_name AS bundle_item_name",
        "bundle_id",
        "item_price AS bundle_item_price",
    )


def find_invalid_entries(entries: DataFrame) -> DataFrame:
    """Return the id and rejection `reason` of each entry that `apply_entries` ignores."""
    reason = (
        when(expr(f"({HAS_KNOWN_KIND}) IS NOT TRUE"), "unknown_kind")
        .when(expr(f"NOT ({HAS_CODES})"), "no_codes")
        .when(has_overlong_text(), "long_text")
    )
    return entries.select("entry_id", reason.alias("reason")).dropna().distinct()


def apply_entries(warehouse: Warehouse, entries: DataFrame) -> DataFrame:
    """Merge the latest entry for each variant into the catalogue.

    A removal deletes all of the variant's bundles, cascading to items and listings. Other entries
    are upserts: the latest bundle keeps its id and takes the entry's size, name, price and items,
    or a new bundle and listing are inserted. Returns every resulting bundle with its `action`.
    """
    report(find_invalid_entries(entries), "catalogue entries were ignored")
    latest = latest_entries(entries.filter(~has_overlong_text()), *ENTRIES.schema.names)
    with warehouse.transaction() as txn:
        current = Catalogue.stored_in(txn)
        latest = latest.join(
            latest_bundle_per_variant(current.bundles), VARIANT_KEY, "left"
        )
        latest = latest.filter(
            f"bundle_id IS NOT NULL OR NOT {IS_REMOVAL}"
        ).withColumns(
            {
                "is_new": isnull("bundle_id"),
                "components": expr(f"if({IS_REMOVAL}, NULL, components)"),
            }
        )
        changes = _with_new_ids(txn, *_materialise_with_id_bounds(latest))
        merged = _apply_changes(current, changes)
        txn.replace(BUNDLES.name, merged.bundles)
        txn.replace(ITEMS.name, merged.items)
        txn.replace(LISTINGS.name, merged.listings)
    return _describe_changes(Catalogue.stored_in(txn), changes)


def _apply_changes(current: Catalogue, changes: DataFrame) -> Catalogue:
    bundle_keys = current.bundles.select(
        "bundle_id", *variant_key("bundle_upc", "bundle_variant")
    )
    removals = changes.filter(IS_REMOVAL).select(*VARIANT_KEY)
    removed_ids = lookup_join(
        bundle_keys, removals, VARIANT_KEY, "semi", spread_by=["bundle_id"]
    ).select("bundle_id")
    inserts = changes.filter("is_new")
    updates = changes.filter(f"NOT is_new AND NOT {IS_REMOVAL}")

    bundles = (
        current.bundles.join(removed_ids, "bundle_id", "anti")
        .join(
            updates.select("bundle_id", struct(*_UPDATABLE).alias("new")),
            "bundle_id",
            "left",
        )
        .withColumns(
            {name: expr(f"if(new IS NULL, {name}, new.{name})") for name in _UPDATABLE}
        )
    )
    items = join_bundles(
        current.items, removed_ids.union(updates.select("bundle_id")), "anti"
    )
    listings = current.listings.join(removed_ids, "bundle_id", "anti")
    return Catalogue(
        bundles.to(BUNDLES.schema).union(inserts.to(BUNDLES.schema)),
        items.unionByName(_build_item_rows(changes)),
        listings.unionByName(entries_to_listings(inserts).to(LISTINGS.schema)),
    )


def _describe_changes(catalogue: Catalogue, changes: DataFrame) -> DataFrame:
    item_stats = catalogue.items.groupBy("bundle_id").agg(
        count("*").alias("items"), F.sum("bundle_item_price").alias("item_total")
    )
    listing_counts = catalogue.listings.groupBy("bundle_id").agg(
        count("*").alias("listings")
    )
    applied_changes = changes.select("bundle_id", "entry_id", "is_new")
    return (
        catalogue.bundles.join(applied_changes, "bundle_id", "left")
        .join(item_stats, "bundle_id", "left")
        .join(listing_counts, "bundle_id", "left")
        .selectExpr(
            "bundle_id",
            "if(is_new, NULL, bundle_id) AS old_bundle_id",
            "entry_id",
            "if(entry_id IS NULL, 'kept', if(is_new, 'inserted', 'updated')) AS action",
            *_UPDATABLE,
            "coalesce(items, 0) AS item_count",
            "coalesce(listings, 0) AS listing_count",
            "item_total",
        )
    )


def delete_unpriced_items(warehouse: Warehouse) -> None:
    """Delete the items whose price is null or not positive."""
    with warehouse.transaction() as txn:
        txn.replace(ITEMS.name, txn.read(ITEMS.name).filter(IS_PRICED))
