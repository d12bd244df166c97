"""Append individual items and listings to existing bundles without rewriting stored rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import isnull, max_by, struct, when

from kitsplit.catalogue.entries import (
    has_overlong_text,
    entries_to_listings,
    explode_components,
)
from kitsplit.catalogue.pricing import item_key, latest_bundle_per_variant
from kitsplit.functions.sales import VARIANT_KEY, variant_key
from kitsplit.functions.text import normalise_key
from kitsplit.operators.numbering import number_rows_in_storage_order
from kitsplit.operators.skew import lookup_join
from kitsplit.sources.conform import cast_strictly, conform
from kitsplit.sources.scratch import materialize, report
from kitsplit.sources.tables import BUNDLES, ENTRIES, ITEMS, LISTINGS, Table
from kitsplit.sources.warehouse import Transaction, Warehouse


class UnknownBundleError(ValueError):
    """Raised when a new row references a bundle that is not in the catalogue."""


def add_items(txn: Transaction, items: DataFrame) -> DataFrame:
    """Append items to the bundles referenced by `bundle_id` and return them with their new ids.

    An unknown bundle or overlong text fails the transaction.
    """
    items_with_ids = number_rows_in_storage_order(
        items, "bundle_item_id", after=txn.last_id(ITEMS.name)
    )
    _validate_and_append(txn, ITEMS, items_with_ids)
    return items_with_ids


def add_listings(txn: Transaction, listings: DataFrame) -> None:
    """Append listings, validated as in `add_items`. A missing account column gets the default."""
    _validate_and_append(txn, LISTINGS, listings)


def extend_bundles(warehouse: Warehouse, entries: DataFrame) -> DataFrame:
    """Add the item codes and listing from each bundle's latest entry, where they are missing.

    Both add and change entries apply. Those with overlong text or no matching bundle are reported
    and skipped. Returns the added rows as stored, each with its `entry_id` and its `position`
    among the entry's components (0 for a listing). The job is idempotent.
    """
    with warehouse.transaction() as txn:
        latest_entries = materialize(
            _latest_entry_per_bundle(txn.read(BUNDLES.name), entries)
        )
        components = explode_components(latest_entries).filter("item_upc IS NOT NULL")
        components = components.selectExpr(
            "entry_id",
            "position",
            "bundle_id",
            *[
                f"item_{name} AS bundle_item_{name}"
                for name in ("upc", "name", "price")
            ],
        )
        items = add_items(
            txn, _find_missing_rows(components, txn.read(ITEMS.name), item_key())
        )
        listing_key = struct("bundle_dist_id", normalise_key("bundle_dist_acct"))
        add_listings(
            txn,
            _find_missing_rows(
                entries_to_listings(latest_entries),
                txn.read(LISTINGS.name),
                listing_key,
            ),
        )

    items = items.select("entry_id", "position", "bundle_item_id")
    listings = latest_entries.selectExpr("entry_id", "0 AS position", "bundle_id")
    stored_columns = dict.fromkeys(
        ["bundle_id", *ITEMS.schema.names, *LISTINGS.schema.names]
    )
    return (
        items.join(txn.written(ITEMS.name), "bundle_item_id")
        .unionByName(listings.join(txn.written(LISTINGS.name), "bundle_id"), True)
        .select("entry_id", "position", *stored_columns)
    )


def _validate_and_append(txn: Transaction, table: Table, df: DataFrame) -> None:
    txn.append(table.name, cast_strictly(conform(df, table), table))
    bundle_ids = txn.written(table.name).select("bundle_id").distinct()
    if unknown := bundle_ids.join(txn.read(BUNDLES.name), "bundle_id", "anti").head():
        raise UnknownBundleError(f"there is no bundle {unknown.bundle_id}")


def _latest_entry_per_bundle(bundles: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the valid entry with the highest `entry_id` for each `bundle_id`."""
    candidates = entries.filter("entry_kind IN ('add', 'change')")
    candidates = candidates.select("*", *variant_key("bundle_upc", "bundle_variant"))
    reason = when(has_overlong_text(), "long_text").when(
        isnull("bundle_id"), "no_bundle"
    )
    joined = lookup_join(
        candidates,
        latest_bundle_per_variant(bundles),
        VARIANT_KEY,
        "left",
        spread_by=["entry_id"],
    )
    rejected = joined.select("entry_id", reason.alias("reason")).dropna().distinct()
    report(rejected, "entries cannot extend a bundle")
    latest_entry = max_by(struct(*ENTRIES.schema.names), "entry_id").alias("entry")
    valid_entries = joined.filter(reason.isNull())
    return (
        valid_entries.groupBy("bundle_id")
        .agg(latest_entry)
        .select("bundle_id", "entry.*")
    )


def _find_missing_rows(
    incoming: DataFrame, existing: DataFrame, row_key: Column
) -> DataFrame:
    """Return incoming rows with no null-safe match in `existing` on `bundle_id` and `row_key`."""
    join_key = struct("bundle_id", row_key).alias("_key")
    return (
        incoming.select("*", join_key)
        .join(existing.select(join_key).distinct(), "_key", "anti")
        .drop("_key")
    )
