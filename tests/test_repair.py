"""Tests for interrupted-call recovery, backfills, archive compaction and undo."""

import pytest

from kitsplit.functions.sales import ITEM_COLUMNS
from kitsplit.jobs.repair import (
    compact_archive,
    finish_interrupted_calls,
    backfill_blank_rows,
)
from kitsplit.jobs.restore import undo_calls
from kitsplit.sources.tables import ARCHIVE, CATALOGUE_TABLES, SALES
from tests.shop import (
    LOADED_AT,
    NOVEMBER,
    entry,
    sale,
    values,
)

NEW_SALES = [
    sale(1, taxes=1.5, total_sales=26.48),
    sale(
        2, discounts=-2.0, net_sales=22.98, total_sales=22.98, shipping_city="Elsewhere"
    ),
    sale(3, product_id="unknown"),
    sale(4, product_title="Poster", variant_title=None),
    sale(5, accountname="Other"),
]


def archived(recordseq: int | None, **overrides) -> dict:
    return {
        "recordseq": recordseq,
        "filedate": NOVEMBER,
        "createdate": LOADED_AT,
        **overrides,
    }


def clear_parent_references(warehouse) -> None:
    """Drop `source_recordseq` to simulate legacy child rows with no parent reference."""
    with warehouse.transaction() as txn:
        txn.replace(SALES.name, txn.read(SALES.name).drop("source_recordseq"))


def test_recovery_splits_remaining_parents_only_if_batch_has_no_children(shop):
    warehouse = shop.open(
        sales=[
            sale(1),
            sale(2, variant_id="I1", fix_upc="i1 "),
            sale(3, filedate=None),
        ],
        archive=[archived(1), archived(3), archived(3), archived(5), archived(None)],
    )
    repairs_df = finish_interrupted_calls(warehouse)
    assert values(repairs_df, "recordseq", "action", "children_added") == [
        (1, "delete_only", 0),
        (3, "split_and_delete", 4),
    ]
    assert values(warehouse.read(SALES.name), "recordseq") == [2, 6, 7, 8, 9]
    assert values(warehouse.read(ARCHIVE.name)) == values(shop.archive)
    assert finish_interrupted_calls(warehouse).isEmpty()


def test_backfills_blank_rows_from_latest_addition_with_components(shop):
    null_item_fields = dict.fromkeys(ITEM_COLUMNS)
    sales = [
        sale(1, **null_item_fields),
        sale(2, variant_title="S", **null_item_fields),
        sale(3),
    ]
    entries = [
        entry(1, prices=[1.0]),
        entry(2),
        entry(2),
        entry(3, prices=[]),
        entry(4, "change"),
    ]
    warehouse = shop.open(sales=sales, entries=entries)
    backfill_blank_rows(warehouse, shop.entries)
    assert values(
        warehouse.read(SALES.name), "recordseq", "source_recordseq", "net_sales"
    ) == [
        (2, None, None),
        (3, None, 24.98),
        (4, 1, 6.0),
        (5, 1, 2.0),
    ]
    assert warehouse.read(ARCHIVE.name).isEmpty()


def test_undo_reports_rows_it_cannot_fully_restore(shop):
    batch = {"accountname": "Lanterns", "product_id": "P1"}
    gift_card = sale(7, product_id="gift", product_title="Gift card", variant_id=None)
    warehouse = shop.open(
        sales=[sale(1), gift_card],
        archive=[archived(key, **batch) for key in (1, 2, 2, None)],
    )
    assert values(undo_calls(warehouse), "recordseq", "action") == [
        (None, "no_key"),
        (1, "still_present"),
        (2, "restored_from_archive"),
    ]
    assert values(warehouse.read(SALES.name), "recordseq") == [1, 2, 7]
