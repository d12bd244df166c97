"""Tests for catalogue weights, entry processing and bundle structure, using handwritten data."""

import datetime
from itertools import combinations

import pytest
from pyspark.errors import PySparkException

from kitsplit.catalogue.entries import build_price_history
from kitsplit.catalogue.nesting import find_cycles, flatten_bundles
from kitsplit.catalogue.overlap import find_duplicates, find_near_duplicates
from kitsplit.catalogue.pricing import (
    explode_by_listing,
    weighted_items,
    weighted_lines,
    find_zero_total_bundles,
)
from kitsplit.jobs.catalogue import apply_entries, load_additions
from kitsplit.jobs.extend import (
    UnknownBundleError,
    add_items,
    add_listings,
    extend_bundles,
)
from kitsplit.jobs.install import define_views
from kitsplit.sources.tables import CATALOGUE_TABLES, ENTRIES, ITEMS, LISTINGS
from tests.shop import (
    ITEM_NAMES,
    PRICES,
    create_large_input_session,
    bundle,
    entry,
    create_df,
    make_bundle_items,
    make_bundle_distributor,
    values,
)


def day(day_of_month: int) -> datetime.datetime:
    return datetime.datetime(2021, 11, day_of_month)


def test_weights_are_proportional_to_item_prices(shop):
    lines = weighted_lines(shop.fill().catalogue).orderBy("bundle_item_upc").collect()
    weights = [0.375, 0.285108025, 0.152391975, 0.1875]
    prices = [9.3675, 7.121998456, 3.806751544, 4.68375]
    assert [line.bundle_weight for line in lines] == pytest.approx(weights, abs=1e-9)
    assert [line.bundle_line_price for line in lines] == pytest.approx(prices, abs=1e-9)
    assert [line.bundle_item_name for line in lines] == ITEM_NAMES


def test_null_prices_and_zero_totals_produce_null_weights(shop):
    prices = {
        1: [None, 3.0, 1.0],
        2: [0.0, 0.0],
        3: [1.0, 0.5, -1.5],
        4: [None],
        5: [1e-20, 1e-20],
    }
    shop.fill(
        bundles=[bundle(bundle_id) for bundle_id in prices],
        items=[
            item
            for bundle_id in prices
            for item in make_bundle_items(bundle_id, prices[bundle_id])
        ],
    )
    weighted_df = weighted_items(shop.bundles, shop.items)
    assert weighted_df.count() == 11
    non_null_weights = values(
        weighted_df.dropna(subset="weight"), "bundle_id", "weight"
    )
    assert non_null_weights == [(1, 0.25), (1, 0.75), (5, 0.5), (5, 0.5)]
    assert values(find_zero_total_bundles(shop.bundles, shop.items), "bundle_id") == [
        2,
        3,
    ]


def test_small_total_of_large_prices_is_not_treated_as_zero(shop):
    shop.fill(items=make_bundle_items(1, [1e15, 8.0, -1e15]))
    assert values(weighted_items(shop.bundles, shop.items), "item_total") == [8.0] * 3
    assert find_zero_total_bundles(shop.bundles, shop.items).isEmpty()


def test_explode_by_listing_distributes_hot_key_across_partitions(spark):
    session = create_large_input_session(spark, hot_key_rows=7)
    items_df = session.range(3).selectExpr("id AS bundle_id", "id AS bundle_item_id")
    listings_df = session.range(102).selectExpr("id div 100 AS bundle_id")
    lines_df = explode_by_listing(items_df, listings_df).selectExpr(
        "bundle_id", "copy_no", "spark_partition_id()"
    )
    rows = values(lines_df)
    assert [row[:2] for row in rows] == [
        *((0, copy_no) for copy_no in range(1, 101)),
        (1, 1),
        (1, 2),
    ]
    assert (
        len({partition_id for bundle_id, _, partition_id in rows if bundle_id == 0}) > 3
    )


def test_load_additions_is_idempotent_and_atomic_per_entry(shop, caplog):
    overlong_entry = entry(3, components=[{"item_name": "x" * 256}])
    entries = [
        entry(1, acct_omitted=True),
        entry(2, prices=[]),
        overlong_entry,
        entry(4, "change"),
    ]
    warehouse = shop.open(
        listings=[make_bundle_distributor(1), make_bundle_distributor(2)],
        entries=entries * 2,
    )
    loaded_df = load_additions(warehouse, shop.entries)
    columns = [
        "entry_id",
        "position",
        "bundle_id",
        "bundle_item_id",
        "bundle_dist_acct",
    ]
    assert values(loaded_df, *columns) == [
        (1, 1, 3, 10_005, "N/A"),
        (1, 2, 3, 10_006, "N/A"),
        (2, 0, 4, None, None),
    ]
    assert "1 additions were rejected" in caplog.text
    assert load_additions(warehouse, shop.entries).isEmpty()
    assert [warehouse.read(table.name).count() for table in CATALOGUE_TABLES] == [
        3,
        6,
        4,
    ]


def test_reapplying_entries_adds_no_rows(shop):
    second_bundle_key = {"bundle_upc": "p2 ", "bundle_variant": "V2"}
    warehouse = shop.open(
        bundles=[bundle(1), bundle(2), bundle(3, **second_bundle_key)],
        items=make_bundle_items(1, PRICES) + make_bundle_items(2, PRICES),
        listings=[make_bundle_distributor(1), make_bundle_distributor(3)],
        entries=[
            entry(1, "change", day=9, bundle_price=12.0),
            entry(2, "remove", day=8),
            entry(3, "remove", **second_bundle_key),
            entry(4, "change", bundle_variant="new"),
        ],
    )
    first_run_df = apply_entries(warehouse, shop.entries)
    assert values(first_run_df, "bundle_id", "action", "bundle_price") == [
        (1, "updated", 12.0),
        (4, "inserted", 10.0),
    ]
    apply_entries(warehouse, shop.entries)
    stored_ids = [
        values(warehouse.read(table.name), "bundle_id") for table in CATALOGUE_TABLES
    ]
    assert stored_ids == [[1, 4], [1, 1, 4, 4], [1, 4]]


def test_adds_item_and_listing_to_existing_bundle(spark, shop):
    warehouse = shop.open()
    define_views(warehouse)
    item_df = create_df(spark, ITEMS, make_bundle_items(1, [8.0], ["NEW"])).drop(
        "bundle_item_id"
    )
    with warehouse.transaction() as txn:
        assert values(add_items(txn, item_df), "bundle_item_id") == [10_005]
        add_listings(
            txn,
            create_df(spark, LISTINGS, [make_bundle_distributor()]).drop(
                "bundle_dist_acct"
            ),
        )
    assert values(warehouse.read(LISTINGS.name), "bundle_dist_acct") == [
        "LANTERNS",
        "N/A",
    ]
    lines_df = spark.table("bundle_lines").filter("bundle_item_upc = 'NEW'")
    assert values(lines_df, "bundle_weight") == [0.2, 0.2]

    with pytest.raises(UnknownBundleError), warehouse.transaction() as txn:
        add_listings(txn, create_df(spark, LISTINGS, [make_bundle_distributor(2)]))
    with pytest.raises(PySparkException, match="255"), warehouse.transaction() as txn:
        add_listings(
            txn, create_df(spark, LISTINGS, [make_bundle_distributor(1, "x" * 256)])
        )
    assert warehouse.snapshot().version == 2


def test_extend_bundles_is_idempotent(shop, caplog):
    warehouse = shop.open(entries=[entry(1), entry(2, bundle_variant="unknown")])
    assert values(extend_bundles(warehouse, shop.entries), "position") == [0, 1, 2]
    assert "1 entries cannot extend" in caplog.text
    assert extend_bundles(warehouse, shop.entries).isEmpty()


def test_price_history_merges_unchanged_prices_and_closes_intervals_on_removal(
    any_size,
):
    entries = [
        entry(9, "remove", day=1),
        entry(1, day=2),
        entry(2, "change", day=3),
        entry(3, "change", day=4, bundle_price=99.0),
        entry(4, "change", day=4, bundle_price=None),
        entry(5, "change", day=5, bundle_price=None),
        entry(6, "remove", day=6),
        entry(7, "remove", day=7, bundle_price=1.0),
        entry(8, day=8, bundle_price=None, bundle_upc="p1 "),
    ]
    assert values(build_price_history(create_df(any_size, ENTRIES, entries * 2))) == [
        ("p1", "v1", 1, day(2), day(4), 10.0, 1),
        ("p1", "v1", 2, day(4), day(6), None, 4),
        ("p1", "v1", 3, day(8), None, None, 8),
    ]


def test_flatten_bundles_stops_at_cycles(shop):
    upcs_by_bundle = {1: ["P2", "A"], 2: ["P3", "B"], 3: ["P2", "P3"]}
    shop.fill(
        bundles=[bundle(bundle_id, bundle_price=8.0) for bundle_id in upcs_by_bundle],
        items=[
            item
            for n, upcs in upcs_by_bundle.items()
            for item in make_bundle_items(n, [1.0, 1.0], upcs)
        ],
    )
    assert values(
        flatten_bundles(shop.bundles, shop.items).filter("bundle_id = 1")
    ) == [
        (1, 10_002, 1, 1, 0.5, 4.0, False),
        (1, 20_002, 1, 2, 0.25, 2.0, False),
        (1, 30_001, 1, 3, 0.125, 1.0, True),
        (1, 30_002, 1, 3, 0.125, 1.0, True),
    ]
    affected_bundles = values(find_cycles(shop.bundles, shop.items))
    assert affected_bundles == [(1, 1, None, None), (2, 0, 2, 2), (3, 0, 2, 2)]


def test_duplicates_compare_multisets_and_near_duplicates_compare_sets(shop):
    upcs_by_bundle = {
        1: "AAB",
        2: "aBA",
        3: "ABB",
        4: "ABC",
        5: "AB",
        6: "AB",
        7: "A",
        8: "A",
    }
    upc_overrides = {2: "P1", 5: None, 6: None}
    shop.fill(
        bundles=[
            bundle(n, bundle_upc=upc_overrides.get(n, f"P{n}")) for n in upcs_by_bundle
        ],
        items=[
            i
            for n, upcs in upcs_by_bundle.items()
            for i in make_bundle_items(n, [1.0] * len(upcs), upcs)
        ],
    )
    duplicates = values(
        find_duplicates(shop.bundles, shop.items), "bundle_id", "first_bundle_id"
    )
    assert duplicates == [(1, 1), (2, 1), (5, 5), (6, 5), (7, 7), (8, 7)]
    near_duplicates = values(
        find_near_duplicates(shop.bundles, shop.items), "bundle_a", "bundle_b"
    )
    assert near_duplicates == [
        pair for pair in combinations(range(1, 7), 2) if pair != (1, 2)
    ]
