"""Tests for sales parsing, merging, deduplication and validation. Malformed lines are synthetic."""

import datetime
from decimal import Decimal

import pytest

from kitsplit.jobs.cleaning import (
    INVALID_SALES,
    RELOADED_SALES,
    VALID_SALES,
    remove_reload_duplicates,
    validate,
)
from kitsplit.sources.tables import ARCHIVE, EXPORT_LINES, SALES
from kitsplit.streaming.feeds import ingest_export_lines
from tests.shop import LOADED_AT, Shop, create_df, raw_line, sale, values

NEXT_LOADED_AT = LOADED_AT + datetime.timedelta(days=1)

EXPECTED_STATUS_BY_LINE = {
    None: "skipped",
    "": "skipped",
    "\r": "skipped",
    "\r\r": "bad_shape",
    " ": "bad_shape",
    raw_line()[:-2]: "bad_shape",
    raw_line(product_title='"a\tb"'): "bad_shape",
    raw_line(): "accepted",
    raw_line() + "\r": "accepted",
    raw_line() + "\r\r": "bad_value",
    raw_line() + "\n": "bad_value",
    raw_line(day="NULL", orders="", taxes="NULL"): "accepted",
    raw_line(
        day="2020-02-29 23:59:59.999", orders="-2147483648", taxes="-007.50"
    ): "accepted",
    raw_line(day="2021-02-29 00:00:00.000"): "bad_value",
    raw_line(day="2021-11-05 24:00:00.000"): "bad_value",
    raw_line(day="2021-11-05 23:59:60.000"): "bad_value",
    raw_line(day="2021-11-05"): "bad_value",
    raw_line(day="0000-01-01 00:00:00.000"): "bad_value",
    **{
        raw_line(orders=n): "bad_value"
        for n in ("2147483648", "1.0", "+1", " 1", "١", "null")
    },
    **{
        raw_line(taxes=text): "bad_value"
        for text in ("1e3", "NaN", ".5", "5.", "1,5", "-", "1d")
    },
}


def test_reload_deduplication_keeps_rows_from_earliest_load(any_size, tmp_path):
    load_times = {5: LOADED_AT, 4: LOADED_AT, 3: NEXT_LOADED_AT, 2: None}
    sales = [
        sale(key, order_id="same", createdate=loaded_at)
        for key, loaded_at in load_times.items()
    ]
    sales += [sale(key, order_id="undated", createdate=None) for key in (6, 7)]
    # Hashing skips nulls, so these two distinct rows produce a hash collision.
    sales.append(sale(8, order_id=None, order_name="x"))
    sales.append(sale(9, order_id="x", order_name=None, createdate=NEXT_LOADED_AT))
    warehouse = Shop(any_size, tmp_path).open(sales=sales)

    assert values(
        remove_reload_duplicates(warehouse), "recordseq", "kept_recordseq"
    ) == [(2, 4), (3, 4)]
    assert remove_reload_duplicates(warehouse).isEmpty()
    assert values(warehouse.read(SALES.name), "recordseq") == [4, 5, 6, 7, 8, 9]
    assert values(warehouse.read(RELOADED_SALES), "recordseq") == [2, 3]


def test_validation_applies_one_cent_tolerance_and_stores_each_row_once(
    spark, warehouse
):
    sales = [
        sale(1, gross_sales=24.97),
        sale(2, gross_sales=24.9699),
        sale(3, gross_sales=None, taxes=None),
        sale(4, accountname="  ", day=None, net_sales=None, net_quantity=-(2**31)),
    ]
    violations_df = validate(warehouse, create_df(spark, SALES, sales))
    assert values(violations_df, "recordseq", "rule", "difference") == [
        (2, "net_mismatch", Decimal("0.0101")),
        (4, "no_amount", None),
        (4, "no_batch", None),
        (4, "no_day", None),
        (4, "quantity_mismatch", -(2**31) - 1),
    ]
    assert values(warehouse.read(VALID_SALES), "recordseq") == [1, 3]
    assert values(warehouse.read(INVALID_SALES), "recordseq") == [2, 4]
