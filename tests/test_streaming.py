"""Streaming results match batch results across micro-batches and restarts."""

import datetime
import random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from kitsplit.session import MAX_OPEN_FILES
from kitsplit.sources.inputs import Inputs
from kitsplit.sources.tables import ARCHIVE, ENTRIES, EXPORT_LINES, SALES
from kitsplit.specs import load_spec_sql
from kitsplit.streaming import feeds, sales, sink
from tests.compare import assert_same_rows, run_sql
from tests.event_log import recorded_plans
from tests.shop import DECEMBER, NOVEMBER, entry, make_file_line, raw_line, sale, values

# Stream name -> (source table, function to start the query, function to read its output).
STREAMS = {
    "stream_breakout": (
        SALES,
        lambda df, inputs, target: sales.split_sales(df, inputs.catalogue, target),
        lambda target: target.read(sales.SPLIT_SALES),
    ),
    "stream_item_daily_revenue": (
        SALES,
        lambda df, inputs, target: sales.track_daily_revenue(
            df, inputs.bundles, inputs.items, target
        ),
        sales.read_daily_revenue,
    ),
    "stream_unmatched_alerts.partial": (
        SALES,
        lambda df, inputs, target: sales.track_unmatched_products(
            df, inputs.catalogue, target
        ),
        sales.read_unmatched_products,
    ),
    "stream_order_balances": (
        SALES,
        lambda df, inputs, target: sales.track_order_balances(df, target),
        sales.read_order_balances,
    ),
    "stream_sales_file_intake": (
        EXPORT_LINES,
        lambda df, inputs, target: feeds.ingest_export_lines(df, target),
        feeds.read_file_totals,
    ),
    "stream_catalogue_lines": (
        ENTRIES,
        lambda df, inputs, target: feeds.track_catalogue_entries(df, target),
        feeds.read_variant_lines,
    ),
}


@pytest.mark.parametrize("name", STREAMS)
def test_out_of_order_stream_matches_batch_after_restart(
    spark, data_root, shop, warehouse, name
):
    table, start_query, read_output = STREAMS[name]
    inputs = Inputs(spark, data_root / "sf0.001")
    rows = pq.read_table(inputs.path(table)).to_pylist()
    if table is not SALES:
        rows += rows[::4]
    random.Random(0).shuffle(rows)
    for batches in ([rows[0::3]], [rows[1::3], rows[2::3]]):
        for batch in batches:
            shop.add(table, batch)
        start_query(
            shop.stream(table, batch_bytes=1), inputs, warehouse
        ).awaitTermination()

    assert warehouse.snapshot().version == 3
    expected = run_sql(load_spec_sql("streaming", name), inputs.folder)
    assert_same_rows(read_output(warehouse), expected, partial=True)


@pytest.mark.parametrize("committed", [False, True])
def test_batch_is_written_exactly_once_on_commit_failure(
    shop, warehouse, monkeypatch, committed
):
    original_publish = warehouse.folder.publish_text

    def failing_publish(name, text):
        if committed:
            original_publish(name, text)
        raise OSError("storage is away")

    def run_query():
        sales.split_sales(
            shop.stream(SALES), shop.catalogue, warehouse
        ).awaitTermination()

    shop.fill(sales=[sale(1), sale(2, variant_title=None)])
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(warehouse.folder, "publish_text", failing_publish)
        run_query()
    run_query()
    assert values(warehouse.read(sales.SPLIT_SALES), "source_recordseq") == [
        1,
        1,
        1,
        1,
        2,
    ]
    assert values(warehouse.read(ARCHIVE.name), "recordseq") == [1]


def test_split_sales_are_written_and_compacted_without_sort(
    shop, warehouse, tmp_path, monkeypatch
):
    monkeypatch.setattr(sink, "_WRITES_PER_MERGE", 2)
    shop.fill(sales=[sale(1), sale(2, filedate=DECEMBER)]).add(SALES, [sale(3)])
    stream_df = shop.stream(SALES, batch_bytes=1)
    original_conf = dict(shop.spark.conf.getAll)
    with recorded_plans(shop.spark, tmp_path) as plans:
        sales.split_sales(stream_df, shop.catalogue, warehouse).awaitTermination()
    for table, expected_count in ((sales.SPLIT_SALES, 12), (ARCHIVE.name, 3)):
        operators = plans.operators(writing=table)
        stored_df = warehouse.read(table)
        assert (operators["WriteFiles"], operators["Sort"]) == (3, 0)
        assert (stored_df.count(), len(stored_df.inputFiles())) == (expected_count, 2)
    assert dict(shop.spark.conf.getAll) == original_conf


def test_split_sales_handles_nulls_and_more_partitions_than_max_open_files(
    shop, warehouse
):
    dates = [DECEMBER + datetime.timedelta(days) for days in range(3 * MAX_OPEN_FILES)]
    edge_cases = [
        sale(1, filedate=None),
        sale(2, accountname=None),
        sale(3, product_title=None),
    ]
    edge_cases += [sale(4, product_id=None)] * 2
    shop.fill(sales=edge_cases + [sale(5, filedate=date) for date in dates]).add(
        SALES, []
    )
    stream_df = shop.stream(SALES, batch_bytes=1)
    sales.split_sales(stream_df, shop.catalogue, warehouse).awaitTermination()

    passthrough = [(1, None, False), (2, NOVEMBER, False), (3, NOVEMBER, False)]
    children = [(4, NOVEMBER, True)] * 2 + [
        (5, date, True) for date in sorted(dates * 4)
    ]
    stored_df = warehouse.read(sales.SPLIT_SALES)
    assert (
        values(stored_df, "source_recordseq", "filedate", "is_child")
        == passthrough + children
    )
    assert values(warehouse.read(ARCHIVE.name), "recordseq") == [4, 4] + [5] * len(
        dates
    )


def test_export_lines_are_read_once_and_cached_for_all_writes(
    shop, warehouse, tmp_path
):
    shop.add(EXPORT_LINES, [make_file_line(2, raw_line())])
    with recorded_plans(shop.spark, tmp_path) as plans:
        feeds.ingest_export_lines(
            shop.stream(EXPORT_LINES), warehouse
        ).awaitTermination()
    operators = plans.operators()
    assert operators["Scan parquet"] == 1
    assert operators["InMemoryTableScan"] == operators["WriteFiles"] == 3


def test_unmatched_product_alerts_are_deduplicated_across_restarts(shop, warehouse):
    shop.fill(sales=[sale(1)])
    for key in (9, 5):
        shop.add(SALES, [sale(key, product_id="NEW" if key == 9 else "new ")])
        query = sales.track_unmatched_products(
            shop.stream(SALES), shop.catalogue, warehouse
        )
        query.awaitTermination()
    assert values(warehouse.read(sales.ALERTS)) == [("new", 9)]
    assert values(sales.read_unmatched_products(warehouse), "sales") == [2]


def test_late_stale_entry_does_not_restore_removed_variant(shop, warehouse):
    steps = [
        (entry(1), 2),
        (entry(2, "remove", day=9), 0),
        (entry(3, "change", day=5), 0),
    ]
    for record, expected_count in steps:
        shop.add(ENTRIES, [record])
        feeds.track_catalogue_entries(
            shop.stream(ENTRIES), warehouse
        ).awaitTermination()
        assert feeds.read_variant_lines(warehouse).count() == expected_count


def test_order_balance_handles_return_arriving_before_order(shop, warehouse):
    refund = {
        "order_id": "o1",
        "ordered_item_quantity": 0,
        "returned_item_quantity": -1,
    }
    reversal = {**refund, "returned_item_quantity": 1}
    steps = [
        (sale(2, **refund), ["no_order"]),
        (sale(1), ["full"]),
        (sale(3, **reversal), []),
    ]
    for record, expected_statuses in steps:
        shop.add(SALES, [record])
        sales.track_order_balances(shop.stream(SALES), warehouse).awaitTermination()
        assert (
            values(sales.read_order_balances(warehouse), "status") == expected_statuses
        )


def test_micro_batch_writes_only_changed_rows_and_uses_rocksdb_state_store(
    shop, warehouse
):
    refund = {"ordered_item_quantity": 0, "returned_item_quantity": -1}
    updates = [sale(key) for key in range(1900, 2100)]
    for batch in ([sale(key, **refund) for key in range(2000)], updates):
        shop.add(SALES, batch)
        query = sales.track_order_balances(shop.stream(SALES), warehouse)
        query.awaitTermination()
    stored_df = warehouse.snapshot().read(sales.ORDER_BALANCES, written_in="version")
    assert values(stored_df.groupBy("version").count()) == [(1, 2000), (2, 100)]
    assert "rocksdbPutCount" in query.lastProgress["stateOperators"][0]["customMetrics"]


def test_upsert_compacts_small_writes(spark, warehouse, monkeypatch):
    monkeypatch.setattr(sink, "_WRITES_PER_MERGE", 2)
    for number in range(1, 8):
        update_df = spark.range(1).selectExpr(
            f"{number % 3} AS key", f"{number} AS value"
        )
        with warehouse.transaction() as txn:
            sink.upsert(txn, "numbers", ["key"], update_df)
        assert len(txn.read("numbers").inputFiles()) == number.bit_count()
    assert values(sink.current(txn, "numbers", ["key"])) == [(0, 6), (1, 7), (2, 5)]
