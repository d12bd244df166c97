"""Tests for warehouse versioning, partitions, views and installation."""

import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from kitsplit.catalogue.pricing import weighted_lines
from kitsplit.jobs.catalogue import delete_unpriced_items, load_additions
from kitsplit.jobs.install import consolidate, define_views, install
from kitsplit.sources.scratch import scratch_folder
from kitsplit.sources.tables import ENTRIES, ITEMS, LISTINGS, SALES
from kitsplit.sources.warehouse import ConcurrentWriteError, Warehouse
from tests.shop import (
    DECEMBER,
    NOVEMBER,
    bundle,
    entry,
    create_df,
    make_bundle_items,
    make_bundle_distributor,
    sale,
    values,
)


def snapshot_files(folder: str) -> dict[Path, bytes]:
    return {
        path: path.read_bytes() for path in Path(folder).rglob("*") if path.is_file()
    }


def test_replacing_partitions_does_not_modify_attached_files(shop):
    warehouse = shop.open(
        sales=[sale(1), sale(2, filedate=None), sale(3, filedate=DECEMBER)]
    )
    original_files = snapshot_files(shop.folder)
    for filedate, remaining_ids in ((NOVEMBER, [2, 3]), (None, [3])):
        with warehouse.transaction() as txn:
            txn.replace_partitions(SALES.name, [filedate], shop.sales.limit(0))
        assert values(warehouse.read(SALES.name), "recordseq") == remaining_ids
    assert snapshot_files(shop.folder) == original_files


def test_deleted_row_ids_are_not_reused(spark, shop):
    warehouse = shop.open()
    with warehouse.transaction() as txn:
        txn.replace(SALES.name, create_df(spark, SALES, [sale(5)]))
    assert warehouse.snapshot().last_id(SALES.name) == 100


def test_concurrent_write_rejects_second_commit(spark, warehouse):
    with pytest.raises(ConcurrentWriteError), warehouse.transaction() as outer_txn:
        outer_txn.append("numbers", spark.range(5))
        with warehouse.transaction() as inner_txn:
            inner_txn.append("numbers", spark.range(2))
    assert values(warehouse.read("numbers"), "id") == [0, 1]


def test_compaction_preserves_appended_rows_and_earlier_snapshots(spark, warehouse):
    for number in range(9):
        assert warehouse.snapshot().version == number
        with warehouse.transaction() as txn:
            txn.append("numbers", spark.range(number, number + 1))
    consolidate(warehouse, "numbers")
    numbers_df = warehouse.read("numbers")
    assert (
        values(numbers_df, "id") == list(range(9)) and len(numbers_df.inputFiles()) == 1
    )
    assert values(warehouse.snapshot(3).read("numbers"), "id") == [0, 1, 2]


def test_defaults_fill_omitted_columns_but_not_explicit_nulls(spark, warehouse):
    install(warehouse)
    listings_df = create_df(spark, LISTINGS, [make_bundle_distributor(1, account=None)])
    with warehouse.transaction() as txn:
        txn.append(LISTINGS.name, listings_df)
        txn.append(LISTINGS.name, listings_df.drop("bundle_dist_acct"))
    assert values(warehouse.read(LISTINGS.name), "bundle_dist_acct") == [None, "N/A"]


def test_install_preserves_rows_unless_reset(spark, shop):
    warehouse = shop.open()
    install(warehouse)
    assert spark.table("bundle_lines").count() == 4
    install(warehouse, reset=True)
    assert spark.table("bundle_lines").isEmpty()
    loaded_df = load_additions(warehouse, create_df(spark, ENTRIES, [entry(50)]))
    assert values(loaded_df, "bundle_id", "bundle_item_id") == [(1, 1), (1, 2)]


def test_views_match_dataframe_api_and_reflect_new_commits(spark, shop):
    warehouse = shop.open(
        bundles=[bundle(1), bundle(2)],
        items=make_bundle_items(1, [6.0, None, 2.0])
        + make_bundle_items(2, [0.25, 0.5, -0.75]),
        listings=[
            make_bundle_distributor(1),
            make_bundle_distributor(1),
            make_bundle_distributor(2),
        ],
    )
    define_views(warehouse)
    assert values(spark.table("bundle_lines")) == values(weighted_lines(shop.catalogue))
    assert values(spark.table("bundle_item_totals")) == [(1, "P1", 8.0), (2, "P2", 0.0)]
    delete_unpriced_items(Warehouse(spark, warehouse.root))
    assert spark.sql("SELECT count(*) FROM bundle_lines").first()[0] == 6


def test_views_reflect_commits_from_other_sessions(spark, shop):
    warehouse = shop.open(items=make_bundle_items(1, [6.0, None, 0.0]))
    reader_session = spark.newSession()
    define_views(Warehouse(reader_session, warehouse.root))
    assert reader_session.table("bundle_lines").count() == 3
    delete_unpriced_items(warehouse)
    with pytest.raises(InterruptedError), warehouse.transaction() as aborted_txn:
        aborted_txn.append(ITEMS.name, shop.items)
        raise InterruptedError
    assert values(reader_session.sql("FROM bundle_lines"), "bundle_item_price") == [6.0]

    with warehouse.transaction() as txn:
        txn.attach(ITEMS, shop.path(LISTINGS))
    # If several stages fail concurrently, Spark raises an unconverted Py4JJavaError.
    with pytest.raises(
        (PySparkException, Py4JJavaError), match="define its views again"
    ):
        reader_session.table("bundle_lines").collect()


def test_scratch_folder_uses_configured_checkpoint_dir():
    def make_cluster_session(conf):
        context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
        return SimpleNamespace(conf=conf, sparkContext=context)

    session = make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert scratch_folder(session, "step").startswith("hdfs:///shared/kitsplit/step-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(make_cluster_session({}), "step")
