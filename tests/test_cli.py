"""End-to-end tests for the CLI commands."""

import pytest

from kitsplit.cli import main
from kitsplit.sources.conform import SchemaMismatchError
from kitsplit.sources.tables import ARCHIVE, ENTRIES, SALES
from tests.shop import NOVEMBER, entry, values


def test_breakout_then_undo_restores_batch(spark, shop, warehouse, tmp_path, capsys):
    batch_args = [warehouse.root, str(NOVEMBER), "lanterns"]
    main(["adopt", warehouse.root, shop.fill().folder])
    main(
        [
            "breakout",
            *batch_args,
            "--distributor-id",
            "5",
            "--output",
            str(tmp_path / "replaced"),
        ]
    )
    assert values(spark.read.parquet(str(tmp_path / "replaced"))) == values(shop.sales)
    assert values(warehouse.read(ARCHIVE.name), "distributorid") == [5]

    main(["undo", *batch_args])
    assert "restored" in capsys.readouterr().out
    assert values(warehouse.read(SALES.name), "recordseq") == [100]


def test_populates_new_warehouse_from_sales_and_entries(shop, warehouse):
    shop.fill(entries=[entry(1)])
    main(["install", warehouse.root])
    main(["store-sales", warehouse.root, shop.path(SALES)])
    main(["add-bundles", warehouse.root, shop.path(ENTRIES)])
    main(["backfill", warehouse.root, "--weighted"])
    assert values(warehouse.read(SALES.name), "net_sales") == [2.5, 7.5]


def test_runs_query_by_name(shop, capsys):
    main(["query", "catalogue.bundle_item_totals", shop.fill().folder])
    assert "P1" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        main(["query", "catalogue.unknown", shop.folder])


def test_merge_rejects_source_with_schema_mismatch(shop, warehouse):
    with pytest.raises(SchemaMismatchError):
        main(["merge", warehouse.root, shop.fill().path(SALES)])
