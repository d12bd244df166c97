"""Tasks that rewrite `filedate` partitions sort their rows, so their input size must be bounded."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import input_file_name
from kitsplit.jobs.repair import backfill_blank_rows
from kitsplit.sources.tables import REQUESTS, SALES
from tests.shop import DECEMBER, NOVEMBER, Shop, entry, sale
from tests.test_repair import ITEM_COLUMNS

DATES = (NOVEMBER, DECEMBER)


@pytest.fixture
def large_shop(spark, tmp_path) -> Shop:
    """Create five files with one non-bundle sale per date; the session reads them in one task."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    session.conf.set("spark.sql.files.maxPartitionBytes", "1g")
    session.conf.set("spark.sql.shuffle.partitions", "1")
    session.conf.set("spark.kitsplit.rewriteTaskBytes", "8000")
    shop = Shop(session, tmp_path / "shop")
    for start_key in range(1000, 1010, 2):
        keyed_dates = enumerate(DATES, start_key)
        shop.add(
            SALES,
            [sale(key, filedate=date, product_title="CD") for key, date in keyed_dates],
        )
    return shop


def count_rows_per_file(df: DataFrame) -> list[int]:
    return [row["count"] for row in df.groupBy(input_file_name()).count().collect()]


def test_backfill_rewrites_unchanged_sales_in_small_tasks(large_shop):
    null_item_fields = dict.fromkeys(ITEM_COLUMNS)
    blank_sales = [
        sale(key, filedate=date, **null_item_fields) for key, date in enumerate(DATES)
    ]
    warehouse = large_shop.open(sales=blank_sales, entries=[entry(1)])
    original_conf = dict(large_shop.spark.conf.getAll)
    backfill_blank_rows(warehouse, large_shop.entries)
    assert (
        count_rows_per_file(warehouse.read(SALES.name).filter("product_title = 'CD'"))
        == [1] * 10
    )
    assert dict(large_shop.spark.conf.getAll) == original_conf
