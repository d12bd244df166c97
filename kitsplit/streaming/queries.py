"""Queries that run a stream to completion over a directory of input tables and return its output."""

from pyspark.sql import DataFrame, SparkSession

from kitsplit.sources.inputs import Inputs
from kitsplit.sources.tables import ENTRIES, EXPORT_LINES, SALES
from kitsplit.streaming import feeds, sales


def stream_breakout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the streamed sales with every bundle split into child rows."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.working_copy()
    sales.split_sales(
        inputs.stream(SALES), inputs.catalogue, warehouse
    ).awaitTermination()
    return warehouse.read(sales.SPLIT_SALES).select(
        "source_recordseq",
        "is_child",
        "filedate",
        "accountname",
        "day",
        "order_id",
        "product_id",
        "product_title",
        "variant_id",
        "fix_upc",
        "net_sales",
        "net_quantity",
    )


def stream_item_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weighted bundle revenue by sale date and item, including late-arriving sales."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.working_copy()
    sales_stream = inputs.stream(SALES)
    sales.track_daily_revenue(
        sales_stream, inputs.bundles, inputs.items, warehouse
    ).awaitTermination()
    return sales.read_daily_revenue(warehouse)


def stream_unmatched_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bundle products sold without catalogue lines, with one alert per product."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.working_copy()
    sales_stream = inputs.stream(SALES)
    sales.track_unmatched_products(
        sales_stream, inputs.catalogue, warehouse
    ).awaitTermination()
    return sales.read_unmatched_products(warehouse)


def stream_order_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return balances of bundle order lines with partial, full, excess or unmatched refunds."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.working_copy()
    sales.track_order_balances(inputs.stream(SALES), warehouse).awaitTermination()
    return sales.read_order_balances(warehouse)


def stream_sales_file_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return control totals of accepted, rejected and skipped lines for each sales file."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.working_copy()
    feeds.ingest_export_lines(inputs.stream(EXPORT_LINES), warehouse).awaitTermination()
    return feeds.read_file_totals(warehouse)


def stream_catalogue_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each variant's weighted lines, derived only from catalogue entries."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.working_copy()
    feeds.track_catalogue_entries(inputs.stream(ENTRIES), warehouse).awaitTermination()
    return feeds.read_variant_lines(warehouse)
