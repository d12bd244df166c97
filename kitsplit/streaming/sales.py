"""Streaming jobs that split bundle sales and maintain revenue, alert and order balance tables.

The catalogue is static for the lifetime of a stream. Lookups are materialized once, at startup.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, isnotnull, to_date
from pyspark.sql.streaming import StreamingQuery

from kitsplit.catalogue.audit import product_profiles
from kitsplit.catalogue.pricing import product_lines, variant_items
from kitsplit.functions.money import REVENUE_DECIMALS, sum_amounts, sum_or_zero
from kitsplit.functions.sales import (
    has_batch,
    is_true,
    is_unsplit_bundle_sale,
    month_of,
)
from kitsplit.functions.text import normalise_key
from kitsplit.operators.skew import MaterializedTable
from kitsplit.plans.breakout import archive_rows, to_child_rows, unsplit_bundle_sales
from kitsplit.reports.revenue import allocate_to_items, aggregate_variant_sales
from kitsplit.sources.inputs import Catalogue
from kitsplit.sources.tables import ARCHIVE
from kitsplit.sources.warehouse import Transaction, Warehouse
from kitsplit.streaming import sink

SPLIT_SALES = "split_sales"
DAILY_REVENUE = "item_daily_revenue"
ALERTS = "unmatched_alert"
UNMATCHED = "unmatched_product"
ORDER_BALANCES = "order_balance"

_DAILY_REVENUE_KEYS = ["month", "sale_date", "item_upc"]
_ORDER_LINE_KEYS = ["order_id", "variant_id"]


def split_sales(
    sales_df: DataFrame,
    catalogue: Catalogue,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Archive and split bundle sales as they arrive, and pass all other sales through.

    Future input keys are unknown, so output rows are not assigned new keys. Instead,
    `source_recordseq` references each row's source sale.
    """
    is_parent = is_true(has_batch() & is_unsplit_bundle_sale())
    lines_df = MaterializedTable(product_lines(catalogue)).hinted

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        parents_df = batch_df.filter(is_parent)
        passthrough_df = batch_df.filter(~is_parent).withColumnRenamed(
            "recordseq", "source_recordseq"
        )
        joined_df = parents_df.withColumn("product", normalise_key("product_id")).join(
            lines_df, "product", "left"
        )
        children_df = to_child_rows(joined_df).to(passthrough_df.schema)
        rows = passthrough_df.selectExpr("*", "false AS is_child").union(
            children_df.selectExpr("*", "true")
        )
        if ARCHIVE.name not in txn:
            txn.create(ARCHIVE)
        sink.append(txn, ARCHIVE.name, archive_rows(parents_df), "filedate")
        sink.append(txn, SPLIT_SALES, rows, "filedate")

    return sink.start(
        sales_df, warehouse, SPLIT_SALES, write_batch, interval, cache=False
    )


def track_daily_revenue(
    sales_df: DataFrame,
    bundles_df: DataFrame,
    items_df: DataFrame,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain weighted bundle revenue by sale date and item for `read_daily_revenue`.

    The output table is the only state. Each micro-batch appends partial aggregates, regardless of
    how old the sale dates are, and these are summed during compaction.
    """
    variant_items_df = MaterializedTable(variant_items(bundles_df, items_df)).hinted

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        revenue_df = _sum_by_day_and_item(
            allocate_to_items(
                aggregate_variant_sales(batch_df, "month", "sale_date"),
                variant_items_df,
            )
        )
        sink.append(
            txn, DAILY_REVENUE, revenue_df, "month", condense=_sum_by_day_and_item
        )

    bundle_sales_df = unsplit_bundle_sales(sales_df.filter("day IS NOT NULL")).select(
        "product_id",
        "variant_id",
        "net_quantity",
        "net_sales",
        month_of("day").alias("month"),
        to_date("day").alias("sale_date"),
    )
    return sink.start(bundle_sales_df, warehouse, DAILY_REVENUE, write_batch, interval)


def read_daily_revenue(warehouse: Warehouse) -> DataFrame:
    """Return totals by day and item. Revenue is rounded only on read to avoid cumulative error."""
    revenue_df = _sum_by_day_and_item(warehouse.read(DAILY_REVENUE)).drop("month")
    return revenue_df.withColumn("revenue", F.round("revenue", REVENUE_DECIMALS))


def _sum_by_day_and_item(rows: DataFrame) -> DataFrame:
    aggregates = [
        sum_or_zero(name).alias(name) for name in ("lines", "units", "revenue")
    ]
    return rows.groupBy(*_DAILY_REVENUE_KEYS).agg(*aggregates)


def track_unmatched_products(
    sales_df: DataFrame,
    catalogue: Catalogue,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Append one alert per bundle product sold without catalogue lines, and upsert its totals."""
    totals_df = (
        sales_df.filter(is_unsplit_bundle_sale() & isnotnull("product_id"))
        .groupBy(normalise_key("product_id").alias("product"))
        .agg(
            count("*").alias("sales"),
            sum_amounts("net_sales").alias("net_sales"),
            F.min("day").alias("first_day"),
            F.min("recordseq").alias("alert_recordseq"),
        )
    )
    known_products_df = MaterializedTable(
        product_profiles(catalogue).filter("lines > 0").select("product")
    ).hinted

    def write_batch(txn: Transaction, updates_df: DataFrame) -> None:
        unmatched_df = updates_df.join(known_products_df, "product", "anti")
        alerts_df = unmatched_df.select("product", "alert_recordseq")
        if ALERTS in txn:
            alerts_df = alerts_df.join(txn.read(ALERTS), "product", "anti")
        sink.append(txn, ALERTS, alerts_df)
        sink.upsert(txn, UNMATCHED, ["product"], unmatched_df.drop("alert_recordseq"))

    return sink.start(totals_df, warehouse, ALERTS, write_batch, interval)


def read_unmatched_products(warehouse: Warehouse) -> DataFrame:
    """Read the totals from `track_unmatched_products`, with the sale that triggered each alert."""
    snapshot = warehouse.snapshot()
    return sink.current(snapshot, UNMATCHED, ["product"]).join(
        snapshot.read(ALERTS), "product"
    )


def track_order_balances(
    sales_df: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Upsert the balance of each bundle order line with returns, handling out-of-order events."""
    totals_df = (
        unsplit_bundle_sales(sales_df)
        .dropna(subset=_ORDER_LINE_KEYS)
        .groupBy(*[normalise_key(name).alias(name) for name in _ORDER_LINE_KEYS])
        .agg(
            sum_or_zero("ordered_item_quantity").alias("ordered_units"),
            (-sum_or_zero("returned_item_quantity")).alias("returned_units"),
            sum_amounts("net_sales").alias("balance"),
            F.max("day").alias("last_day"),
            expr("bool_or(returned_item_quantity < 0) AS has_returns"),
        )
    )

    def write_batch(txn: Transaction, updates_df: DataFrame) -> None:
        # Include lines whose returns were reversed, so the upsert replaces their stale rows.
        balances_df = updates_df.filter("has_returns").drop("has_returns")
        sink.upsert(txn, ORDER_BALANCES, _ORDER_LINE_KEYS, balances_df)

    return sink.start(totals_df, warehouse, ORDER_BALANCES, write_batch, interval)


def read_order_balances(warehouse: Warehouse) -> DataFrame:
    """Read the balances from `track_order_balances`, adding each order line's return status."""
    balances_df = sink.current(warehouse.snapshot(), ORDER_BALANCES, _ORDER_LINE_KEYS)
    return balances_df.filter("returned_units > 0").selectExpr(
        *_ORDER_LINE_KEYS,
        "ordered_units",
        "returned_units",
        "balance",
        """CASE WHEN ordered_units <= 0 THEN 'no_order'
                WHEN returned_units > ordered_units THEN 'over'
                WHEN returned_units = ordered_units THEN 'full'
                ELSE 'some' END AS status""",
        "last_day",
    )
