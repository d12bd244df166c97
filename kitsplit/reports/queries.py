"""Report queries that run over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from kitsplit.reports import controls, orders, revenue
from kitsplit.sources.inputs import Inputs


def item_revenue_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the statements per account and item, partitioned by month, and read them back."""
    inputs = Inputs(spark, data_dir)
    statements = revenue.monthly_statements(inputs.sales, inputs.bundles, inputs.items)
    with inputs.working_copy().transaction() as txn:
        txn.replace(
            "item_statement",
            statements.hint("rebalance", "month"),
            partition_by="month",
        )
    return txn.read("item_statement")


def top_items_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's top ten items by bundle revenue."""
    inputs = Inputs(spark, data_dir)
    return revenue.top_items(inputs.sales, inputs.bundles, inputs.items)


def music_merch_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each batch's bundle revenue into music and merchandise."""
    inputs = Inputs(spark, data_dir)
    return revenue.music_and_merchandise(inputs.sales, inputs.bundles, inputs.items)


def weekly_item_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's weekly units sold in bundles, with running totals."""
    inputs = Inputs(spark, data_dir)
    return revenue.weekly_units(inputs.sales, inputs.bundles, inputs.items)


def bundle_discount_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each bundle's list and paid prices with the sum of its item prices."""
    inputs = Inputs(spark, data_dir)
    return revenue.discount_depth(inputs.sales, inputs.bundles, inputs.items)


def breakout_nested_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate bundle revenue to leaf items through all levels of nesting."""
    inputs = Inputs(spark, data_dir)
    return revenue.nested_item_sales(inputs.sales, inputs.bundles, inputs.items)


def restate_earlier_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-item adjustments for runs that booked list prices instead of weighted shares."""
    inputs = Inputs(spark, data_dir)
    return revenue.restatement(
        inputs.sales, inputs.archive, inputs.bundles, inputs.items
    )


def catalogue_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how pending catalogue entries would reallocate revenue between items."""
    inputs = Inputs(spark, data_dir)
    return revenue.change_impact(
        inputs.sales, inputs.bundles, inputs.items, inputs.entries
    )


def unmatched_bundle_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bundle products that have no catalogue lines, with the revenue at risk."""
    inputs = Inputs(spark, data_dir)
    return controls.find_unmatched_sales(inputs.sales, inputs.catalogue)


def missed_bundle_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales of catalogued bundles that the title and variant filter misses."""
    inputs = Inputs(spark, data_dir)
    return controls.find_missed_sales(inputs.sales, inputs.bundles)


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the breakout to report how it would change each batch's totals."""
    inputs = Inputs(spark, data_dir)
    return controls.dry_run(inputs.sales, inputs.catalogue)


def archive_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each archived batch for signs of interrupted, retried or duplicate runs."""
    inputs = Inputs(spark, data_dir)
    return controls.reconcile_archive(inputs.sales, inputs.archive, inputs.items)


def batch_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the file status and late-arriving sales for each account and month."""
    inputs = Inputs(spark, data_dir)
    return controls.build_batch_calendar(inputs.sales, inputs.archive)


def audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of up to 20 bundle sales per batch."""
    return controls.sample_for_audit(Inputs(spark, data_dir).sales)


def bundle_share_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bundle share of sales and orders by account and country, with subtotals."""
    return orders.bundle_share(Inputs(spark, data_dir).sales)


def bundle_returns_matched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each bundle return to the sale it reverses."""
    return orders.match_returns(Inputs(spark, data_dir).sales)


def frequent_item_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find candidate bundles: two to four items bought together in at least three orders."""
    inputs = Inputs(spark, data_dir)
    return orders.propose_bundles(inputs.sales, inputs.bundles, inputs.items)


def approx_item_order_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct orders containing each item in a bundle."""
    inputs = Inputs(spark, data_dir)
    return orders.order_reach(inputs.sales, inputs.bundles, inputs.items)


def approx_item_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quantiles of each item's unit price when sold in bundles."""
    inputs = Inputs(spark, data_dir)
    return orders.unit_price_quantiles(inputs.sales, inputs.bundles, inputs.items)
