"""Query wrappers for the jobs. Each runs on a fresh working copy of a directory of input tables."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from kitsplit.functions.money import sum_amounts
from kitsplit.functions.sales import ITEM_PRICE_COLUMNS, in_batch
from kitsplit.functions.text import normalise_key
from kitsplit.jobs import (
    catalogue,
    cleaning,
    extend,
    install,
    repair,
    restore,
)
from kitsplit.jobs.drill import run_recovery_drill
from kitsplit.operators.skew import lookup_join
from kitsplit.plans.breakout import split_with_keys
from kitsplit.plans.queries import ACCOUNT, FILEDATE
from kitsplit.session import clone_session
from kitsplit.sources.inputs import Catalogue, Inputs
from kitsplit.sources.scratch import materialize
from kitsplit.sources.tables import (
    ARCHIVE,
    CATALOGUE_TABLES,
    PARTNER_SALES,
    SALES,
    STORED_SALES,
)
from kitsplit.sources.warehouse import Warehouse

_ALL_TABLES = (STORED_SALES, ARCHIVE, *CATALOGUE_TABLES)

_VIEW_SUMMARY_SQL = """
    SELECT :stage AS stage, bundle_upc, count_if(is_total) AS total_rows,
           count_if(NOT is_total) AS line_rows, max(price) AS max_line_price
    FROM (SELECT bundle_upc, true AS is_total, NULL AS price FROM bundle_item_totals
          UNION ALL
          SELECT bundle_upc, false, bundle_line_price FROM bundle_lines)
    GROUP BY bundle_upc"""


def breakout_restart(
    spark: SparkSession,
    data_dir: str,
    filedate: datetime.date = FILEDATE,
    account: str = ACCOUNT,
) -> DataFrame:
    """Return control totals after failing and retrying a breakout at each stop point."""
    inputs = Inputs(spark, data_dir)
    return run_recovery_drill(
        lambda: inputs.working_copy(*_ALL_TABLES), filedate, account
    )


def repair_interrupted_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete interrupted runs and return the repair applied to each leftover parent."""
    return repair.finish_interrupted_calls(
        Inputs(spark, data_dir).working_copy(*_ALL_TABLES)
    )


def refill_blank_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill blank rows whose bundles have since been entered and return the new item rows."""
    inputs = Inputs(spark, data_dir)
    return repair.backfill_blank_rows(
        inputs.working_copy(STORED_SALES), inputs.entries
    ).select(
        "source_recordseq",
        "position",
        "entry_id",
        "filedate",
        "accountname",
        "product_id",
        "product_title",
        "variant_id",
        "fix_upc",
        *ITEM_PRICE_COLUMNS,
        "net_quantity",
    )


def compact_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive after removing the duplicates written by retried runs."""
    return repair.compact_archive(Inputs(spark, data_dir).working_copy(ARCHIVE))


def restore_archived_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll back all earlier runs and return the outcome for each archived sale."""
    return restore.undo_calls(
        Inputs(spark, data_dir).working_copy(STORED_SALES, ARCHIVE)
    )


def dedupe_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate reloaded sales and return the removed rows."""
    removed = cleaning.remove_reload_duplicates(
        Inputs(spark, data_dir).working_copy(STORED_SALES)
    )
    return removed.select(
        "recordseq",
        "kept_recordseq",
        "filedate",
        "accountname",
        "createdate",
        "net_sales",
    )


def validate_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid sales to separate tables; return one row per sale and failed rule."""
    inputs = Inputs(spark, data_dir)
    return cleaning.validate(inputs.working_copy(), inputs.read_as_found(SALES))


def load_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the add entries and return the bundles, items and listings stored for them."""
    inputs = Inputs(spark, data_dir)
    return catalogue.load_additions(
        inputs.working_copy(*CATALOGUE_TABLES), inputs.entries
    )


def upsert_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the latest entry for each variant and return all bundles."""
    inputs = Inputs(spark, data_dir)
    return catalogue.apply_entries(
        inputs.working_copy(*CATALOGUE_TABLES), inputs.entries
    )


def extend_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the items and listings that the entries add to existing bundles.

    `view_lines` is the product's row count in `bundle_lines` after the write, read from a separate
    session that registered its views before the write.
    """
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.working_copy(*CATALOGUE_TABLES)
    reader_session = clone_session(spark)
    install.define_views(Warehouse(reader_session, warehouse.root))
    added = extend.extend_bundles(warehouse, inputs.entries)

    product = normalise_key("bundle_upc").alias("product")
    line_counts = (
        reader_session.table("bundle_lines")
        .groupBy(product)
        .agg(count("*").alias("view_lines"))
    )
    products = inputs.bundles.select("bundle_id", product)
    per_bundle = lookup_join(
        products, materialize(line_counts), ["product"], spread_by=["bundle_id"]
    )
    with_counts = lookup_join(
        added, per_bundle, ["bundle_id"], "left", spread_by=["position"]
    )
    return with_counts.fillna(0, "view_lines").select(*added.columns, "view_lines")


def register_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the SQL views per product, before and after deleting unpriced items."""
    warehouse = Inputs(spark, data_dir).working_copy(*CATALOGUE_TABLES)
    install.define_views(warehouse)
    before = spark.sql(_VIEW_SUMMARY_SQL, args={"stage": "before"})
    catalogue.delete_unpriced_items(warehouse)
    return before.union(spark.sql(_VIEW_SUMMARY_SQL, args={"stage": "after"}))


def reset_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate and reset a warehouse; return its columns with row counts before and after."""
    inputs = Inputs(spark, data_dir)
    warehouse = inputs.working_copy()
    install.install(warehouse, reset=True)
    with warehouse.transaction() as load_txn:
        for table in install.INSTALLED_TABLES:
            load_txn.append(table.name, inputs.read(table))
    install.install(warehouse, reset=True)
    join_keys = ["table_name", "column_name"]
    before = install.describe_tables(load_txn).selectExpr(
        *join_keys, "row_count AS rows_before"
    )
    after = install.describe_tables(warehouse.snapshot()).join(before, join_keys)
    return after.withColumn("rows_after", col("row_count")).drop("row_count")
