"""Audit controls for breakout runs: pre-run impact checks and post-run reconciliation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    row_number,
    struct,
    to_date,
    when,
    xxhash64,
)

from kitsplit.catalogue.audit import product_profiles
from kitsplit.catalogue.pricing import item_key
from kitsplit.functions.money import sum_amounts, sum_or_zero
from kitsplit.functions.sales import (
    BATCH_KEY,
    SALE_ID,
    VARIANT_KEY,
    account_key,
    has_batch,
    is_true,
    is_bundle_sale,
    is_item_row,
    is_unsplit_bundle_sale,
    month_of,
    variant_key,
)
from kitsplit.functions.text import normalise_key, mentions_bundle
from kitsplit.operators.skew import lookup_join
from kitsplit.plans.breakout import unsplit_bundle_sales
from kitsplit.sources.inputs import Catalogue
from kitsplit.sources.scratch import materialize


def find_unmatched_sales(sales: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Report unmatched bundle sales that a run would blank out, and why, by account and product."""
    product_sales = (
        unsplit_bundle_sales(sales)
        .groupBy(account_key(), normalise_key("product_id").alias("product"))
        .agg(
            F.min("product_title").alias("title"),
            count("*").alias("sales"),
            sum_amounts("net_sales").alias("net_sales"),
            F.min("filedate").alias("first_filedate"),
            F.max("filedate").alias("last_filedate"),
        )
    )
    reason = """
        CASE WHEN product IS NULL THEN 'no_product_id' WHEN lines IS NULL THEN 'unknown_product'
             WHEN bundles_with_items = 0 THEN 'no_items' ELSE 'no_distributor' END AS reason"""
    return (
        product_sales.join(product_profiles(catalogue), "product", "left")
        .filter("coalesce(lines, 0) = 0")
        .selectExpr("account", "product", reason, *product_sales.columns[2:])
    )


def find_missed_sales(sales: DataFrame, bundles: DataFrame) -> DataFrame:
    """Return the sales of catalogued products that a run would leave unsplit, with the reason."""
    variants = bundles.select(*variant_key("bundle_upc", "bundle_variant")).distinct()
    skipped = sales.filter("fix_upc IS NULL AND total_sales IS NOT NULL")
    skipped = skipped.filter(~is_true(is_bundle_sale())).select("*", *variant_key())
    products = variants.select("product").distinct()
    missed = lookup_join(skipped, products, ["product"], "semi", spread_by=SALE_ID)
    known_variants = variants.withColumn("known", lit(True))
    reason = (
        when(isnull("product_title"), "no_title")
        .when(~mentions_bundle("product_title"), "no_keyword")
        .otherwise("no_variant_title")
    )
    return lookup_join(
        missed, known_variants, VARIANT_KEY, "left", spread_by=SALE_ID
    ).select(
        "recordseq",
        "filedate",
        "accountname",
        "product_id",
        "product_title",
        "net_sales",
        reason.alias("reason"),
        isnotnull("known").alias("variant_known"),
    )


def dry_run(sales: DataFrame, catalogue: Catalogue) -> DataFrame:
    """Compute each batch's row count, revenue, taxes and quantity before and after one run.

    Avoids building child rows by scaling each product's aggregated sales by its line count.
    """
    is_parent = is_true(has_batch() & is_bundle_sale())
    aggregated = sales.groupBy(
        "filedate",
        account_key(),
        is_parent.alias("is_parent"),
        when(is_parent, normalise_key("product_id")).alias("product"),
    ).agg(
        count("*").alias("sales"),
        sum_amounts("net_sales").alias("net"),
        sum_amounts("taxes").alias("taxes"),
        sum_or_zero("net_quantity").alias("quantity"),
    )
    metrics = {
        "parents": "if(is_parent, sales, 0)",
        "rows_before": "sales",
        "rows_after": "sales * rows_each",
        "net_before": "net",
        "net_after": "if(is_parent, amount_per_sale * sales, net)",
        "net_lost": "if(is_parent AND coalesce(lines, 0) = 0, net, 0)",
        "taxes_before": "taxes",
        "taxes_after": "taxes * rows_each",
        "quantity_before": "quantity",
        "quantity_after": "quantity * rows_each",
    }
    return (
        aggregated.join(product_profiles(catalogue), "product", "left")
        .withColumn("rows_each", F.expr("greatest(lines, 1)"))
        .groupBy(*BATCH_KEY)
        .agg(*[sum_or_zero(F.expr(expr)).alias(name) for name, expr in metrics.items()])
    )


def reconcile_archive(
    sales: DataFrame, archive: DataFrame, items: DataFrame
) -> DataFrame:
    """Reconcile each archived batch against the sales table.

    More archive rows than archived sales suggest a retry. Keys still in the sales table suggest
    an interrupted run, and archived item codes suggest that the batch was processed twice.
    """
    batch = struct("filedate", account_key()).alias("batch")
    item_codes = items.select(item_key(), lit(True).alias("is_item")).distinct()
    row_counts = (
        archive.groupBy(batch, normalise_key("variant_id").alias("item_upc"))
        .count()
        .join(item_codes, "item_upc", "left")
        .selectExpr(
            "batch", "count AS archive_rows", "if(is_item, count, 0) AS resplit_rows"
        )
    )
    archived_keys = (
        archive.filter("recordseq IS NOT NULL")
        .groupBy(batch, "recordseq")
        .agg(F.max("amount").alias("amount"))
        .join(sales.selectExpr("recordseq", "true AS in_sales"), "recordseq", "left")
    )
    children = sales.filter(is_item_row()).select(
        batch, "net_sales", lit(True).alias("is_child")
    )
    return (
        row_counts.unionByName(archived_keys, allowMissingColumns=True)
        .unionByName(children, allowMissingColumns=True)
        .groupBy("batch.filedate", "batch.account")
        .agg(
            F.sum("archive_rows").alias("archive_rows"),
            count("recordseq").alias("archived_sales"),
            sum_amounts("amount").alias("archived_amount"),
            count("in_sales").alias("still_in_sales"),
            F.sum("resplit_rows").alias("resplit_rows"),
            count("is_child").alias("child_rows"),
            sum_amounts("net_sales").alias("child_amount"),
        )
        .filter("archive_rows > 0")
    )


def build_batch_calendar(sales: DataFrame, archive: DataFrame) -> DataFrame:
    """Report each account's monthly file as missing, pending or archived, from its first month."""
    month = month_of("filedate").alias("month")
    is_late = to_date("day") < month_of("filedate")
    loads = (
        sales.filter(has_batch())
        .groupBy("accountname", month, "createdate")
        .agg(
            count("*").alias("sales"),
            count_if(is_late).alias("late_sales"),
            sum_amounts(when(is_late, col("net_sales"))).alias("late_amount"),
        )
    )
    monthly_stats = materialize(
        loads.groupBy(account_key(), "month").agg(
            F.sum("sales").alias("sales"),
            count_distinct("accountname").alias("spellings"),
            count_distinct("createdate").alias("loads"),
            F.sum("late_sales").alias("late_sales"),
            F.sum("late_amount").alias("late_amount"),
        )
    )
    expected_months = (
        monthly_stats.groupBy("account")
        .agg(F.min("month").alias("first"))
        .withColumn("last", monthly_stats.agg(F.max("month")).scalar())
        .selectExpr(
            "account", "explode(sequence(first, last, INTERVAL 1 MONTH)) AS month"
        )
    )
    archived = archive.select(
        account_key(), month, lit("archived").alias("state")
    ).distinct()
    return (
        expected_months.join(monthly_stats, ["account", "month"], "left")
        .join(archived, ["account", "month"], "left")
        .selectExpr(
            "account",
            "month",
            "if(sales IS NULL, 'missing', coalesce(state, 'pending')) AS status",
            *[f"coalesce({name}, 0) AS {name}" for name in monthly_stats.columns[2:]],
        )
    )


def sample_for_audit(sales: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Draw a uniform sample of up to `size` bundle sales per batch, with sampling weights.

    Sales are ranked by a seeded hash of their key, so the sample is reproducible regardless of
    row order. Each task shuffles only its own rows with the lowest hashes.
    """
    parents = sales.filter(has_batch() & is_unsplit_bundle_sale()).select(
        "filedate", account_key(), "recordseq", "product_title", "net_sales"
    )
    sample_window = Window.partitionBy(*BATCH_KEY).orderBy(
        xxhash64(lit(seed), "recordseq")
    )
    return (
        parents.withColumn("draw", row_number().over(sample_window))
        .filter(col("draw") <= size)
        .join(
            parents.groupBy(*BATCH_KEY).agg(count("*").alias("batch_parents")),
            BATCH_KEY,
        )
        .withColumn(
            "sample_weight", F.expr(f"batch_parents / least(batch_parents, {size})")
        )
        .drop("draw")
    )
