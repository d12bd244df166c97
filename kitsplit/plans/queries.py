"""Bundle split queries and their individual steps, run over a directory of input tables."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from kitsplit.catalogue.pricing import product_lines
from kitsplit.functions.sales import (
    ITEM_PRICE_COLUMNS,
    account_key,
    is_true,
    in_batch,
    is_bundle_sale,
)
from kitsplit.functions.text import mentions_bundle, text_matches
from kitsplit.operators.numbering import get_bounds
from kitsplit.plans import alternatives, breakout
from kitsplit.plans.breakout import unsplit_bundle_sales
from kitsplit.sources.conform import check_columns, conform
from kitsplit.sources.inputs import Inputs
from kitsplit.sources.scratch import materialize
from kitsplit.sources.tables import ARCHIVE, SALES

# Default file date and account for single-batch queries.
FILEDATE = datetime.date(2023, 6, 15)
ACCOUNT = "KORVELLE"

_TITLE_COLUMNS = (
    "recordseq",
    "filedate",
    "accountname",
    "product_title",
    "variant_title",
)


def scan_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sales table, validate its columns and conform it to the declared schema."""
    sales = Inputs(spark, data_dir).read_as_found(SALES)
    check_columns(sales, SALES)
    return conform(sales, SALES)


def filter_batch(
    spark: SparkSession,
    data_dir: str,
    filedate: datetime.date = FILEDATE,
    account: str = ACCOUNT,
) -> DataFrame:
    """Return the sales for one file date and account."""
    return Inputs(spark, data_dir).sales.filter(in_batch(filedate, account))


def filter_bundle_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales whose product title contains "bundle"."""
    sales = Inputs(spark, data_dir).sales
    return sales.filter(mentions_bundle("product_title")).select(*_TITLE_COLUMNS)


def filter_has_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales with a non-null variant title, including empty strings."""
    return (
        Inputs(spark, data_dir)
        .sales.dropna(subset="variant_title")
        .select(*_TITLE_COLUMNS)
    )


def collated_equality(
    spark: SparkSession, data_dir: str, account: str = ACCOUNT
) -> DataFrame:
    """Return each raw account name with its sales count, key and whether it matches `account`."""
    sales = Inputs(spark, data_dir).sales
    name_counts = sales.groupBy("accountname").agg(count("*").alias("sales"))
    matches = is_true(text_matches("accountname", lit(account)))
    return name_counts.select("*", account_key(), matches.alias("matches"))


def select_parents(
    spark: SparkSession,
    data_dir: str,
    filedate: datetime.date = FILEDATE,
    account: str = ACCOUNT,
) -> DataFrame:
    """Return the batch's parent rows: the bundle sales that a breakout run would replace."""
    return filter_batch(spark, data_dir, filedate, account).filter(is_bundle_sale())


def snapshot_parents(
    spark: SparkSession,
    data_dir: str,
    filedate: datetime.date = FILEDATE,
    account: str = ACCOUNT,
) -> DataFrame:
    """Materialize the batch's parent rows so that source file changes do not affect them."""
    return materialize(select_parents(spark, data_dir, filedate, account))


def match_snapshot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales whose key is in the archive. A completed run would have deleted them."""
    inputs = Inputs(spark, data_dir)
    return breakout.semi_join_on_key(inputs.sales, inputs.archive).select(
        *_TITLE_COLUMNS
    )


def archive_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every bundle sale onto the archive columns."""
    return breakout.archive_rows(Inputs(spark, data_dir).sales.filter(is_bundle_sale()))


def assignment_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric columns of every bundle sale, cast to the archive's types."""
    return archive_projection(spark, data_dir).select(
        "recordseq", "distributorid", "formattypeid", "amount", "amountusd", "quantity"
    )


def audit_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bundle sale's key and the audit timestamp its archive row would get."""
    return conform(archive_projection(spark, data_dir), ARCHIVE).select(
        "recordseq", "createdate"
    )


def audit_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each bundle sale's key and the audit user its archive row would get."""
    return conform(archive_projection(spark, data_dir), ARCHIVE).select(
        "recordseq", "createuser"
    )


def expand_parents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each unsplit bundle sale to the catalogue lines of its product."""
    inputs = Inputs(spark, data_dir)
    joined = breakout.join_product_lines(
        unsplit_bundle_sales(inputs.sales), product_lines(inputs.catalogue)
    )
    return joined.select(
        "recordseq", "product_id", "bundle_item_upc", "bundle_item_name", "booked_price"
    )


def child_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full item rows of every unsplit bundle sale, without surrogate keys."""
    inputs = Inputs(spark, data_dir)
    children = breakout.split(unsplit_bundle_sales(inputs.sales), inputs.catalogue)
    return children.selectExpr("source_recordseq", *SALES.schema.names[1:])


def surrogate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive keys to the item rows of all unsplit bundle sales, in parent order."""
    inputs = Inputs(spark, data_dir)
    min_key, max_key = get_bounds(inputs.sales, "recordseq")
    key_spec = breakout.SurrogateKeySpec(
        after=max_key, parent_bounds=(min_key, max_key)
    )
    children = breakout.split_with_keys(
        unsplit_bundle_sales(inputs.sales), inputs.catalogue, key_spec
    )
    return children.select("recordseq", "source_recordseq", "bundle_item_id", "copy_no")


def breakout_weighted_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split all unsplit bundle sales into item rows at weighted prices instead of list prices."""
    inputs = Inputs(spark, data_dir)
    children = breakout.split(
        unsplit_bundle_sales(inputs.sales), inputs.catalogue, weighted=True
    )
    return children.select(
        "source_recordseq",
        "filedate",
        "accountname",
        "order_id",
        "product_id",
        "product_title",
        "variant_id",
        "fix_upc",
        *ITEM_PRICE_COLUMNS,
        "net_quantity",
    )


def breakout_prorated_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prorate the actual amounts of each unsplit bundle sale across its items, to the cent."""
    inputs = Inputs(spark, data_dir)
    return alternatives.prorate(
        unsplit_bundle_sales(inputs.sales), inputs.bundles, inputs.items
    )


def breakout_strict_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split bundle sales by variant and listing, keeping unmatched sales unsplit with a reason."""
    inputs = Inputs(spark, data_dir)
    return alternatives.split_strictly(
        unsplit_bundle_sales(inputs.sales), inputs.catalogue
    )


def breakout_price_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split bundle sales using the catalogue entry effective on the sale date."""
    inputs = Inputs(spark, data_dir)
    return alternatives.split_as_of(unsplit_bundle_sales(inputs.sales), inputs.entries)


def standalone_price_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute bundle weights from the standalone selling prices of their items."""
    inputs = Inputs(spark, data_dir)
    return alternatives.standalone_weights(inputs.sales, inputs.bundles, inputs.items)
