"""Predicates and key expressions for the sales table."""

import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    to_date,
    trunc,
)

from kitsplit.functions.text import normalise_key, mentions_bundle, text_matches

# Columns in which a child row differs from its parent, grouped by the source item field.
ITEM_PRICE_COLUMNS = ("product_price", "total_sales", "gross_sales", "net_sales")
ITEM_NAME_COLUMNS = ("product_title",)
ITEM_CODE_COLUMNS = ("variant_id", "fix_upc")
ITEM_COLUMNS = ITEM_PRICE_COLUMNS + ITEM_NAME_COLUMNS + ITEM_CODE_COLUMNS

SALE_ID = ["recordseq"]
BATCH_KEY = ["filedate", "account"]
VARIANT_KEY = ["product", "variant"]


def is_true(condition: Column) -> Column:
    """Coalesce a null condition to false, so that filtering on its negation keeps those rows."""
    return coalesce(condition, lit(False))


def account_key() -> Column:
    """Return the normalised account name as the join key `account`."""
    return normalise_key("accountname").alias("account")


def variant_key(
    product_col: str = "product_id", variant_col: str = "variant_id"
) -> list[Column]:
    """Return the normalised codes as the join keys `product` and `variant`."""
    return [
        normalise_key(product_col).alias("product"),
        normalise_key(variant_col).alias("variant"),
    ]


def month_of(date_col: str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(to_date(date_col), "month")


def has_batch() -> Column:
    """Check whether both batch key fields, file date and account name, are non-null."""
    return isnotnull("filedate") & isnotnull("accountname")


def in_batch(filedate: datetime.date | None, account: str | None) -> Column:
    """Check whether the row is in the given batch. A null date or account matches no rows."""
    same_date = col("filedate") == lit(filedate).cast("date")
    return same_date & text_matches("accountname", lit(account))


def is_sale_kind(kind: str) -> Column:
    """Check whether `sale_kind` matches `kind` ("order" or "return")."""
    return text_matches("sale_kind", lit(kind))


def is_bundle_sale() -> Column:
    """Check whether a breakout run treats the row as a bundle sale.

    The product title must contain the keyword and the variant title must be non-null ('' counts).
    """
    return isnotnull("variant_title") & mentions_bundle("product_title")


def is_unsplit_bundle_sale() -> Column:
    """Check for an unsplit bundle sale, excluding item rows whose name contains the keyword."""
    return isnull("fix_upc") & is_bundle_sale()


def is_item_row() -> Column:
    """Check for a generated item row. Only breakout runs set `fix_upc` equal to `variant_id`."""
    return text_matches("fix_upc", "variant_id")


def is_blank_row() -> Column:
    """Check for a placeholder row that a run wrote for a bundle with no catalogue lines."""
    return expr(" AND ".join(f"{column} IS NULL" for column in ITEM_COLUMNS))
