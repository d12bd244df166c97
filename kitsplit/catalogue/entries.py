"""Catalogue entries: manually entered additions, changes and removals.

Entries can be duplicated or backdated. Rows with the same `entry_id` are duplicates.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, max_by, struct

from kitsplit.catalogue.pricing import with_line_price
from kitsplit.functions.money import share
from kitsplit.functions.sales import VARIANT_KEY, is_true, variant_key
from kitsplit.operators.groups import Groups
from kitsplit.sources.conform import default_sql
from kitsplit.sources.tables import ENTRIES, LISTINGS, MAX_TEXT_LENGTH, TEXT

HAS_KNOWN_KIND = "entry_kind IN ('add', 'change', 'remove')"
HAS_CODES = "bundle_upc IS NOT NULL AND bundle_variant IS NOT NULL"
IS_ADDITION = "entry_kind = 'add'"
IS_REMOVAL = "entry_kind = 'remove'"


def has_overlong_text() -> Column:
    """Check whether any text field, including component fields, exceeds `MAX_TEXT_LENGTH`."""
    lengths = [
        f"length({field.name})" for field in ENTRIES.schema if field.dataType == TEXT
    ]
    lengths.append(
        "array_max(transform(components, c -> greatest(length(c.item_upc), length(c.item_name))))"
    )
    return is_true(expr(f"greatest({', '.join(lengths)}) > {MAX_TEXT_LENGTH}"))


def variant_entries(entries: DataFrame) -> DataFrame:
    """Filter to entries with a known kind and both codes, and add `product` and `variant` keys."""
    valid_entries = entries.filter(f"{HAS_KNOWN_KIND} AND {HAS_CODES}")
    return valid_entries.select("*", *variant_key("bundle_upc", "bundle_variant"))


def latest_entries(entries: DataFrame, *columns: str) -> DataFrame:
    """Return `columns` from each variant's latest entry, by `effective_at` and then `entry_id`.

    Removals are included so that they still supersede older entries. Supports streaming input.
    """
    latest = max_by(struct(*columns), struct("effective_at", "entry_id")).alias("entry")
    return (
        variant_entries(entries)
        .groupBy(*VARIANT_KEY)
        .agg(latest)
        .select(*VARIANT_KEY, "entry.*")
    )


def entries_to_listings(entries: DataFrame) -> DataFrame:
    """Apply the default listing account where it was omitted, preserving explicit nulls."""
    account_expr = f"if(acct_omitted, {default_sql(LISTINGS, 'bundle_dist_acct')}, bundle_dist_acct)"
    return entries.withColumn("bundle_dist_acct", expr(account_expr))


def explode_components(df: DataFrame) -> DataFrame:
    """Explode `components` into one row per element, with its fields and 1-based `position`."""
    return (
        df.selectExpr("*", "posexplode(components) AS (_index, _component)")
        .selectExpr("*", "_index + 1 AS position", "_component.*")
        .drop("components", "_index", "_component")
    )


def explode_weighted_components(df: DataFrame) -> DataFrame:
    """Apply `explode_components`, adding each component's per-entry `weight` and `line_price`."""
    item_total = expr(
        "aggregate(components, 0D, (total, c) -> total + coalesce(c.item_price, 0D))"
    )
    lines = explode_components(df.withColumn("item_total", item_total))
    return with_line_price(
        lines.withColumn("weight", share("item_price", "item_total"))
    )


def build_price_history(entries: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history, with a row per continuous period on sale at the same price.

    Periods are tracked per variant, and prices are compared with null-safe equality. `valid_to`
    is exclusive, and null for an open period.
    """
    offer_expr = f"struct(NOT {IS_REMOVAL} AS on_sale, if({IS_REMOVAL}, NULL, bundle_price) AS price)"
    valid_entries = variant_entries(entries)
    variant_groups = Groups(valid_entries, *VARIANT_KEY)
    events = valid_entries.groupBy(*VARIANT_KEY, "effective_at").agg(
        F.max("entry_id").alias("entry_id"),
        expr(f"max_by({offer_expr}, entry_id) AS offer"),
    )
    ascending = ["effective_at"]
    descending = [desc("effective_at")]
    events = variant_groups.max_before(
        events, "previous", struct("effective_at", "offer"), ascending
    )
    changes = events.filter("NOT offer <=> previous.offer")
    periods = variant_groups.min_before(
        changes, "valid_to", col("effective_at"), descending
    )
    return variant_groups.rank(
        periods.filter("offer.on_sale"), "version", ascending
    ).selectExpr(
        "product AS bundle_upc",
        "variant AS bundle_variant",
        "int(version) AS version",
        "effective_at AS valid_from",
        "valid_to",
        "offer.price AS bundle_price",
        "entry_id",
    )
