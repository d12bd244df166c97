"""Data quality checks run on sales before a breakout: deduplication and row validation."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from kitsplit.functions.money import AMOUNT_TYPE
from kitsplit.functions.sales import SALE_ID
from kitsplit.jobs.rewrite import in_bounded_tasks
from kitsplit.operators.groups import Groups
from kitsplit.operators.skew import lookup_join
from kitsplit.sources.conform import check_columns
from kitsplit.sources.scratch import materialize
from kitsplit.sources.tables import SALES
from kitsplit.sources.warehouse import Warehouse, get_partition_values

RELOADED_SALES = "reloaded_sales"
VALID_SALES = "valid_sales"
INVALID_SALES = "invalid_sales"

_MISSING_VALUE_RULES = {
    "no_batch": "filedate IS NULL OR coalesce(rtrim(accountname), '') = ''",
    "no_day": "day IS NULL",
    "no_amount": "net_sales IS NULL",
}

# Rule name -> (total column, columns that should sum to it, tolerance).
_SUM_RULES = {
    "net_mismatch": ("net_sales", ["gross_sales", "discounts", "returns"], "0.01"),
    "total_mismatch": ("total_sales", ["net_sales", "shipping", "taxes"], "0.01"),
    "quantity_mismatch": (
        "net_quantity",
        ["ordered_item_quantity", "returned_item_quantity"],
        "0",
    ),
}


def find_reload_duplicates(sales: DataFrame) -> DataFrame:
    """Return duplicates of rows from an earlier load, with the original's key as `kept_recordseq`.

    Rows match if they differ only in key and load time. A single load can legitimately contain
    identical lines, so all matching rows from the earliest load are kept. Null load times sort
    last. A hash narrows down the candidates first, so only those are compared column by column.
    """
    content_columns = [
        name for name in SALES.schema.names if name not in ("recordseq", "createdate")
    ]
    hashed = sales.selectExpr("*", f"xxhash64({', '.join(content_columns)}) AS _digest")
    has_multiple_loads = (
        "min(createdate) < max(createdate) OR count(createdate) NOT IN (0, count(*))"
    )
    digests = (
        hashed.groupBy("_digest")
        .agg(expr(f"{has_multiple_loads} AS suspect"))
        .filter("suspect")
    )
    candidates = lookup_join(
        hashed, materialize(digests), ["_digest"], "semi", spread_by=SALE_ID
    )
    earliest = expr("min(struct(createdate IS NULL, createdate, recordseq))")
    return (
        Groups(candidates, "_digest", *content_columns)
        .totals(candidates, SALE_ID, _first=earliest)
        .filter("NOT createdate <=> _first.createdate")
        .selectExpr(*sales.columns, "_first.recordseq AS kept_recordseq")
    )


def remove_reload_duplicates(warehouse: Warehouse) -> DataFrame:
    """Move reload duplicates from the sales table to a side table and return them."""
    with warehouse.transaction() as txn:
        sales = txn.read(SALES.name)
        duplicates = materialize(find_reload_duplicates(sales))
        deduplicated = sales.join(duplicates, "recordseq", "anti")
        dates = get_partition_values(duplicates, "filedate")
        txn.replace_partitions(SALES.name, dates, in_bounded_tasks(deduplicated, dates))
        txn.append(RELOADED_SALES, duplicates)
    return duplicates


def with_violations(sales: DataFrame) -> DataFrame:
    """Add a `violations` array with each failed `rule` and, for sum rules, the `difference`."""

    def violation_sql(rule: str, condition: str, difference: str = "NULL") -> str:
        violation = f"struct('{rule}' AS rule, CAST({difference} AS {AMOUNT_TYPE}) AS difference)"
        return f"if({condition}, array({violation}), array())"

    checks = [
        violation_sql(rule, condition)
        for rule, condition in _MISSING_VALUE_RULES.items()
    ]
    for rule, (total, addends, tolerance) in _SUM_RULES.items():
        difference = " - ".join(
            f"CAST({name} AS {AMOUNT_TYPE})" for name in [total, *addends]
        )
        checks.append(
            violation_sql(rule, f"abs({difference}) > {tolerance}", difference)
        )
    return sales.withColumn("violations", expr(f"concat({', '.join(checks)})"))


def validate(warehouse: Warehouse, sales: DataFrame) -> DataFrame:
    """Write valid and invalid sales to separate tables; return one row per sale and failed rule."""
    check_columns(sales, SALES)
    checked = with_violations(sales)
    with warehouse.transaction() as txn:
        txn.replace(
            VALID_SALES, checked.filter("size(violations) = 0").drop("violations")
        )
        txn.replace(INVALID_SALES, checked.filter("size(violations) > 0"))
    return txn.read(INVALID_SALES).selectExpr(
        "recordseq", "inline(violations)", "(fix_upc = variant_id) IS TRUE AS is_child"
    )
