"""Warehouse setup and maintenance: table creation, the two pricing views and file compaction."""

import json
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, from_json, inline, lit

from kitsplit.sources.tables import ARCHIVE, CATALOGUE_TABLES
from kitsplit.sources.warehouse import Snapshot, Warehouse

INSTALLED_TABLES = (*CATALOGUE_TABLES, ARCHIVE)

_DESCRIPTION_SCHEMA = """array<struct<
    column_name: string, position: int, data_type: string, is_identity: boolean,
    default_rule: string>>"""

_ITEM_TOTALS_SQL = """
    SELECT bundle_id, bundle_upc, item_total
    FROM bundle
    JOIN (SELECT bundle_id, sum(bundle_item_price) AS item_total FROM bundle_item GROUP BY ALL)
    USING (bundle_id)"""
_BUNDLE_LINES_SQL = f"""
    WITH listed AS (
        SELECT bundle_id, totals.bundle_upc, bundle_price, item_total
        FROM ({_ITEM_TOTALS_SQL}) AS totals
        JOIN bundle USING (bundle_id)
        JOIN bundle_distributor USING (bundle_id))
    SELECT bundle_upc, bundle_item_upc, bundle_item_name, bundle_price, bundle_item_price,
           try_divide(bundle_item_price, item_total) AS bundle_weight,
           bundle_weight * bundle_price AS bundle_line_price
    FROM bundle_item JOIN listed USING (bundle_id)"""


def install(warehouse: Warehouse, reset: bool = False) -> None:
    """Create missing tables, or recreate all of them if `reset` is set, and define the views.

    A reset also empties the archive and restarts ids at 1. Earlier versions stay readable.
    """
    with warehouse.transaction() as txn:
        for table in INSTALLED_TABLES:
            if reset or table.name not in txn:
                txn.create(table)
    define_views(warehouse)


def define_views(warehouse: Warehouse) -> None:
    """Register the `bundle_item_totals` and `bundle_lines` SQL views in the session.

    Queries on the views always read the latest commit, including commits from other sessions.
    """
    for name, query in {
        "bundle_item_totals": _ITEM_TOTALS_SQL,
        "bundle_lines": _BUNDLE_LINES_SQL,
    }.items():
        warehouse.define_view(name, query, [table.name for table in CATALOGUE_TABLES])


def consolidate(warehouse: Warehouse, table_name: str) -> None:
    """Rewrite a table to compact the small files left by repeated appends."""
    with warehouse.transaction() as txn:
        partition_column = txn.definition(table_name).partition_by
        txn.replace(
            table_name,
            txn.read(table_name).hint(
                "rebalance", *([partition_column] if partition_column else [])
            ),
        )


def describe_tables(snapshot: Snapshot) -> DataFrame:
    """Return each table column's type, identity flag and default, with the table's `row_count`."""

    def describe_table(name: str) -> DataFrame:
        table = snapshot.definition(name)
        column_metadata = [
            {
                "column_name": column.name,
                "position": position,
                "data_type": column.dataType.simpleString(),
                "is_identity": column.name == table.identity,
                "default_rule": table.defaults.get(column.name),
            }
            for position, column in enumerate(table.schema, start=1)
        ]
        columns = inline(
            from_json(lit(json.dumps(column_metadata)), _DESCRIPTION_SCHEMA)
        )
        row_count_df = snapshot.read(name).agg(count("*").alias("row_count"))
        return row_count_df.select(lit(name).alias("table_name"), columns, "row_count")

    return reduce(DataFrame.union, map(describe_table, snapshot))
