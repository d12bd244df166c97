"""Builders for small synthetic test tables, defaulting to one four-item bundle with one sale."""

import datetime
import uuid
from collections.abc import Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from kitsplit.functions.sales import ITEM_PRICE_COLUMNS
from kitsplit.session import HOT_KEY_ROWS, SMALL_INPUT_BYTES
from kitsplit.sources.inputs import Inputs
from kitsplit.sources.tables import (
    ARCHIVE,
    BUNDLES,
    CATALOGUE_TABLES,
    ENTRIES,
    EXPORT_LINES,
    ITEMS,
    LISTINGS,
    PARTNER_SALES,
    REQUESTS,
    SALES,
    SALES_LINE,
    STORED_SALES,
    TEXT,
    Table,
)
from kitsplit.sources.warehouse import Warehouse

NOVEMBER = datetime.date(2021, 11, 15)
DECEMBER = datetime.date(2021, 12, 15)
LOADED_AT = datetime.datetime(2021, 12, 6, 9, 30, 15, 250000)
TITLE = "Lanterns: Forty Years (CD Bundle)"
PRICES = [12.0, 9.123456789, 4.876543211, 6.0]
ITEM_NAMES = [f"{TITLE}-{kind}" for kind in ("CD\t", "Shirt XL", "Tote", "Patch")]


def sale(recordseq: int | None = 100, **overrides) -> dict:
    """Build a bundle sale row. Unused text columns hold their own names to expose column swaps."""
    text_defaults = {
        column.name: column.name for column in SALES.schema if column.dataType == TEXT
    }
    amounts = dict.fromkeys(ITEM_PRICE_COLUMNS, 24.98)
    amounts |= dict.fromkeys(("discounts", "returns", "shipping", "taxes"), 0.0)
    return {
        **text_defaults,
        **amounts,
        "recordseq": recordseq,
        "filedate": NOVEMBER,
        "accountname": "Lanterns",
        "day": datetime.datetime(2021, 11, 5),
        "order_id": f"o{recordseq}",
        "sale_kind": "order",
        "product_id": "P1",
        "product_title": TITLE,
        "variant_id": "V1",
        "variant_sku": None,
        "variant_title": "XL",
        "orders": 1,
        "net_quantity": 1,
        "ordered_item_quantity": 1,
        "returned_item_quantity": 0,
        "fix_upc": None,
        "createdate": LOADED_AT,
        **overrides,
    }


def bundle(bundle_id: int = 1, **overrides) -> dict:
    codes = {"bundle_upc": f"P{bundle_id}", "bundle_variant": f"V{bundle_id}"}
    return {
        "bundle_id": bundle_id,
        **codes,
        "bundle_name": TITLE,
        "bundle_price": 24.98,
        **overrides,
    }


def make_bundle_items(
    bundle_id: int | None, prices: Sequence, upcs: Sequence | None = None
) -> list[dict]:
    """Build one bundle item row per price. UPCs default to I1, I2, and so on."""
    return [
        {
            "bundle_item_id": (bundle_id or 0) * 10_000 + position,
            "bundle_item_upc": upcs[position - 1] if upcs else f"I{position}",
            "bundle_item_name": ITEM_NAMES[(position - 1) % len(ITEM_NAMES)],
            "bundle_id": bundle_id,
            "bundle_item_price": price,
        }
        for position, price in enumerate(prices, start=1)
    ]


def make_bundle_distributor(
    bundle_id: int | None = 1, account: str | None = "LANTERNS"
) -> dict:
    return {"bundle_dist_id": 207, "bundle_id": bundle_id, "bundle_dist_acct": account}


def entry(
    entry_id: int, kind: str = "add", day: int = 1, prices=(6.0, 2.0), **overrides
) -> dict:
    """Build a catalogue entry for the default bundle variant, effective on `day` of November."""
    return {
        "entry_id": entry_id,
        "effective_at": datetime.datetime(2021, 11, day),
        "entry_kind": kind,
        "bundle_upc": "P1",
        "bundle_variant": "V1",
        "bundle_size": "XL",
        "bundle_price": 10.0,
        "components": [
            {
                "item_upc": f"C{position}",
                "item_name": f"part {position}",
                "item_price": price,
            }
            for position, price in enumerate(prices, start=1)
        ],
        **overrides,
    }


def raw_line(**overrides: str) -> str:
    """Build a well-formed sales TSV line, with any field overrides written verbatim."""
    fields = {column.name: "1" for column in SALES_LINE}
    return "\t".join({**fields, "day": "2021-11-05 00:00:00.000", **overrides}.values())


def make_file_line(line_no: int, text: str | None, **overrides) -> dict:
    batch = {"filedate": NOVEMBER, "accountname": "Lanterns", "received_at": LOADED_AT}
    return {
        "file_name": "a.tsv",
        "line_no": line_no,
        "raw_line": text,
        **batch,
        **overrides,
    }


def to_arrow(table: Table, rows: Sequence[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(rows), to_arrow_schema(table.schema))


def create_df(spark: SparkSession, table: Table, rows: Sequence[dict]) -> DataFrame:
    """Create a DataFrame with the table's schema, filling missing columns with null."""
    return spark.createDataFrame(to_arrow(table, rows), table.schema)


def values(df: DataFrame, *columns: str) -> list:
    """Collect the values of one column, or tuples of several, sorted with nulls first."""
    rows = [tuple(row) for row in df.selectExpr(*(columns or ["*"])).collect()]
    rows.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] for row in rows] if len(columns) == 1 else rows


def create_large_input_session(
    spark: SparkSession, hot_key_rows: int = 3
) -> SparkSession:
    """Create a session that treats all inputs as large: no broadcasts, and hot keys are split."""
    session = spark.newSession()
    session.conf.set(SMALL_INPUT_BYTES, "-1")
    session.conf.set(HOT_KEY_ROWS, str(hot_key_rows))
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return session


class Shop(Inputs):
    """A directory of input tables populated by a test."""

    def add(self, table: Table, rows: Sequence[dict]) -> None:
        """Append rows to a table as a new Parquet file."""
        table_dir = Path(self.path(table))
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(to_arrow(table, rows), table_dir / f"{uuid.uuid4().hex}.parquet")

    def fill(self, **overrides: Sequence[dict]) -> "Shop":
        """Write each table's default rows unless overridden by `sales`, `bundles`, `items`, etc."""
        defaults = {
            "sales": (SALES, [sale()]),
            "partner_sales": (PARTNER_SALES, []),
            "bundles": (BUNDLES, [bundle()]),
            "items": (ITEMS, make_bundle_items(1, PRICES)),
            "listings": (LISTINGS, [make_bundle_distributor()]),
            "archive": (ARCHIVE, []),
            "entries": (ENTRIES, []),
            "lines": (EXPORT_LINES, []),
            "requests": (REQUESTS, []),
        }
        for name, (table, default_rows) in defaults.items():
            self.add(table, overrides.pop(name, default_rows))
        assert not overrides
        return self

    def open(self, **overrides: Sequence[dict]) -> Warehouse:
        """Populate the tables with `fill` and return a warehouse initialised from them."""
        return self.fill(**overrides).working_copy(
            STORED_SALES, ARCHIVE, *CATALOGUE_TABLES
        )
