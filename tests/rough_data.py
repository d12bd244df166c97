"""Synthetic test data: deliberately corrupted copies of the generated tables.

Only the tables' guaranteed constraints are preserved: keys are non-null and unique, and rows with
the same entry ID or file line are exact duplicates. Any other value may be set to null, altered,
or replaced with a hot key shared by a third of the rows.
"""

import datetime
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# Table name -> (key columns, other non-null columns, columns to skew).
_TABLES = {
    "storefront_sales": (["recordseq"], [], ["order_id"]),
    "partner_sales": (["recordseq"], [], []),
    "bundle": (["bundle_id"], [], ["bundle_name"]),
    "bundle_item": (["bundle_item_id"], [], ["bundle_item_upc"]),
    "bundle_distributor": ([], [], []),
    "bundle_archive": ([], [], []),
    "catalogue_entry": (
        ["entry_id"],
        ["effective_at"],
        ["bundle_upc", "bundle_variant"],
    ),
    "sales_export": (["file_name", "line_no"], ["received_at"], []),
    "run_request": (["request_id"], ["requested_at"], []),
}
_TABLES_WITH_DUPLICATES = (
    "bundle_distributor",
    "bundle_archive",
    "catalogue_entry",
    "sales_export",
)


def write_corrupted_copy(source_dir: Path, target_dir: Path, seed: int = 1) -> Path:
    """Write a corrupted copy of the tables in `source_dir` to `target_dir`."""
    rng = random.Random(seed)
    for name, (key_columns, non_null_columns, skewed_columns) in _TABLES.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = table.to_pylist()
        if key_columns:
            rows = list(
                {
                    tuple(row[column] for column in key_columns): row for row in rows
                }.values()
            )
        hot_values = {column: rows[0][column] for column in skewed_columns}
        for row in rows:
            if rng.random() < 1 / 3:
                row.update(hot_values)
            for column in sorted(row.keys() - {*key_columns, *non_null_columns}):
                if rng.random() < 0.08:
                    row[column] = _corrupt_value(row[column], rng)
        if name in _TABLES_WITH_DUPLICATES:
            rows += rng.choices(rows, k=len(rows) // 5)
        if name == "storefront_sales":
            rows += _generate_reloaded_sales(rows, rng)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )
    return target_dir


def _generate_reloaded_sales(sales: list[dict], rng: random.Random) -> list[dict]:
    first_key = max(row["recordseq"] for row in sales) + 10**12
    timestamps = [None, datetime.datetime(2020, 1, 1), datetime.datetime(2030, 1, 1)]
    return [
        {
            **row,
            "recordseq": key,
            "createdate": rng.choice([row["createdate"], *timestamps]),
        }
        for key, row in enumerate(
            rng.choices(sales[::20], k=len(sales) // 10), first_key
        )
    ]


def _corrupt_value(value: object, rng: random.Random) -> object:
    candidates = [None]
    if isinstance(value, str):
        candidates += [
            value.upper(),
            value.lower(),
            f"{value}  ",
            f" {value}",
            f"{value}\t",
            "",
        ]
    elif isinstance(value, float):
        candidates += [
            0.0,
            -value / 7,
            round(value + 0.005, 3),
            round(value + 0.00005, 5),
        ]
    elif isinstance(value, datetime.datetime):
        candidates += [value + datetime.timedelta(hours=23, minutes=59)]
    elif isinstance(value, list):
        candidates += [
            [],
            value + value[:1],
            [{**component, "item_price": None} for component in value],
        ]
    elif type(value) is int:
        candidates += [0, -value]
    return rng.choice(candidates)
