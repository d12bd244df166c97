"""Streaming ingestion of raw sales file lines and catalogue entries."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if
from pyspark.sql.streaming import StreamingQuery

from kitsplit.catalogue.entries import (
    IS_REMOVAL,
    latest_entries,
    explode_weighted_components,
)
from kitsplit.jobs.intake import LOADED_LINES, QUARANTINE
from kitsplit.operators.skew import deduplicate_within_batches
from kitsplit.sources import sales_files
from kitsplit.sources.warehouse import Transaction, Warehouse
from kitsplit.streaming import sink

FILE_TOTALS = "sales_file_total"
VARIANT_LINES = "variant_line"

_VARIANT_KEYS = ["bundle_upc", "bundle_variant"]


def ingest_export_lines(
    lines_df: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Load valid lines as typed rows, quarantine invalid ones, and record per-file totals.

    Lines are deduplicated by file name and line number, with no time limit. An amount that
    overflows the totals fails the stream before any of its micro-batch is committed.
    """
    deduped_df = deduplicate_within_batches(
        lines_df, sales_files.LINE_KEY
    ).dropDuplicates(sales_files.LINE_KEY)
    validated_df = sales_files.judge_lines(deduped_df)
    counts = [
        count_if(col("verdict") == name).alias(name) for name in sales_files.VERDICTS
    ]
    totals = [*counts, sales_files.accepted_net_sales().alias("net_sales")]

    def write_batch(txn: Transaction, batch_df: DataFrame) -> None:
        # Write totals first: they scan every line, populating the cache for the other two writes.
        sink.append(
            txn,
            FILE_TOTALS,
            batch_df.groupBy("file_name").agg(*totals),
            condense=_sum_by_file,
        )
        sink.append(txn, LOADED_LINES, sales_files.accepted_rows(batch_df), "filedate")
        sink.append(txn, QUARANTINE, sales_files.rejected_lines(batch_df))

    return sink.start(
        validated_df,
        warehouse,
        LOADED_LINES,
        write_batch,
        interval,
        write_fills_cache=True,
    )


def read_file_totals(warehouse: Warehouse) -> DataFrame:
    """Return line counts by verdict and accepted net sales for each ingested file."""
    return _sum_by_file(warehouse.read(FILE_TOTALS))


def _sum_by_file(totals: DataFrame) -> DataFrame:
    aggregates = [
        F.sum(name).alias(name) for name in (*sales_files.VERDICTS, "net_sales")
    ]
    return totals.groupBy("file_name").agg(*aggregates)


def track_catalogue_entries(
    entries_df: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Upsert each variant's weighted lines from its latest catalogue entry.

    Removals are retained in state, so a late-arriving older entry cannot restore a removed variant.
    """
    latest_df = latest_entries(
        entries_df, "entry_id", "entry_kind", "bundle_price", "components"
    )
    latest_df = latest_df.withColumnsRenamed(
        {"product": "bundle_upc", "variant": "bundle_variant"}
    )

    def write_batch(txn: Transaction, updates_df: DataFrame) -> None:
        lines_df = explode_weighted_components(
            updates_df.filter(f"NOT {IS_REMOVAL}")
        ).select(
            *_VARIANT_KEYS,
            "position",
            "entry_id",
            "item_upc",
            "item_price",
            "weight",
            "line_price",
        )
        # A tombstone row (null position) supersedes the lines of a variant that now has none.
        tombstones_df = updates_df.filter(
            f"{IS_REMOVAL} OR nvl(array_size(components), 0) = 0"
        )
        upserts_df = lines_df.unionByName(
            tombstones_df.select(*_VARIANT_KEYS), allowMissingColumns=True
        )
        sink.upsert(txn, VARIANT_LINES, _VARIANT_KEYS, upserts_df)

    return sink.start(latest_df, warehouse, VARIANT_LINES, write_batch, interval)


def read_variant_lines(warehouse: Warehouse) -> DataFrame:
    """Read the current lines written by `track_catalogue_entries`, excluding tombstones."""
    return sink.current(warehouse.snapshot(), VARIANT_LINES, _VARIANT_KEYS).filter(
        "position IS NOT NULL"
    )
