"""Exactly-once streaming sink for the warehouse, with write cost proportional to micro-batch size.

Micro-batches are append-only. For keyed tables, each batch appends the rows for the changed keys
and readers select the latest version (merge-on-read). Small writes use tiered compaction: every
8th append compacts the last 8, every 64th the last 64, and so on. Both the directory count and
write amplification therefore grow only logarithmically with the number of micro-batches.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import desc, lit, rank
from pyspark.sql.streaming import StreamingQuery

from kitsplit.session import (
    ROCKSDB_STATE_CONF,
    UNSORTED_WRITES_CONF,
    WIDE_ROWS_CONF,
    use_default_conf,
)
from kitsplit.sources.warehouse import Snapshot, Transaction, Warehouse

_WRITES_PER_MERGE = 8
_CHANGED_IN = "changed_in"


def start(
    df: DataFrame,
    warehouse: Warehouse,
    name: str,
    write: Callable[[Transaction, DataFrame], None],
    interval: str | None = None,
    cache: bool = True,
    write_fills_cache: bool = False,
) -> StreamingQuery:
    """Start a query that calls `write` on each micro-batch's new or updated rows in a transaction.

    The batch ID is committed atomically with the data, so a batch that Spark replays after a
    restart is not written twice. Reusing `name` resumes from the checkpoint. The query triggers
    every `interval` (e.g. "1 minute"); if omitted, it processes all available input and stops.

    Stateful streams require `cache`: each micro-batch must be fully computed exactly once, even
    on replay. For stateless streams, rereading wide rows is cheaper than caching them.
    Materializing the cache takes an extra pass; set `write_fills_cache` to skip it when the first
    query in `write` reads every row exactly once.
    """
    batch_id_key = f"stream/{name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        try:
            if cache:
                batch_df.persist()
            with warehouse.transaction() as txn:
                is_new = batch_id > txn.marks.get(batch_id_key, -1)
                if cache and not (is_new and write_fills_cache):
                    batch_df.count()
                if is_new:
                    write(txn, batch_df)
                    txn.marks[batch_id_key] = batch_id
        finally:
            batch_df.unpersist()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        df.writeStream.outputMode("update")
        .foreachBatch(commit_batch)
        .trigger(**trigger)
    )
    with use_default_conf(df.sparkSession, WIDE_ROWS_CONF | ROCKSDB_STATE_CONF):
        return writer.start(checkpointLocation=f"{warehouse.root}/_streams/{name}")


def append(
    txn: Transaction,
    table: str,
    df: DataFrame,
    partition_by: str | None = None,
    condense: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Append `df` and, when compaction is due, compact recent writes, applying `condense`."""

    def rebalance(df: DataFrame) -> DataFrame:
        return df.hint("rebalance", *filter(None, [partition_by]))

    # After rebalancing, a task writes few partitions but may have too many rows to sort in memory:
    # Spark never splits a single map task's output for one partition.
    write_conf = UNSORTED_WRITES_CONF if partition_by else {}
    with use_default_conf(df.sparkSession, write_conf):
        txn.append(table, rebalance(df), partition_by)
    counter_key = f"appends/{table}"
    base_version = txn.marks.setdefault(f"{counter_key}/began", txn.version - 1)
    txn.marks[counter_key] = txn.marks.get(counter_key, 0) + 1
    tier_size, after_version = _WRITES_PER_MERGE, None
    while txn.marks[counter_key] % tier_size == 0:
        after_version = txn.marks.get(f"{counter_key}/{tier_size}", base_version)
        txn.marks[f"{counter_key}/{tier_size}"] = txn.version
        tier_size *= _WRITES_PER_MERGE
    if after_version is not None:
        with use_default_conf(txn.warehouse.spark, write_conf):
            txn.merge_writes(
                table, after_version, lambda recent_df: rebalance(condense(recent_df))
            )


def upsert(txn: Transaction, table: str, keys: Sequence[str], df: DataFrame) -> None:
    """Upsert `df`, superseding all stored rows with the same `keys`. Read back with `current`."""
    versioned_df = df.withColumn(_CHANGED_IN, lit(txn.version))
    append(
        txn, table, versioned_df, condense=lambda changes_df: _latest(changes_df, keys)
    )


def current(snapshot: Snapshot, table: str, keys: Sequence[str]) -> DataFrame:
    """Return the rows written by the latest `upsert` for each key."""
    return _latest(snapshot.read(table), keys).drop(_CHANGED_IN)


def _latest(changes_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    version_rank = rank().over(Window.partitionBy(*keys).orderBy(desc(_CHANGED_IN)))
    return changes_df.withColumn("_age", version_rank).filter("_age = 1").drop("_age")
