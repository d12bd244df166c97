"""Hash-partition narrow integer rows by a key column.

Shuffle cost is dominated by per-row overhead, so the rows that a task sends to one partition are
combined into a single binary value, called a pack.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from kitsplit.llm.batches import as_byte_array, split_bytes, sizes_to_offsets

PACK_SCHEMA = "part long, rows binary"

_PACK_BATCH_SIZE = 1 << 15
_ROWS_PER_PARTITION = 1 << 18
_HASH_MULTIPLIERS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)


def hash_int64(values: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each integer."""
    values = values.astype(np.uint64) + _HASH_MULTIPLIERS[0]
    for multiplier in _HASH_MULTIPLIERS:
        values *= multiplier
        values ^= values >> 32
    return values


def choose_num_partitions(spark: SparkSession, num_rows: int) -> int:
    """Choose a partition count that keeps partitions small and gives each core at least one."""
    return max(
        num_rows // _ROWS_PER_PARTITION + 1, spark.sparkContext.defaultParallelism
    )


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], size_fn: Callable[[pa.RecordBatch], int] = len
) -> Iterator[pa.RecordBatch]:
    """Merge batches until they are large enough to pack efficiently, as measured by `size_fn`."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(size_fn, buffer)) >= _PACK_BATCH_SIZE:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def pack_matrix(
    rows: np.ndarray, keys: np.ndarray, num_partitions: int, first_partition: int = 0
) -> pa.RecordBatch:
    """Hash-partition int64 matrix rows by `keys` into packs, numbered from `first_partition`."""
    partition_ids = ((hash_int64(keys) >> 32) * num_partitions >> 32).astype(
        np.min_scalar_type(num_partitions)
    )
    sizes = np.bincount(partition_ids)
    rows = rows.take(np.argsort(partition_ids, kind="stable"), axis=0)
    non_empty = np.flatnonzero(sizes)
    packs = split_bytes(
        rows.ravel(), sizes_to_offsets(sizes[non_empty]) * rows.itemsize * rows.shape[1]
    )
    return pa.record_batch(
        [first_partition + non_empty, packs.cast(pa.binary())], ["part", "rows"]
    )


def unpack_matrix(packs: pa.Table, num_columns: int) -> np.ndarray:
    """Unpack all rows into a single int64 matrix."""
    return (
        as_byte_array(packs["rows"].combine_chunks())
        .view(np.int64)
        .reshape(-1, num_columns)
    )


def count_packed_rows(num_columns: int) -> Column:
    """Return an aggregate expression that counts the rows across all packs."""
    return expr(f"coalesce(sum(octet_length(rows)), 0) DIV {8 * num_columns}")


def pack_by_key(df: DataFrame, key: str, num_partitions: int) -> DataFrame:
    """Pack rows of non-null longs, assigning rows with the same `key` to the same `part`."""

    def pack_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches):
            yield pack_matrix(
                np.column_stack(batch.columns), batch[key].to_numpy(), num_partitions
            )

    return df.mapInArrow(pack_rows, PACK_SCHEMA)
