"""Consecutive, deterministic ids without a single-partition sort.

Rows are bucketed into blocks by ranges of an integer column, numbered within each block, and
shifted by the block's offset. The offsets are a prefix sum over the block totals, computed
recursively if there are many blocks. Ids depend only on the values, never on the partitioning,
so task retries and job reruns produce the same ids.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from kitsplit.functions.money import zero_if_null
from kitsplit.operators.groups import preceding_rows_window
from kitsplit.sources.scratch import materialize_with_metrics

# A block spans at most 2**_BLOCK_BITS values of the ordering column.
_BLOCK_BITS = 18
_BLOCKS_PER_CORE = 4

Bounds = tuple[int, int]


def get_bounds(df: DataFrame, column: str) -> Bounds:
    """Return the min and max of an integer column, or (0, 0) if there are no rows."""
    low, high = df.agg(F.min(column), F.max(column)).first()
    return low or 0, high or 0


def number_rows(
    df: DataFrame,
    output_col: str,
    *,
    after: int,
    by: str,
    bounds: Bounds,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Set `output_col` to consecutive ids from `after` + 1, ordered by `by`, then `ties`.

    `by` must be a non-null integer column with values within `bounds`.
    """
    numbered = add_prefix_sums(
        df, {"_earlier": lit(1)}, by=by, bounds=bounds, ties=ties
    )
    return numbered.withColumn(output_col, col("_earlier") + (after + 1)).drop(
        "_earlier"
    )


def number_rows_in_storage_order(
    df: DataFrame, output_col: str, *, after: int
) -> DataFrame:
    """Apply `number_rows` to rows without a key, materializing them first to fix their order."""
    materialized, metrics = materialize_with_metrics(
        df.withColumn("_place", monotonically_increasing_id()), last=F.max("_place")
    )
    bounds = (0, metrics["last"] or 0)
    return number_rows(
        materialized, output_col, after=after, by="_place", bounds=bounds
    ).drop("_place")


def add_prefix_sums(
    df: DataFrame,
    value_exprs: Mapping[str, Column],
    *,
    by: str,
    bounds: Bounds,
    ties: Sequence[str] = (),
) -> DataFrame:
    """Add a column per entry of `value_exprs`, holding its sum over all preceding rows."""
    bits = _block_bits(df.sparkSession, bounds)
    return _add_prefix_sums(
        df.withColumns(dict(value_exprs)), list(value_exprs), by, bounds, ties, bits
    )


def _block_bits(spark: SparkSession, bounds: Bounds) -> int:
    """Return the bit shift that buckets values within `bounds` into small blocks for every core."""
    target_blocks = _BLOCKS_PER_CORE * spark.sparkContext.defaultParallelism
    return min(((bounds[1] - bounds[0]) // target_blocks).bit_length(), _BLOCK_BITS)


def _add_prefix_sums(
    df: DataFrame,
    value_cols: list[str],
    by: str,
    bounds: Bounds,
    ties: Sequence[str],
    bits: int,
) -> DataFrame:
    block_col = f"_{by}_block"
    first, last = bounds[0] >> bits, bounds[1] >> bits
    df = df.withColumn(block_col, shiftright(col(by).cast("long"), bits) - first)
    window = preceding_rows_window([block_col], [by, *ties])
    local_sums = df.withColumns(
        {name: zero_if_null(F.sum(name).over(window)) for name in value_cols}
    )
    if first == last:
        return local_sums.drop(block_col)

    offset_cols = {name: f"{name}_start" for name in value_cols}
    totals = df.groupBy(block_col).agg(
        *[F.sum(name).alias(offset_cols[name]) for name in value_cols]
    )
    offsets = _add_prefix_sums(
        totals, [*offset_cols.values()], block_col, (0, last - first), (), _BLOCK_BITS
    )
    if last - first < 1 << _BLOCK_BITS:
        offsets = broadcast(offsets)
    global_sums = {
        name: col(name) + col(offset) for name, offset in offset_cols.items()
    }
    return (
        local_sums.join(offsets, block_col)
        .withColumns(global_sums)
        .drop(block_col, *offset_cols.values())
    )
