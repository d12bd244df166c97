"""Many-to-many joins, balanced across tasks by output size.

A key with 2,000 rows on both sides is a tiny input but produces four million pairs. The rows of
such a key are split into blocks, and each pair of blocks is a tile that is joined independently.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import ceil, count

from kitsplit.operators.skew import MaterializedTable
from kitsplit.session import PAIR_BLOCK_ROWS, get_setting

# Expected number of sampled rows per full block; determines the sampling fraction.
_SAMPLES_PER_BLOCK = 16


def find_skewed_keys(df: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the keys with more than one block of rows, and their number of `blocks`.

    The counts are estimated from a sample. They may affect partitioning but never results, and
    must be materialized before reuse.
    """
    block_rows = get_setting(df.sparkSession, PAIR_BLOCK_ROWS)
    samples_per_block = min(block_rows, _SAMPLES_PER_BLOCK)
    return (
        df.sample(fraction=samples_per_block / block_rows, seed=0)
        .groupBy(*on)
        .agg(ceil(count("*") / samples_per_block).alias("blocks"))
        .filter("blocks > 1")
    )


def pair_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    condition: Column | str,
    *,
    spread_by: tuple[str, str],
) -> DataFrame:
    """Inner join on the keys `on` and an extra `condition`, which is pushed into the join.

    `spread_by` names the column to salt each side by, which should distinguish rows within a key.
    """
    left_skew = find_skewed_keys(left, on).withColumnRenamed("blocks", "_height")
    right_skew = find_skewed_keys(right, on).withColumnRenamed("blocks", "_width")
    grids = MaterializedTable(
        left_skew.join(right_skew, list(on), "full").fillna(1, ["_height", "_width"])
    )
    if not grids.count:
        return left.join(right, list(on)).filter(condition)

    tile_keys = [*on, "_row", "_column"]
    # Use an explicit partition count, or AQE would coalesce the tiles because their input is small.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def split_by_skew(
        df: DataFrame, id_col: str, row_sql: str, column_sql: str
    ) -> tuple[DataFrame, DataFrame]:
        tiled = grids.attach(df, on, spread_by=[id_col]).selectExpr(
            "* EXCEPT (_height, _width)",
            f"{row_sql} AS _row",
            f"{column_sql} AS _column",
        )
        return grids.attach(df, on, "anti", spread_by=[id_col]), tiled.repartition(
            num_partitions, *tile_keys
        )

    salt_sql = "pmod(xxhash64({}), {})".format
    replicate_sql = "explode(sequence(0, {} - 1))".format
    left_id, right_id = spread_by
    left, left_tiles = split_by_skew(
        left, left_id, salt_sql(left_id, "_height"), replicate_sql("_width")
    )
    right, right_tiles = split_by_skew(
        right, right_id, replicate_sql("_height"), salt_sql(right_id, "_width")
    )
    joined_tiles = left_tiles.join(right_tiles.hint("merge"), tile_keys).drop(
        "_row", "_column"
    )
    return left.join(right, list(on)).unionByName(joined_tiles).filter(condition)
