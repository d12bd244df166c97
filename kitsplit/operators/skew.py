"""Joins that stay balanced when the join keys are skewed.

A best-selling bundle can be a third of all sales. Adaptive query execution (AQE) splits such a key
only when both sides of the join come directly from a shuffle, and it cannot predict the join's
fan-out. `lookup_join` therefore detects hot keys itself and salts them.
"""

from collections.abc import Iterator, Sequence
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    expr,
    least,
    lit,
    pmod,
    struct,
    xxhash64,
)

from kitsplit.session import (
    BROADCAST_ROWS,
    HOT_KEY_ROWS,
    SMALL_INPUT_BYTES,
    get_setting,
)
from kitsplit.sources.scratch import materialize_with_count

# Any further key holds under 1/10,000 of the rows, and is joined unsalted with the same result.
_MAX_HOT_KEYS = 10_000
# Expected number of sampled rows for a key at the hot threshold; determines the sampling fraction.
_SAMPLES_PER_HOT_KEY = 100
# Use several salt buckets per `HOT_KEY_ROWS` rows, and per shuffle partition, to even out hashing.
_OVERPARTITION_FACTOR = 4


def is_small(df: DataFrame) -> bool:
    """Return whether the DataFrame's input files are small enough for a single task."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    size_bytes = sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )
    return size_bytes <= get_setting(df.sparkSession, SMALL_INPUT_BYTES)


def deduplicate_within_batches(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row of each key within every Arrow batch, without a shuffle or any state.

    Streaming `dropDuplicates` has no map-side step, so it sends all of a key's rows to one task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys_pdf = batch.select(list(keys)).to_pandas(integer_object_nulls=True)
            yield batch.filter(pa.array(~keys_pdf.duplicated()))

    return df.mapInArrow(deduplicate, df.schema)


class HotKeys:
    """Lazily detected values of `keys` that have too many rows in `df` for one task.

    An instance can be reused for any derived DataFrame with a similar key distribution.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        self._rows = df
        self._keys = keys

    def __bool__(self) -> bool:
        return self._slices is not None

    @cached_property
    def _slices(self) -> DataFrame | None:
        """Each `_hot` key struct and its salt bucket count, `_slices`; None if no key is hot.

        The counts are estimated from a sample. They only affect partitioning, never results, and
        are materialized so that a retried task sees the same values.
        """
        if is_small(self._rows):
            return None
        spark = self._rows.sparkSession
        hot_threshold = get_setting(spark, HOT_KEY_ROWS)
        sample_threshold = min(hot_threshold, _SAMPLES_PER_HOT_KEY)
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        num_salts = ceil(
            least(col("count") / sample_threshold, lit(num_partitions))
            * _OVERPARTITION_FACTOR
        )
        hot_keys, num_hot_keys = materialize_with_count(
            self._rows.sample(fraction=sample_threshold / hot_threshold, seed=0)
            .groupBy(struct(*self._keys).alias("_hot"))
            .count()
            .where(col("count") > sample_threshold)
            .orderBy(desc("count"))
            .limit(_MAX_HOT_KEYS)
            .select("_hot", num_salts.alias("_slices"))
        )
        return hot_keys if num_hot_keys else None

    def separate(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into the rows with a hot key and the remaining rows."""
        with_slices = self._with_slices(df)
        hot_df = with_slices.where("_slices > 1")
        other_df = with_slices.where("_slices = 1")
        return hot_df.drop("_slices"), other_df.drop("_slices")

    def cut(self, df: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        """Add a `_salt` column that distributes each hot key's rows across its salt buckets."""
        salt = pmod(xxhash64(*spread_by), "_slices")
        return self._with_slices(df).withColumn("_salt", salt).drop("_slices")

    def copy(self, df: DataFrame) -> DataFrame:
        """Replicate each hot key's rows for every `_salt` value that `cut` can assign."""
        salts = expr("explode(sequence(0, _slices - 1))")
        return self._with_slices(df).withColumn("_salt", salts).drop("_slices")

    def join(
        self,
        skewed_df: DataFrame,
        lookup_df: DataFrame,
        how: str,
        spread_by: Sequence[str],
    ) -> DataFrame:
        """Join on the keys, salting hot keys in `skewed_df` and replicating them in `lookup_df`."""
        if not self:
            return skewed_df.join(lookup_df, [*self._keys], how)
        salted = self.cut(skewed_df, spread_by).join(
            self.copy(lookup_df), [*self._keys, "_salt"], how
        )
        return salted.drop("_salt")

    def _with_slices(self, df: DataFrame) -> DataFrame:
        keyed = df.withColumn("_hot", struct(*self._keys))
        joined = keyed.join(broadcast(self._slices), "_hot", "left")
        return joined.drop("_hot").fillna(1, "_slices")


class MaterializedTable:
    """A materialized DataFrame whose known size determines the join strategy."""

    def __init__(self, df: DataFrame):
        self.rows, self.count = materialize_with_count(df)

    @cached_property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast, in both rows and bytes."""
        return self.count <= get_setting(
            self.rows.sparkSession, BROADCAST_ROWS
        ) and is_small(self.rows)

    @property
    def hinted(self) -> DataFrame:
        """The DataFrame with a broadcast hint if small; otherwise AQE picks the join strategy."""
        return broadcast(self.rows) if self.is_small else self.rows

    def attach(
        self,
        facts: DataFrame,
        on: Sequence[str],
        how: str = "inner",
        *,
        spread_by: Sequence[str],
        hot: HotKeys | None = None,
    ) -> DataFrame:
        """Join this table to `facts`, broadcasting it if small and salting hot keys otherwise."""
        if self.is_small:
            return facts.join(self.hinted, list(on), how)
        return (HotKeys(facts, on) if hot is None else hot).join(
            facts, self.rows, how, spread_by
        )


def lookup_join(
    facts: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    spread_by: Sequence[str],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join that handles hot keys in `facts`.

    `lookup_df` is broadcast only once materialized and found small in both rows and bytes.
    Otherwise hot keys are salted by the `spread_by` columns, which should distinguish rows within
    a key; pass `hot` to reuse previously detected keys. Small inputs use a plain Spark join.
    """
    if is_small(facts):
        return facts.join(lookup_df, list(on), how)
    if is_small(lookup_df):
        return MaterializedTable(lookup_df).attach(
            facts, on, how, spread_by=spread_by, hot=hot
        )
    return (HotKeys(facts, on) if hot is None else hot).join(
        facts, lookup_df, how, spread_by
    )


def fan_out_join(
    facts: DataFrame,
    parts: DataFrame,
    on: Sequence[str],
    *,
    spread_by: Sequence[str],
    part_id: Sequence[str],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Perform a left `lookup_join` that also handles hot keys in `parts`.

    AQE can split either side of an inner join, but never the right side of a left join. Keys that
    are hot in `parts` always match, so they are inner joined separately with the sides swapped.
    """
    parts = parts.dropna(subset=list(on))
    hot_part_keys = HotKeys(parts, on)
    if not hot_part_keys:
        return lookup_join(facts, parts, on, "left", spread_by=spread_by, hot=hot)
    hot_facts, facts = hot_part_keys.separate(facts)
    hot_parts, parts = hot_part_keys.separate(parts)
    hot_joined = hot_part_keys.join(hot_parts, hot_facts, "inner", part_id)
    return lookup_join(
        facts, parts, on, "left", spread_by=spread_by, hot=hot
    ).unionByName(hot_joined)
