"""Build 64-bit SimHash fingerprints from feature hashes and join them on masked bits."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, lit

from kitsplit.llm.batches import sizes_to_offsets
from kitsplit.llm.packs import (
    PACK_SCHEMA,
    coalesce_batches,
    pack_matrix,
    choose_num_partitions,
    unpack_matrix,
)
from kitsplit.operators.pairs import pair_join

# `bits` comes first because Spark sorts fastest on the first key and `mask` has low cardinality.
POSTING_LIST_KEY = ["bits", "mask"]

# Selects the lowest bit of every byte, so one addition counts eight bit positions, up to 255 each.
_BYTE_COUNTERS = np.uint64(0x0101010101010101)
_COUNTER_LIMIT = 255
# Longer posting lists are compared in a join, which can distribute their pairs across tasks.
_SHORT_LIST = 64


def majority_bits(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the strict bitwise majority of each consecutive group of hashes, given group sizes."""
    fingerprints = np.zeros(len(sizes), np.int64)
    if not len(hashes):
        return fingerprints
    non_empty = sizes > 0
    starts = sizes_to_offsets(sizes)[:-1][non_empty]
    chunk_starts = np.union1d(starts, np.arange(0, len(hashes), _COUNTER_LIMIT))
    counters = [
        np.add.reduceat(hashes >> bit & _BYTE_COUNTERS, chunk_starts)
        for bit in range(8)
    ]
    chunk_counts = np.stack(
        [counter.view(np.uint8) for counter in counters], axis=1
    ).reshape(-1, 64)
    bit_counts = np.add.reduceat(
        chunk_counts.astype(np.int64), np.searchsorted(chunk_starts, starts)
    )
    is_majority = 2 * bit_counts > sizes[non_empty, None]
    fingerprints[non_empty] = np.packbits(is_majority, bitorder="little").view(np.int64)
    return fingerprints


def bits_to_mask(bits: Iterable[int]) -> int:
    """Return a signed 64-bit mask with the given bit positions set."""
    mask = sum(1 << bit for bit in bits)
    return mask - (1 << 64) if mask >> 63 else mask


def mask_array(masks: Iterable[int]) -> Column:
    """Return the masks as a literal array column."""
    return array(*map(lit, masks)).cast("array<long>")


def drop_isolated_fingerprints(
    fingerprints: DataFrame,
    num_fingerprints: int,
    masks: Sequence[int],
    max_distance: int,
) -> DataFrame:
    """Return the distinct fingerprints that may have an exact or near duplicate.

    Most have none. Prefiltering on packed postings keeps their rows out of the join in `meet`.
    """
    num_partitions = choose_num_partitions(fingerprints.sparkSession, num_fingerprints)

    def pack_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches):
            # Two copies are enough to detect a duplicate. More would only inflate posting lists.
            values = np.sort(batch["fingerprint"].to_numpy())
            values = np.concatenate([values[:2], values[2:][values[2:] != values[:-2]]])
            for i, mask in enumerate(masks):
                yield pack_matrix(
                    values[:, None], values & mask, num_partitions, i * num_partitions
                )

    def filter_postings(packs: pa.Table) -> pa.Table:
        mask = masks[packs["part"][0].as_py() // num_partitions]
        candidates = _candidate_fingerprints(
            unpack_matrix(packs, 1).ravel(), mask, max_distance
        )
        return pa.table([candidates], ["fingerprint"])

    packs = fingerprints.select("fingerprint").mapInArrow(pack_postings, PACK_SCHEMA)
    return (
        packs.groupBy("part")
        .applyInArrow(filter_postings, "fingerprint long")
        .distinct()
    )


def _candidate_fingerprints(
    values: np.ndarray, mask: int, max_distance: int
) -> np.ndarray:
    """Return fingerprints whose posting list for `mask` is long or contains a near duplicate."""
    values = values[np.argsort(values & mask)]
    _, starts, sizes = np.unique(values & mask, return_index=True, return_counts=True)
    is_candidate = np.repeat(sizes > _SHORT_LIST, sizes)
    ends = np.repeat(starts + sizes, sizes)
    pending, offset = np.flatnonzero(~is_candidate), 1
    while len(pending := pending[pending + offset < ends[pending]]):
        diff_bits = (values[pending] ^ values[pending + offset]).view(np.uint64)
        matched = pending[np.bitwise_count(diff_bits) <= max_distance]
        is_candidate[matched] = is_candidate[matched + offset] = True
        offset += 1
    return values[is_candidate]


def build_postings(fingerprints: DataFrame, masks: Column) -> DataFrame:
    """Explode each `fingerprint` into one posting per `mask`, keyed by its masked `bits`."""
    return fingerprints.select("fingerprint", explode(masks).alias("mask")).selectExpr(
        "mask", "fingerprint & mask AS bits", "fingerprint"
    )


def meet(postings: DataFrame, masks: Sequence[int], condition: str) -> DataFrame:
    """Return fingerprint pairs (`src` < `dst`) that share a posting list and satisfy `condition`.

    Each pair is emitted once, for the first mask in `masks` on which both fingerprints match.
    """
    when_clauses = " ".join(
        f"WHEN (src ^ dst) & {mask}L = 0 THEN {mask}L" for mask in masks
    )
    return pair_join(
        postings.withColumnRenamed("fingerprint", "src"),
        postings.withColumnRenamed("fingerprint", "dst"),
        POSTING_LIST_KEY,
        f"src < dst AND {condition} AND mask = CASE {when_clauses} END",
        spread_by=("src", "dst"),
    ).select("src", "dst")
