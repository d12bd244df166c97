"""Bucket candidate lines for edit-similarity matching, with LSH tuned to the similarity threshold.

A line's MinHash sketch holds one byte of its minimum shingle hash for each of 128 hash functions.
Two lines match on a byte with probability close to the Jaccard similarity of their shingles. A band
is a few of these bytes, and lines that match on a whole band share a bucket. One edit changes most
shingles of a very short line, so such lines are also bucketed by every allowed deletion variant,
which has no false negatives.

Sketches are stored in chunks: each row holds the sketches of lines with consecutive ids.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import accumulate, batched, combinations, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline, lit

from kitsplit.llm.batches import (
    aligned_copy,
    byte_ngrams,
    as_byte_array,
    split_bytes,
    distinct_pairs,
    sizes_to_offsets,
    expand_ranges,
    value_lengths,
    iter_slices,
)
from kitsplit.llm.edit_distance import max_edit_distance
from kitsplit.llm.packs import (
    PACK_SCHEMA,
    coalesce_batches,
    hash_int64,
    pack_by_key,
    pack_matrix,
    count_packed_rows,
    choose_num_partitions,
    unpack_matrix,
)
from kitsplit.session import SHUFFLE_CLEANUP_CONF, use_default_conf
from kitsplit.sources.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)

_NUM_HASHES = 128
_SHINGLE_BYTES = 7
# Bands are sized for this recall at exactly the similarity threshold, assuming whole-word edits.
# Scattered single-character edits change more shingles and have lower recall.
_TARGET_RECALL = 0.99
_EDITS_PER_WORD = 5
# If more bands would be needed, narrower bands are used instead to preserve recall.
_MAX_BANDS = 1024
# Trade-off: each batch rescans all sketches, but the keys of all its bands are on disk at once.
_BANDS_PER_BATCH = 60
_KEYS_AT_ONCE = 1 << 18
# Partition sizing assumes one key in this many is shared. If all are, partitions grow by this factor.
_KEYS_PER_ENTRY = 8
_HASHED_AT_ONCE = 3 << 15
_KEY_SLOTS = 1 << 20
# Larger buckets have too many signature pairs for one task and are compared in tiles.
_SHORT_LIST = 1024
# A line is very short if there are at most this many ways to apply its allowed deletions.
_MAX_DELETION_VARIANTS = 128
_MULTIPLIERS = np.array(
    [xxhash.xxh32_intdigest(b"", seed) | 1 for seed in range(_NUM_HASHES)], np.uint32
)
# Odd multipliers are invertible modulo 2**32, so a shingle's next hash is its previous hash times a
# fixed ratio. Updating in place needs only one array in the CPU cache.
_RATIOS = [
    np.array(current * pow(previous, -1, 1 << 32) % (1 << 32), np.uint32)
    for previous, current in pairwise([1, *_MULTIPLIERS.tolist()])
]

# A signature is a line's length plus two bits from each byte of its sketch.
_SIGNATURE_FIELDS = ["size", *[f"bits{i}" for i in range(_NUM_HASHES // 32)]]
SKETCH_SCHEMA = (
    "least binary, sizes binary, remnants array<struct<list: long, at: int>>"
)


def sketch_chunks(
    normalised: pa.DictionaryArray, bounds: np.ndarray, min_similarity: float
) -> dict[str, pa.Array]:
    """Build the `SKETCH_SCHEMA` columns for each chunk of lines between consecutive `bounds`.

    `least` holds the MinHash bytes and `sizes` the line lengths. `remnants` holds the deletion
    variant hashes of very short lines, each with its line's position in the chunk (`at`).
    """
    unique_lines = normalised.dictionary
    indices = normalised.indices.to_numpy()
    minhashes = _minhash_bytes(unique_lines)
    sizes = pc.utf8_length(unique_lines).to_numpy().astype(np.int32)
    is_short = is_very_short(sizes, min_similarity)
    variants = [
        _deletion_variant_hashes(line, min_similarity)
        for line in unique_lines.filter(is_short).to_pylist()
    ]
    variants = pa.array([[], *variants], pa.list_(pa.int64()))
    variants = variants.take((np.cumsum(is_short) * is_short)[indices])
    counts, (_, positions) = value_lengths(variants), expand_ranges(0, np.diff(bounds))
    entries = [variants.flatten(), np.repeat(positions.astype(np.int32), counts)]
    return {
        "least": split_bytes(
            minhashes.take(indices, axis=0).ravel(), _NUM_HASHES * bounds
        ).cast(pa.binary()),
        "sizes": split_bytes(sizes[indices], sizes.itemsize * bounds).cast(pa.binary()),
        "remnants": pa.ListArray.from_arrays(
            sizes_to_offsets(counts)[bounds],
            pa.StructArray.from_arrays(entries, ["list", "at"]),
        ),
    }


def line_signatures(normalised: pa.Array) -> list[np.ndarray]:
    """Return the lines' signatures as one array per field, starting with the line lengths."""
    return _build_signatures(pc.utf8_length(normalised), _minhash_bytes(normalised))


def is_very_short(sizes: np.ndarray, min_similarity: float) -> np.ndarray:
    """Return a mask of the line lengths short enough to be bucketed by deletion variants."""
    lengths = np.unique(sizes[sizes <= _MAX_DELETION_VARIANTS]).tolist()
    return np.isin(
        sizes,
        [size for size in lengths if _deletion_variant_lengths(size, min_similarity)],
    )


def plan_bands(count: int, min_similarity: float) -> list[list[int]]:
    """Choose the sketch positions of each LSH band. Larger inputs get wider, and hence more, bands.

    If no configuration reaches the target recall, a single empty band puts all lines in one bucket.
    """
    jaccard = _min_jaccard(min_similarity)
    rng = np.random.RandomState(0)
    for width in range(max(4, math.ceil(count.bit_length() / 6)), 0, -1):
        max_bands = min(_MAX_BANDS, math.comb(_NUM_HASHES, width))
        for num_bands in range(1, max_bands + 1):
            if (1 - jaccard**width) ** num_bands <= 1 - _TARGET_RECALL:
                return [
                    rng.permutation(_NUM_HASHES)[:width].tolist()
                    for _ in range(num_bands)
                ]
    return [[]]


def bucket_lines(stretches: DataFrame, count: int, min_similarity: float) -> DataFrame:
    """Assign lines to candidate buckets, returning one row per bucket (`list`) and line `id`.

    `stretches` holds sketched chunks with `count` lines to search. Each chunk has the `id` of its
    first line and the positions of any `skipped` lines.

    `head` is the bucket's first line, if the current line may be similar to it. `mated` is true if
    it may be similar to any other non-head line in the bucket. Rows with neither are dropped.
    """
    spark = stretches.sparkSession
    bands = plan_bands(count, min_similarity)
    sketches = stretches.select("id", "skipped", "least")
    num_key_partitions = count // _KEYS_AT_ONCE + 1
    num_id_partitions = choose_num_partitions(
        spark, count + count * len(bands) // _KEYS_PER_ENTRY
    )
    with use_default_conf(spark, SHUFFLE_CLEANUP_CONF):
        band_results = [
            materialize_with_metrics(
                _shared_keys(
                    sketches, band_batch, num_key_partitions, num_id_partitions
                ),
                entries=count_packed_rows(2),
            )
            for band_batch in batched(bands, _BANDS_PER_BATCH)
        ]
        variants, num_variants = materialize_with_count(
            stretches.select("id", "skipped", inline("remnants"))
            .filter("skipped IS NULL OR NOT array_contains(skipped, at)")
            .selectExpr("list", "id + at AS id")
        )
        num_partitions = choose_num_partitions(
            spark,
            count
            + num_variants
            + sum(metrics["entries"] for _, metrics in band_results),
        )

        def pack_signatures(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in coalesce_batches(batches, _line_count):
                ids, positions, minhashes = _unskipped_lines(batch)
                sizes = pa.array(
                    as_byte_array(batch["sizes"]).view(np.int32)[positions]
                )
                yield pack_matrix(
                    np.column_stack([ids, *_build_signatures(sizes, minhashes)]),
                    ids,
                    num_id_partitions,
                )

        def join_signatures(entries: pa.Table, marks: pa.Table) -> pa.Table:
            rows = _with_signatures(
                unpack_matrix(entries, 2),
                unpack_matrix(marks, 1 + len(_SIGNATURE_FIELDS)),
            )
            return pa.table(pack_matrix(rows, rows[:, 0], num_partitions))

        def filter_partition(entries: pa.Table) -> pa.Table:
            return _filter_buckets(
                unpack_matrix(entries, 2 + len(_SIGNATURE_FIELDS)), min_similarity
            )

        entries = reduce(DataFrame.union, [packs for packs, _ in band_results])
        signatures = stretches.select("id", "skipped", "least", "sizes")
        signatures = signatures.mapInArrow(
            pack_signatures, PACK_SCHEMA
        ).withColumnRenamed("part", "home")
        cogrouped = entries.groupBy("part").cogroup(signatures.groupBy("home"))
        # Shingles are unreliable for very short lines, so use a zero signature that filters nothing out.
        variants = variants.withColumns(
            dict.fromkeys(_SIGNATURE_FIELDS, lit(0).cast("long"))
        )
        candidates = cogrouped.applyInArrow(join_signatures, PACK_SCHEMA).union(
            pack_by_key(variants, "list", num_partitions)
        )
        schema = "list long, id long, head long, mated boolean"
        return materialize(
            candidates.groupBy("part").applyInArrow(filter_partition, schema)
        )


def plausible_pairs(
    marks: Sequence[np.ndarray],
    left: np.ndarray,
    right: np.ndarray,
    min_similarity: float,
) -> np.ndarray:
    """Return the indices of the (`left`, `right`) position pairs that pass the signature filter.

    `marks` has one array per signature field. Filtering avoids computing the edit distance for
    lines that share a bucket by chance.
    """
    sizes, *bit_fields = marks
    left_sizes = sizes[left]
    right_sizes = sizes[right]
    candidates = np.flatnonzero(
        np.minimum(left_sizes, right_sizes) + 1
        >= min_similarity * np.maximum(left_sizes, right_sizes)
    )
    left = left[candidates]
    right = right[candidates]
    hamming_distances = np.zeros(len(candidates), np.int16)
    for bits in bit_fields:
        hamming_distances += np.bitwise_count(
            (bits[left] ^ bits[right]).view(np.uint64)
        )
    return candidates[hamming_distances <= _max_differing_bits(min_similarity)]


def cluster_by_id(sketches_df: DataFrame) -> DataFrame:
    """Repartition by id range and sort within partitions, so that band keys pack compactly."""
    return sketches_df.repartition(
        expr(f"id DIV {_KEYS_AT_ONCE}")
    ).sortWithinPartitions("id")


def _max_differing_bits(min_similarity: float) -> int:
    """Return the maximum Hamming distance allowed between the signatures of similar lines."""
    jaccard_distance = 1 - _min_jaccard(min_similarity)
    # Unequal bytes differ in 0, 1 or 2 signature bits. Allow four standard deviations above the mean.
    return math.ceil(
        _NUM_HASHES * jaccard_distance
        + 4 * math.sqrt(_NUM_HASHES * jaccard_distance * (1.5 - jaccard_distance))
    )


def _min_jaccard(min_similarity: float) -> float:
    """Estimate the shingle Jaccard similarity of two lines at the edit-similarity threshold."""
    intact_fraction = min_similarity ** (
        (_EDITS_PER_WORD + _SHINGLE_BYTES - 1) / _EDITS_PER_WORD
    )
    return intact_fraction / (2 - intact_fraction)


def _minhash_bytes(lines: pa.Array) -> np.ndarray:
    # Sort by length so the branch predictor can tell where each line's min reduction ends.
    order = np.argsort(value_lengths(lines))
    lines, minhashes = lines.take(order), np.empty((len(lines), _NUM_HASHES), np.uint8)
    for row_slice in iter_slices(lines, _HASHED_AT_ONCE):
        minhashes[order[row_slice]] = _minhash_shingles(lines[row_slice])
    return minhashes


def _line_count(stretches: pa.RecordBatch) -> int:
    return len(as_byte_array(stretches["least"])) // _NUM_HASHES


def _unskipped_lines(
    stretches: pa.RecordBatch,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the id, position among the batch's lines, and sketch of each unskipped line."""
    counts = value_lengths(stretches["least"]) // _NUM_HASHES
    _, ids = expand_ranges(stretches["id"].to_numpy(), counts)
    positions = np.arange(len(ids))
    if "skipped" in stretches.column_names:
        starts = np.repeat(
            sizes_to_offsets(counts)[:-1], value_lengths(stretches["skipped"])
        )
        positions = np.delete(
            positions, starts + stretches["skipped"].flatten().to_numpy()
        )
    minhashes = as_byte_array(stretches["least"]).reshape(-1, _NUM_HASHES)
    return ids[positions], positions, minhashes.take(positions, axis=0)


def _build_signatures(sizes: pa.Array, least: np.ndarray) -> list[np.ndarray]:
    bits = np.hstack([np.packbits(least & bit, axis=1) for bit in (1, 2)]).view(
        np.int64
    )
    return [sizes.to_numpy().astype(np.int64), *bits.T.copy()]


def _minhash_shingles(lines: pa.Array) -> np.ndarray:
    """Return one byte of the minimum shingle hash for each padded line and hash function."""
    padding = b"\xff" * (_SHINGLE_BYTES - 1)
    suffix, separator = (
        pa.scalar(value, pa.large_binary()) for value in (padding, b"")
    )
    padded = pc.binary_join_element_wise(
        lines.cast(pa.large_binary()), suffix, separator
    )
    data = np.frombuffer(padding + as_byte_array(padded).tobytes(), np.uint8)
    hashes = aligned_copy(hash_int64(byte_ngrams(data, _SHINGLE_BYTES)), np.uint32)
    starts = sizes_to_offsets(value_lengths(padded))[:-1]
    minhashes = np.empty((_NUM_HASHES, len(starts)), np.uint32)
    for ratio, row in zip(_RATIOS, minhashes):
        hashes *= ratio
        np.minimum.reduceat(hashes, starts, out=row)
    return (minhashes ^ minhashes >> 8).astype(np.uint8).T


def _deletion_variant_lengths(size: int, min_similarity: float) -> range:
    """Return the lengths of a line's deletion variants, or an empty range unless it is very short."""
    lengths = range(size, size - max_edit_distance(size, min_similarity) - 1, -1)
    cumulative_counts = accumulate(math.comb(size, length) for length in lengths)
    return (
        range(0)
        if any(total > _MAX_DELETION_VARIANTS for total in cumulative_counts)
        else lengths
    )


def _deletion_variant_hashes(line: str, min_similarity: float) -> list[int]:
    """Hash the deletion variants of a very short line. Similar very short lines share a variant."""
    lengths = _deletion_variant_lengths(len(line), min_similarity)
    variants = {
        "".join(chars) for length in lengths for chars in combinations(line, length)
    }
    return sorted(
        xxhash.xxh3_64_intdigest(variant.encode()) >> 1 for variant in variants
    )


def _with_signatures(entries: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Deduplicate the (bucket, id) `entries` and join them to the (id, signature) rows in `marks`."""
    buckets = pa.array(entries[:, 0]).dictionary_encode()
    signature_indices = pc.index_in(
        pa.array(entries[:, 1]), pa.array(marks[:, 0])
    ).to_numpy()
    bucket_indices, signature_indices = distinct_pairs(
        buckets.indices.to_numpy(), signature_indices
    )
    return np.column_stack(
        [
            buckets.dictionary.to_numpy()[bucket_indices],
            marks.take(signature_indices, axis=0),
        ]
    )


def _filter_buckets(entries: np.ndarray, min_similarity: float) -> pa.Table:
    """Compute the `bucket_lines` output from the (bucket, id, signature) rows of complete buckets."""
    buckets, ids, *signatures = entries.T.take(
        np.lexsort((entries[:, 1], entries[:, 0])), axis=1
    )
    _, starts, sizes = np.unique(buckets, return_index=True, return_counts=True)
    heads = np.repeat(starts, sizes)
    tail_sizes = np.repeat(sizes - 1, sizes)
    pending = np.flatnonzero(heads != np.arange(len(ids)))
    matches_head, matches_peer = np.zeros((2, len(ids)), bool)
    matches_head[
        pending[plausible_pairs(signatures, heads[pending], pending, min_similarity)]
    ] = True
    matches_peer[pending] = tail_sizes[pending] >= _SHORT_LIST
    # Compare each non-head line with the others in its bucket, stopping at the first plausible match.
    step = 1
    while len(
        pending := pending[~matches_peer[pending] & (step < tail_sizes[pending])]
    ):
        tail_starts = heads[pending] + 1
        peers = tail_starts + (pending - tail_starts + step) % tail_sizes[pending]
        matched = plausible_pairs(signatures, pending, peers, min_similarity)
        matches_peer[pending[matched]] = matches_peer[peers[matched]] = True
        step += 1
    columns = [buckets, ids, pa.array(ids[heads], mask=~matches_head), matches_peer]
    return pa.table(columns, ["list", "id", "head", "mated"]).filter(
        matches_head | matches_peer
    )


def _shared_keys(
    sketches: DataFrame,
    bands: Sequence[list[int]],
    parts: int,
    homes: int | None = None,
) -> DataFrame:
    """Return the bucket (`list`) and `id` of lines that share a band key.

    Buckets with the same members get the same bucket id.

    Most keys belong to a single line, and a row per key would be far more expensive, so keys are
    packed for the shuffle into `parts` partitions per band. Each partition has few enough keys for
    32 bits to distinguish them. If `homes` is set, the output is also packed, and hash-partitioned
    by `id` into that many partitions.
    """

    def pack_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in coalesce_batches(batches, _line_count):
            yield from _pack_band_keys(batch, bands, parts)

    def find_buckets(packs: pa.Table) -> pa.Table:
        keys = as_byte_array(packs["keys"].combine_chunks()).view(np.uint32)
        # Sorting keys without their ids is much faster, so only look up ids for possible duplicates.
        sorted_keys = np.sort(keys)
        duplicate_slots = np.zeros(_KEY_SLOTS, bool)
        duplicate_slots[
            sorted_keys[1:][sorted_keys[1:] == sorted_keys[:-1]] & _KEY_SLOTS - 1
        ] = True
        indices = np.flatnonzero(duplicate_slots.take(keys & _KEY_SLOTS - 1))
        keys = keys[indices]
        ids = _ids_at(packs, indices, _delta_dtype(parts))
        indices = np.argsort(keys)
        keys, ids = keys[indices], ids[indices]
        is_repeat = np.diff(keys, prepend=-1) == 0
        is_shared = is_repeat | np.roll(is_repeat, -1)
        ids = ids[is_shared]
        starts = np.flatnonzero(~is_repeat[is_shared])
        bucket_ids = np.add.reduceat(hash_int64(ids), starts).view(np.int64)
        bucket_ids = np.repeat(bucket_ids, np.diff(starts, append=len(ids)))
        if homes:
            return pa.table(pack_matrix(np.column_stack([bucket_ids, ids]), ids, homes))
        return pa.table([bucket_ids, ids], ["list", "id"])

    packs = sketches.mapInArrow(
        pack_keys, "part long, keys binary, steps binary, far binary"
    )
    schema = PACK_SCHEMA if homes else "list long, id long"
    return packs.groupBy("part").applyInArrow(find_buckets, schema)


def _delta_dtype(parts: int) -> np.dtype:
    """Return a dtype wide enough for nearly all deltas between consecutive ids in a partition."""
    return np.min_scalar_type(5 * parts)


def _ids_at(
    packs: pa.Table, positions: np.ndarray, delta_dtype: np.dtype
) -> np.ndarray:
    """Decode the delta-encoded ids at the given positions in the packs' concatenated keys."""
    deltas = as_byte_array(packs["steps"].combine_chunks()).view(delta_dtype)
    base_ids = as_byte_array(packs["far"].combine_chunks()).view(np.int64)
    starts = np.flatnonzero(deltas == 0)
    prefix_sums = deltas.cumsum(dtype=np.int64)
    base_indices = np.searchsorted(starts, positions, "right") - 1
    return (
        base_ids[base_indices]
        + prefix_sums[positions]
        - prefix_sums[starts[base_indices]]
    )


def _pack_band_keys(
    sketches: pa.RecordBatch, bands: Sequence[list[int]], parts: int
) -> Iterator[pa.RecordBatch]:
    """Pack the `keys` and delta-encoded ids (`steps`) for each band and partition.

    Deltas take far fewer bytes than ids. A delta of 0 refers to the next absolute id in `far`.
    """
    ids, _, minhashes = _unskipped_lines(sketches)
    if not len(ids):
        return
    # Transpose in small blocks to keep the sketches in the CPU cache.
    minhashes = np.hstack(
        [
            minhashes[start : start + 256].T.copy()
            for start in range(0, len(minhashes), 256)
        ]
    )
    delta_dtype = _delta_dtype(parts)
    partition_ids = np.arange(parts, dtype=np.min_scalar_type(parts))
    for band_index, band in enumerate(bands):
        keys = np.zeros(len(ids), np.uint32 if len(band) <= 4 else np.uint64)
        for position in band:
            keys <<= 8
            keys |= minhashes[position]
        local_keys = keys // parts
        key_partitions = (keys - local_keys * parts).astype(partition_ids.dtype)
        order = np.argsort(key_partitions, kind="stable")
        offsets = np.append(
            np.searchsorted(key_partitions, partition_ids, sorter=order), len(ids)
        )
        non_empty = np.flatnonzero(np.diff(offsets))
        offsets, ordered_ids = np.append(offsets[non_empty], len(ids)), ids.take(order)
        deltas = np.zeros(len(ids), np.int64)
        np.subtract(ordered_ids[1:], ordered_ids[:-1], deltas[1:])
        deltas[offsets[:-1]] = -1
        base_positions = np.flatnonzero(
            deltas.view(np.uint64) > np.iinfo(delta_dtype).max
        )
        deltas[base_positions] = 0
        columns = [
            split_bytes(values, bounds * values.itemsize).cast(pa.binary())
            for values, bounds in (
                (local_keys.astype(np.uint32, copy=False).take(order), offsets),
                (deltas.astype(delta_dtype), offsets),
                (ordered_ids[base_positions], np.searchsorted(base_positions, offsets)),
            )
        ]
        yield pa.record_batch(
            [band_index * parts + non_empty, *columns], ["part", "keys", "steps", "far"]
        )
