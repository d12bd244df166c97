"""SimHash near-duplicate detection, using a byte-position inverted index and a count filter.

Fingerprints within Hamming distance d have the same byte at 8 - d or more of their 8 positions.
The index has a posting list per position and byte value. Matching bytes are counted for each
candidate pair in a list, and pairs that reach that minimum are verified by exact Hamming distance.

A single byte's posting list holds 1/256 of the corpus, far too much to self-join, so lists are
intersected first. The first k matching positions of a similar pair lie among the first k + d, so
few intersections are needed and no pair is missed. Fingerprints are deduplicated before indexing.
"""

from collections.abc import Iterable
from itertools import chain, combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, coalesce, col, expr, map_from_arrays

from kitsplit.llm.batches import map_slices
from kitsplit.llm.columns import apply_copy_counts, document_key, text_or_empty
from kitsplit.llm.hamming import (
    POSTING_LIST_KEY,
    majority_bits,
    mask_array,
    bits_to_mask,
    meet,
    build_postings,
)
from kitsplit.operators.graphs import min_component_labels
from kitsplit.operators.pairs import find_skewed_keys
from kitsplit.operators.skew import MaterializedTable
from kitsplit.sources.scratch import materialize, materialize_with_count

_FINGERPRINT_BYTES = 8
_HASH_SEED = 42


def simhash(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit fingerprint: the bits set in over half of its shingles' XXH64 hashes.

    A to Z are lowercased, and words are split on ASCII whitespace. Repeated shingles count each
    time. A text shorter than a shingle is one shingle. A null text or one without words gives 0.
    """
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")

    def hash_slice(texts: pa.Array) -> pa.Array:
        shingles, counts = [], []
        for text in texts.cast(pa.large_binary()).to_pylist():
            words = text.lower().split()
            width = min(shingle_words, len(words))
            shingles.append(
                zip(*[islice(words, offset, None) for offset in range(width)])
            )
            counts.append(len(words) - width + 1 if words else 0)
        joined = map(b" ".join, chain.from_iterable(shingles))
        hashes = map(xxhash.xxh64_intdigest, joined, repeat(_HASH_SEED))
        return pa.array(
            majority_bits(np.fromiter(hashes, np.uint64, sum(counts)), np.array(counts))
        )

    @arrow_udf("long")
    def simhash_texts(texts: pa.Array) -> pa.Array:
        return map_slices(hash_slice, texts)

    return simhash_texts(text_or_empty(text))


def simhash_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the minimum reachable id).

    Documents are linked if the fingerprints of their `text` differ in at most `max_distance` bits.
    Null and empty texts have fingerprint 0 and link like any other. Rows with a null or duplicate
    id are each grouped by their own text; `component_id` is null if no member has an id. Other
    columns are ignored, and empty input gives empty output.
    """
    return _assign_canonical_keys(docs, shingle_words, max_distance).selectExpr(
        "doc.doc_id", "fingerprint", "keeper.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row with the minimum id per `simhash_groups` group, with all its columns."""
    copy_counts = (
        _assign_canonical_keys(docs, shingle_words, max_distance)
        .groupBy("doc")
        .agg(F.count("*").alias("rows"), expr("max(int(doc = keeper)) AS copies"))
    )
    return apply_copy_counts(docs, document_key(), copy_counts)


def find_similar_fingerprints(
    fingerprints: DataFrame, approx_count: int, max_distance: int
) -> DataFrame:
    """Return each pair `src` < `dst` of distinct `fingerprint` values within `max_distance` bits, once.

    `approx_count`, the estimated number of fingerprints, determines how many posting lists are
    intersected but does not affect the result.
    """
    if not 0 <= max_distance < _FINGERPRINT_BYTES:
        raise ValueError(
            f"max_distance must be from 0 to {_FINGERPRINT_BYTES - 1} for a byte to be shared"
        )
    min_shared_bytes = _FINGERPRINT_BYTES - max_distance
    shared_bytes_sql = " + ".join(
        f"int((src ^ dst) & {_byte_mask([i])}L = 0)" for i in range(_FINGERPRINT_BYTES)
    )
    predicate = f"{shared_bytes_sql} >= {min_shared_bytes} AND bit_count(src ^ dst) <= {max_distance}"

    # With enough bytes to distinguish `approx_count` values, unrelated fingerprints rarely collide.
    depth = min(approx_count.bit_length() // 8 + 1, min_shared_bytes)
    prefixes = list(combinations(range(depth + max_distance), depth))
    masks = [_byte_mask(positions) for positions in prefixes]
    postings = build_postings(fingerprints, mask_array(masks))
    skewed_keys = MaterializedTable(find_skewed_keys(postings, POSTING_LIST_KEY))
    if not skewed_keys.count:
        return meet(postings, masks, predicate)

    # Near duplicates cause skew. Intersecting on `min_shared_bytes` caps a list at 256 ** d entries.
    full_positions = list(combinations(range(_FINGERPRINT_BYTES), min_shared_bytes))
    extensions = [
        mask_array(
            _byte_mask(positions)
            for positions in full_positions
            if positions[:depth] == prefix
        )
        for prefix in prefixes
    ]
    extensions_by_mask = map_from_arrays(mask_array(masks), array(*extensions))
    non_skewed, skewed = (
        skewed_keys.attach(postings, POSTING_LIST_KEY, how, spread_by=["fingerprint"])
        for how in ("anti", "semi")
    )
    refined = materialize(build_postings(skewed, extensions_by_mask[col("mask")]))
    return meet(non_skewed, masks, predicate).union(
        meet(refined, [*map(_byte_mask, full_positions)], predicate)
    )


def _byte_mask(positions: Iterable[int]) -> int:
    return bits_to_mask(
        8 * position + bit for position in positions for bit in range(8)
    )


def _assign_canonical_keys(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `doc` key, its `fingerprint`, and its group's minimum key as `keeper`."""
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprinted = materialize(docs.select(document_key().alias("doc"), fingerprint))
    distinct, count = materialize_with_count(
        fingerprinted.groupBy("fingerprint").agg(
            F.min("doc").alias("first"), F.count("*").alias("rows")
        )
    )
    edges = find_similar_fingerprints(distinct, count, max_distance)
    components = min_component_labels(
        edges, distinct.selectExpr("fingerprint AS node", "first AS label")
    )
    canonical_keys = MaterializedTable(
        distinct.filter("rows > 1")
        .select("fingerprint", "first")
        .union(components)
        .groupBy("fingerprint")
        .agg(F.min("first").alias("keeper"))
    )
    joined = canonical_keys.attach(
        fingerprinted, ["fingerprint"], "left", spread_by=["doc"]
    )
    return joined.withColumn("keeper", coalesce("keeper", "doc"))
