"""Document fingerprints that ignore paragraph order and support incremental updates.

Each paragraph is hashed to a wide vector, and a fingerprint is the sum of these vectors modulo
powers of two (Bellare and Micciancio, 1997). Inserting or deleting a paragraph adds or subtracts
its vector, so updates do not need the full document. A paragraph is a non-empty line, with no
normalisation; duplicates are counted.

A vector has two kinds of lanes:

- 32 uniform lanes modulo 2**32 determine equality. They guard against accidental collisions, but
  are not sized to resist collision attacks.
- 192 lanes of +1 or -1 modulo 2**16 preserve the angle between two multisets of paragraphs, which
  `likeness` uses to estimate cosine similarity.

The functions return column expressions, so empty input, duplicate rows and column names need no
special handling.
"""

import hashlib
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from kitsplit.llm.batches import as_byte_array, split_bytes
from kitsplit.llm.columns import text_or_empty

_UNIFORM_LANES = 32
_SIGN_LANES = 192
_LAYOUT = np.dtype([("uniform", "<u4", _UNIFORM_LANES), ("signs", "<i2", _SIGN_LANES)])
_DIGEST = np.dtype(
    [("uniform", "<u4", _UNIFORM_LANES), ("signs", "u1", _SIGN_LANES // 8)]
)
_PARAGRAPHS_PER_BATCH = 4096


def fingerprint(text: Column | str) -> Column:
    """Compute the 512-byte fingerprint of a text of any length. Null or empty text gives zeros."""

    @arrow_udf("binary")
    def fingerprint_texts(texts: pa.Array) -> pa.Array:
        return _to_binary(_sum_paragraph_hashes(texts))

    return fingerprint_texts(text_or_empty(text))


def updated(
    old_fingerprint: Column | str, inserted: Column | str, deleted: Column | str
) -> Column:
    """Update a fingerprint by adding the paragraphs in `inserted` and removing those in `deleted`.

    Null means no paragraphs in all three arguments. Deleting a paragraph that was never present is
    not detected; inserting it later cancels the deletion.
    """

    @arrow_udf("binary")
    def update_fingerprints(
        fingerprints: pa.Array, added: pa.Array, removed: pa.Array
    ) -> pa.Array:
        sums = _expand_to_lanes(fingerprints).copy()
        added_sums = _sum_paragraph_hashes(added)
        removed_sums = _sum_paragraph_hashes(removed)
        for field in _LAYOUT.names:
            sums[field] += added_sums[field] - removed_sums[field]
        return _to_binary(sums)

    return update_fingerprints(
        old_fingerprint, text_or_empty(inserted), text_or_empty(deleted)
    )


def likeness(first: Column | str, second: Column | str) -> Column:
    """Estimate the paragraph similarity of two fingerprints, from 0 to 1.

    The result approximates the cosine similarity of the texts' paragraph counts, with a standard
    error of at most 0.073, provided no paragraph occurs more than 32,767 times. Equal fingerprints
    score exactly 1. A null fingerprint represents empty text, which scores 0 against any other text.
    """

    @arrow_udf("double")
    def compare_fingerprints(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(_similarity(_expand_to_lanes(left), _expand_to_lanes(right)))

    return compare_fingerprints(first, second)


def compare(first: Column | str, second: Column | str) -> Column:
    """Compute two texts' fingerprints (`first`, `second`) and their `likeness` in a single UDF."""

    @arrow_udf("first binary, second binary, likeness double")
    def compare_texts(left_texts: pa.Array, right_texts: pa.Array) -> pa.Array:
        left = _sum_paragraph_hashes(left_texts)
        right = _sum_paragraph_hashes(right_texts)
        fields = [_to_binary(left), _to_binary(right), _similarity(left, right)]
        return pa.StructArray.from_arrays(fields, ["first", "second", "likeness"])

    return compare_texts(text_or_empty(first), text_or_empty(second))


def _similarity(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    a = left["signs"].astype(float)
    b = right["signs"].astype(float)
    norms = np.sqrt(np.vecdot(a, a) * np.vecdot(b, b))
    cosines = np.clip(np.vecdot(a, b) / np.maximum(norms, 1), 0, 1)
    return np.where(left == right, 1.0, cosines)


def _sum_paragraph_hashes(texts: pa.Array) -> np.ndarray:
    sums = np.zeros(len(texts), _LAYOUT)
    for text, uniform, signs in zip(
        texts.cast(pa.large_binary()), sums["uniform"], sums["signs"]
    ):
        for paragraphs in batched(
            filter(None, text.as_py().split(b"\n")), _PARAGRAPHS_PER_BATCH
        ):
            hashes = [
                hashlib.shake_128(paragraph).digest(_DIGEST.itemsize)
                for paragraph in paragraphs
            ]
            digests = np.frombuffer(b"".join(hashes), _DIGEST)
            uniform += digests["uniform"].sum(axis=0, dtype=np.uint32)
            positive_counts = np.unpackbits(digests["signs"], axis=1).sum(
                axis=0, dtype=np.int16
            )
            signs += 2 * positive_counts - len(paragraphs)
    return sums


def _expand_to_lanes(fingerprints: pa.Array) -> np.ndarray:
    filled = fingerprints.cast(pa.binary(_LAYOUT.itemsize)).fill_null(
        bytes(_LAYOUT.itemsize)
    )
    return as_byte_array(filled).view(_LAYOUT)


def _to_binary(sums: np.ndarray) -> pa.Array:
    offsets = np.arange(len(sums) + 1) * _LAYOUT.itemsize
    return split_bytes(sums.tobytes(), offsets).cast(pa.binary())
