"""Byte-level prediction by partial matching (PPM) with static counts (method C, with exclusion).

A byte is coded in the longest context in which it was observed. Each longer context that is known
but lacks the byte first codes an escape, whose count is that context's number of distinct bytes.
Bytes excluded by an escape do not count in the next shorter context. Below the empty context, the
model falls back to a uniform distribution over the remaining bytes.

An *n-gram* is a context and its next byte, packed into one integer with that byte least significant.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kitsplit.llm.batches import (
    byte_ngrams,
    as_byte_array,
    sizes_to_offsets,
    value_lengths,
    iter_slices,
)

MAX_ORDER = 6
# This byte never occurs in UTF-8. It pads the context of a text's first bytes and is not coded.
_START_BYTE = 0xFF
_WINDOW_BYTES = 1 << 20

# A context tree holds one set of sorted arrays per context length, starting at 0.
ContextTree = list[dict[str, np.ndarray]]


def count_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield partial counts of the n-grams with `order` bytes of context."""
    for _, _, ngrams in _iter_ngram_windows(texts, order):
        yield np.unique(ngrams[ngrams & 0xFF != _START_BYTE], return_counts=True)


def build_tree(ngram_counts: Sequence[tuple[np.ndarray, np.ndarray]]) -> ContextTree:
    """Build a context tree from the sorted n-grams and their counts at each context length."""
    tree = []
    for order, (ngrams, counts) in enumerate(ngram_counts):
        contexts, starts, escapes = np.unique(
            ngrams >> 8, return_index=True, return_counts=True
        )
        if tree:
            suffix_indices, _ = _search_sorted(
                tree[-1]["grams"], ngrams & _low_bytes_mask(order)
            )
            lower_order_counts = tree[-1]["counts"][suffix_indices]
        else:
            lower_order_counts = np.ones_like(counts)
        tree.append(
            {
                "grams": ngrams,
                "counts": counts,
                "contexts": contexts,
                "escapes": escapes,
                "totals": np.add.reduceat(counts, starts) + escapes,
                "ruled_out": np.add.reduceat(lower_order_counts, starts),
            }
        )
    return tree


def compute_code_lengths(trees: Sequence[ContextTree], texts: pa.Array) -> np.ndarray:
    """Return the total code length in bits of each text (row) under each tree (column)."""
    bits = np.zeros((len(texts), len(trees)))
    for rows, starts, ngrams in _iter_ngram_windows(texts, len(trees[0]) - 1):
        encoded = pc.dictionary_encode(pa.array(ngrams))
        distinct, rank = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
        indices = rank.take(encoded.indices.to_numpy())
        for column, tree in enumerate(trees):
            bits[rows, column] += np.add.reduceat(
                _compute_ngram_bits(tree, distinct).take(indices), starts
            )
    return bits


def _compute_ngram_bits(tree: ContextTree, ngrams: np.ndarray) -> np.ndarray:
    bits = np.zeros(len(ngrams))
    pending = np.flatnonzero(ngrams & 0xFF != _START_BYTE)
    excluded = np.zeros(len(pending), np.int64)
    for order, level in reversed(list(enumerate(tree))):
        suffixes = ngrams[pending] & _low_bytes_mask(order + 1)
        context_indices, has_context = _search_sorted(level["contexts"], suffixes >> 8)
        ngram_indices, has_ngram = _search_sorted(level["grams"], suffixes)
        count = np.where(
            has_ngram, level["counts"][ngram_indices], level["escapes"][context_indices]
        )
        bits[pending] += np.where(
            has_context,
            np.log2((level["totals"][context_indices] - excluded) / count),
            0,
        )
        pending = pending[~has_ngram]
        excluded = (has_context * level["ruled_out"][context_indices])[~has_ngram]
    bits[pending] += np.log2(256 - excluded)
    return bits


def _iter_ngram_windows(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield all n-grams in bounded windows, as (row indices, row offsets in the window, n-grams)."""
    prefix, separator = (
        pa.scalar(bytes([_START_BYTE] * size), pa.large_binary())
        for size in (order + 1, 0)
    )
    for row_slice in iter_slices(texts, _WINDOW_BYTES):
        padded = pc.binary_join_element_wise(
            prefix, texts[row_slice].cast(pa.large_binary()), separator
        )
        data = as_byte_array(padded)
        offsets = sizes_to_offsets(value_lengths(padded))
        for start in range(0, len(data) - order, 2 * _WINDOW_BYTES):
            ngrams = byte_ngrams(
                data[start : start + 2 * _WINDOW_BYTES + order], order + 1
            )
            window_rows = np.flatnonzero(
                (offsets[1:] > start) & (offsets[:-1] < start + len(ngrams))
            )
            yield row_slice.start + window_rows, np.maximum(
                offsets[window_rows] - start, 0
            ), ngrams.view(np.int64)


def _search_sorted(
    sorted_array: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each value's index in a sorted array, and a mask of the values that were found."""
    indices = np.minimum(np.searchsorted(sorted_array, values), len(sorted_array) - 1)
    return indices, sorted_array[indices] == values


def _low_bytes_mask(num_bytes: int) -> int:
    return (1 << 8 * num_bytes) - 1
