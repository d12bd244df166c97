"""Batched exact edit distance checks. Each NumPy step computes one DP column for all pairs.

An alignment with at most k edits stays within a band of k + 1 diagonals. The band is stored in bit
vectors that shift down one row per column (Hyyrö, 2003). The distance is tracked along the final
cell's diagonal, where it never decreases.

Most near-duplicates skip the DP because a greedy alignment already proves them within the limit.
"""

from itertools import cycle, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from kitsplit.llm.batches import sizes_to_offsets, expand_ranges, iter_slices
from kitsplit.llm.edit_distance import max_edit_distance, within_edit_distance

# Each word stores seven bytes of the band. The eighth is reserved for carries and shifted-out bits.
_WORD_BYTES = 7
_WORD_BITS = 8 * _WORD_BYTES
_WORD_MASK = np.array((1 << _WORD_BITS) - 1, np.uint64)
# Prebuilt shift amounts, so NumPy doesn't convert a Python int on every shift.
_BITS = [np.array(bits, np.uint64) for bits in range(64)]
_WORDS_PER_BATCH = 1 << 13
_COLUMNS_PER_BATCH = 32
_TABLE_BYTES = 1 << 24
# Smaller batches of similar-length pairs, and longer texts, are faster to check one pair at a time.
_SMALL_BATCH_PAIRS = 24
_LONG_TEXT_THRESHOLD = 8192
# Window size of the greedy alignment, in characters. After a mismatch, it searches the window for
# an anchor: a short substring taken `_MAX_SKIP` characters ahead in the other text.
_LOOKAHEAD = 64
_ANCHOR_LENGTH = 6
_MAX_SKIP = 20
_MAX_MISSES = 4
_ALIGNMENT_BATCH_SIZE = 1 << 14


class EditSimilarityChecker:
    """Checks which pairs of texts have an edit similarity of at least `min_similarity`."""

    def __init__(self, texts: pa.Array, min_similarity: float):
        self._texts = texts
        self._sizes = pc.utf8_length(texts).to_numpy().astype(np.int64)
        sizes, inverse = np.unique(self._sizes, return_inverse=True)
        limits = [max_edit_distance(size, min_similarity) for size in sizes.tolist()]
        self._limits = np.array(limits, np.int64)[inverse]
        is_short = self._sizes <= _LONG_TEXT_THRESHOLD
        self._starts = sizes_to_offsets((self._sizes + 1) * is_short)
        self._letters, self._alphabet = _encode_characters(texts.filter(is_short))

    def similar(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair of texts, given by index, meets the similarity threshold."""
        sizes, limits = self._sizes, self._limits
        longer = np.where(sizes[left] >= sizes[right], left, right)
        shorter = left + right - longer
        is_similar = np.zeros(len(longer), bool)
        pending = np.flatnonzero(sizes[longer] - sizes[shorter] <= limits[longer])
        short_pairs = pending[sizes[longer[pending]] <= _LONG_TEXT_THRESHOLD]
        for pairs in np.array_split(
            short_pairs, len(short_pairs) // _ALIGNMENT_BATCH_SIZE + 1
        ):
            is_similar[pairs] = self._aligned(longer[pairs], shorter[pairs])
        pending = pending[~is_similar[pending]]
        pending = pending[np.argsort((sizes[longer] * len(sizes) + longer)[pending])]
        lengths, start = sizes[longer[pending]], 0
        while start < len(pending):
            max_len = min(
                3 * lengths[start] // 2 + _COLUMNS_PER_BATCH, _LONG_TEXT_THRESHOLD
            )
            max_pairs = _WORDS_PER_BATCH // (
                limits[longer[pending[start]]] // _WORD_BITS + 1
            )
            end = max(
                start + 1,
                min(start + max_pairs, np.searchsorted(lengths, max_len, "right")),
            )
            pairs, start = pending[start:end], end
            is_similar[pairs] = self._check(longer[pairs], shorter[pairs])
        return is_similar

    def _aligned(self, longer: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        """Return whether a greedy alignment stays within the edit limit. False is inconclusive."""
        windows = sliding_window_view(self._letters, _LOOKAHEAD)
        text_ids = np.stack([longer, shorter])
        pos = self._starts[text_ids]
        remaining = self._sizes[text_ids]
        budget = self._limits[longer]
        is_similar = np.zeros(len(longer), bool)
        pairs = np.arange(len(longer))
        misses = np.zeros_like(pairs)
        while len(pairs):
            prefix_lengths = _common_prefix_lengths(windows[pos[0]], windows[pos[1]])
            steps = np.minimum(prefix_lengths, remaining.min(axis=0))
            pos, remaining = pos + steps, remaining - steps
            is_similar[pairs] = remaining.max(axis=0) <= budget

            mismatched = np.flatnonzero(prefix_lengths < _LOOKAHEAD)
            has_anchor, steps, edits = _find_anchors(*windows[pos[:, mismatched]])
            pos[:, mismatched] += steps
            remaining[:, mismatched] -= steps
            budget[mismatched] -= edits
            misses[mismatched] = np.where(has_anchor, 0, misses[mismatched] + 1)

            feasible = (remaining.min(axis=0) >= 0) & (
                np.abs(remaining[0] - remaining[1]) <= budget
            )
            active = np.flatnonzero(
                feasible & (misses < _MAX_MISSES) & ~is_similar[pairs]
            )
            state = (pairs, pos, remaining, budget, misses)
            pairs, pos, remaining, budget, misses = (
                arr.take(active, axis=-1) for arr in state
            )
        return is_similar

    def _check(self, longer: np.ndarray, shorter: np.ndarray) -> np.ndarray:
        if len(longer) < _SMALL_BATCH_PAIRS:
            texts = (self._texts.take(side).to_pylist() for side in (longer, shorter))
            return np.fromiter(
                map(within_edit_distance, *texts, self._limits[longer].tolist()), bool
            )
        is_similar = self._by_bands(longer, shorter)
        if is_similar is None:
            halves = map(
                self._check, np.array_split(longer, 2), np.array_split(shorter, 2)
            )
            return np.concatenate([*halves])
        return is_similar

    def _by_bands(self, longer: np.ndarray, shorter: np.ndarray) -> np.ndarray | None:
        """Check pairs with the banded DP. Return None if the bitmask table would be too large."""
        limits = self._limits[longer]
        num_cols = self._sizes[shorter]
        distances = self._sizes[longer] - num_cols
        slack = (limits - distances) // 2
        # The band starts at a byte-aligned offset above the main diagonal.
        band_offset = (slack + 7) // 8
        last_diagonal = 8 * band_offset + distances
        words = np.arange((last_diagonal + slack).max() // _WORD_BITS + 1)[:, None]
        text_ids, inverse = np.unique(longer, return_inverse=True)
        row_bytes = (
            (num_cols.max() + _COLUMNS_PER_BATCH) // 8 + _WORD_BYTES * len(words) + 2
        )
        if (
            table := self._letter_places(text_ids, band_offset.max(), row_bytes)
        ) is None:
            return None
        bitmasks, row_offsets = table
        window_size = _WORD_BYTES * len(words) + 1
        windows = np.ndarray(
            len(bitmasks) - window_size + 1, f"V{window_size}", bitmasks, strides=1
        )

        def prefix_mask(position: np.ndarray) -> np.ndarray:
            counts = np.clip(position - _WORD_BITS * words, 0, _WORD_BITS)
            return ((1 << counts) - 1).astype(np.uint64)

        vn = prefix_mask(8 * band_offset)
        vp = vn ^ _WORD_MASK
        diagonal_mask = prefix_mask(last_diagonal + 1) ^ prefix_mask(last_diagonal)
        is_similar = np.zeros(len(longer), bool)
        pairs = np.arange(len(longer))
        for start in range(0, num_cols.max() + 1, _COLUMNS_PER_BATCH):
            cols = np.arange(start, start + _COLUMNS_PER_BATCH)[:, None]
            pos = self._starts[shorter[pairs]] + np.minimum(cols, num_cols[pairs])
            rows = row_offsets.take(
                self._alphabet * inverse[pairs] + self._letters.take(pos)
            )
            match_bytes = windows[rows + (cols // 8 - band_offset[pairs])]
            shape = (len(cols), *vp.shape)
            strides = (window_size * len(pairs), _WORD_BYTES, window_size)
            match_masks = np.ndarray(shape, "<u8", match_bytes, strides=strides)
            scaled_counts = _advance_columns(match_masks, vp, vn, diagonal_mask)
            zero_deltas = (
                scaled_counts.sum(axis=0).astype(np.int64)
                >> last_diagonal[pairs] % _WORD_BITS
            )
            distances[pairs] += _COLUMNS_PER_BATCH - zero_deltas
            is_similar[pairs] = distances[pairs] <= limits[pairs]
            active = np.flatnonzero(
                is_similar[pairs] & (num_cols[pairs] > start + _COLUMNS_PER_BATCH)
            )
            if not len(active):
                break
            state = (pairs, vp, vn, diagonal_mask)
            pairs, vp, vn, diagonal_mask = (arr.take(active, axis=-1) for arr in state)
        return is_similar

    def _letter_places(
        self, text_ids: np.ndarray, padding: int, row_bytes: int
    ) -> tuple[np.ndarray, np.ndarray] | None:
        """Build a table with one position bitmask row per text and distinct character.

        Each row has `padding` zero bytes followed by `row_bytes` bytes. Characters absent from a
        text share an all-zero row. The end sentinel matches every position past the end of its
        text, so reading past the end adds no edits.

        Return the table and its row offsets, or None if they would be too large.
        """
        sizes = self._sizes[text_ids]
        stride = padding + row_bytes
        if 8 * max(len(text_ids) * self._alphabet, 4 * sizes.sum()) > _TABLE_BYTES:
            return None
        text_idx, pos = expand_ranges(np.zeros_like(sizes), sizes)
        keys = self._alphabet * text_idx + self._letters.take(
            self._starts[text_ids][text_idx] + pos
        )
        present = np.zeros(len(text_ids) * self._alphabet, bool)
        present[keys] = present[:: self._alphabet] = True
        row_offsets = np.cumsum(present) * present * stride + padding
        if row_offsets.max() > _TABLE_BYTES:
            return None
        bitmasks = np.zeros(row_offsets.max() + row_bytes, np.uint8)
        np.add.at(
            bitmasks,
            row_offsets.take(keys) + (pos >> 3),
            1 << (pos.astype(np.uint8) & 7),
        )
        past_end = np.packbits(
            np.arange(8 * row_bytes) >= sizes[:, None], axis=1, bitorder="little"
        )
        bitmasks[row_offsets[:: self._alphabet, None] + np.arange(row_bytes)] = past_end
        return bitmasks, row_offsets


def _common_prefix_lengths(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the common prefix length of each pair of rows."""
    differs = first != second
    pos = differs.argmax(axis=1)
    return np.where((pos > 0) | differs[:, 0], pos, first.shape[1])


def _find_anchors(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return, per pair of rows, an anchor flag, the step for each row and an edit upper bound."""
    num_offsets = _LOOKAHEAD - _ANCHOR_LENGTH + 1
    columns = first.T.copy()
    anchors = second[:, _MAX_SKIP : _MAX_SKIP + _ANCHOR_LENGTH].T.copy()
    matches = np.ones((num_offsets, len(first)), bool)
    for i, chars in enumerate(anchors):
        matches &= columns[i : i + num_offsets] == chars
    has_anchor = matches.any(axis=0)
    offsets = matches.argmax(axis=0)
    # Matching characters directly before the anchor cost nothing. All others count as edits.
    preceding = np.take_along_axis(
        first, offsets[:, None] - np.arange(1, _MAX_SKIP + 1), axis=1
    )
    num_matched = np.minimum(
        _common_prefix_lengths(preceding, second[:, _MAX_SKIP - 1 :: -1]), offsets
    )
    steps = np.where(
        has_anchor, [offsets, np.full_like(offsets, _MAX_SKIP)], _ANCHOR_LENGTH
    )
    return has_anchor, steps, steps.max(axis=0) - num_matched


def _advance_columns(
    match_masks: np.ndarray, vp: np.ndarray, vn: np.ndarray, diagonal_mask: np.ndarray
) -> np.ndarray:
    """Advance `vp` and `vn` in place by one DP column per entry of `match_masks`.

    In Hyyrö's notation, `vp` and `vn` mark positive and negative vertical deltas, `hp` positive
    horizontal deltas, and `d0` zero diagonal deltas.

    Return the number of zero diagonal deltas at each `diagonal_mask` bit, scaled by its value.
    """
    matches, d0, hp, d0_shifted, scratch, scaled_counts = np.zeros(
        (6, *vp.shape), np.uint64
    )
    adjacent_words = list(pairwise(d0))
    carry = scratch[0]
    high_words = d0[1:]
    shift_carry = scratch[1:]
    low_words = d0_shifted[:-1]
    for match_mask, offset in zip(match_masks, cycle(_BITS[:8])):
        matches[...] = match_mask
        matches >>= offset
        np.bitwise_and(matches, vp, d0)
        d0 += vp
        for low, high in adjacent_words:
            high += np.right_shift(low, _BITS[_WORD_BITS], carry)
        d0 ^= vp
        d0 |= matches
        d0 |= vn
        d0 &= _WORD_MASK
        scaled_counts += np.bitwise_and(d0, diagonal_mask, scratch)
        np.invert(np.bitwise_or(d0, vp, hp), hp)
        hp |= vn
        np.right_shift(d0, _BITS[1], d0_shifted)
        low_words |= np.left_shift(high_words, _BITS[_WORD_BITS - 1], shift_carry)
        np.bitwise_and(d0_shifted, hp, vn)
        hp |= d0_shifted
        vp &= d0
        vp |= np.invert(hp, hp)
    return scaled_counts


def _encode_characters(texts: pa.Array) -> tuple[np.ndarray, int]:
    """Dictionary-encode all characters and return the codes and the alphabet size.

    Each text ends with the sentinel 0. Extra sentinels pad the output so that the last characters
    have a full lookahead window.
    """
    lookup = np.zeros(0x110000, np.int32)
    count = 1
    chunks = []
    for rows in iter_slices(texts):
        joined = "".join(f"{text} " for text in texts[rows].to_pylist())
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.int32)
        codes = lookup.take(code_points, mode="wrap")
        unseen = np.flatnonzero(codes == 0)
        new_chars = np.flatnonzero(np.bincount(code_points[unseen]))
        lookup[new_chars], count = np.arange(
            count, count + len(new_chars)
        ), count + len(new_chars)
        codes[unseen] = lookup[code_points[unseen]]
        codes = codes.astype(np.min_scalar_type(count))
        codes[np.cumsum(pc.utf8_length(texts[rows]).to_numpy() + 1) - 1] = 0
        chunks.append(codes)
    return np.concatenate([*chunks, np.zeros(_LOOKAHEAD, np.uint8)]), count
