"""Exact Levenshtein threshold check. On long texts, the runtime scales with the distance."""

from itertools import zip_longest

import numpy as np

# Diagonals advance in vectorised steps while more than this many still match, then one at a time.
_FEW_DIAGONALS_THRESHOLD = 2
# Up to this length, even the widest band of the DP matrix is cheap to store in one integer.
_SHORT_TEXT = 8192
# Diagonal transition is faster when there is at most one edit per this many characters.
_LETTERS_PER_EDIT = 512
_COLUMNS_PER_MOVE = 256


def max_edit_distance(length: int, min_similarity: float) -> int:
    """Return the largest distance that meets `min_similarity`, given the longer text's length."""
    return int(round((1 - min_similarity) * length, 6))


def within_edit_distance(first: str, second: str, limit: int) -> bool:
    """Return whether the Levenshtein distance between two texts is at most `limit`."""
    if abs(len(first) - len(second)) > limit:
        return False
    if _word_edit_upper_bound(first, second) <= limit:
        return True
    shorter, longer = sorted(_strip_common_affixes(first, second), key=len)
    if len(longer) <= limit:
        return True
    trial_limit = limit
    if len(longer) > _SHORT_TEXT:
        trial_limit = min(limit, len(longer) // _LETTERS_PER_EDIT)
        if _ukkonen_within_limit(longer, shorter, trial_limit):
            return True
        if trial_limit == limit:
            return False
    while 0 < (trial_limit := 4 * trial_limit) < limit:
        if _myers_within_limit(longer, shorter, trial_limit):
            return True
    return _myers_within_limit(longer, shorter, limit)


def _strip_common_affixes(first: str, second: str) -> tuple[str, str]:
    """Strip the common prefix and suffix, which does not change the edit distance."""
    a, b = (
        np.frombuffer(text.encode("utf-32-le"), np.int32) for text in (first, second)
    )
    prefix_len = _common_prefix_length(a, b)
    suffix_len = _common_prefix_length(a[prefix_len:][::-1], b[prefix_len:][::-1])
    return (
        first[prefix_len : len(first) - suffix_len],
        second[prefix_len : len(second) - suffix_len],
    )


def _myers_within_limit(longer: str, shorter: str, limit: int) -> bool:
    """Check the distance against `limit` with the bit-parallel algorithm (Myers, 1999).

    The distance is tracked along the final cell's diagonal, where it never decreases. The bit
    vectors cover only rows `top` to `bottom`, which contain every alignment within the limit.
    `vp` and `vn` mark positive and negative vertical deltas, `hp` positive horizontal deltas,
    and `d0` zero diagonal deltas.
    """
    distance = len_diff = len(longer) - len(shorter)
    if distance > limit:
        return False
    slack, bitmasks = (limit - len_diff) // 2, {}
    top = bottom = vp = vn = 0
    for start in range(0, len(shorter), _COLUMNS_PER_MOVE):
        shift = max(start - slack, 0) - top
        top += shift
        bitmasks = {
            char: shifted
            for char, bits in bitmasks.items()
            if (shifted := bits >> shift)
        }
        overlap = bottom - top
        new_chars = longer[bottom : start + _COLUMNS_PER_MOVE + len_diff + slack]
        for pos, char in enumerate(new_chars, overlap):
            bitmasks[char] = bitmasks.get(char, 0) | 1 << pos
        bottom += len(new_chars)
        band_mask = (1 << bottom - top) - 1
        vp = vp >> shift | band_mask >> overlap << overlap
        vn = vn >> shift
        for row, char in enumerate(
            shorter[start : start + _COLUMNS_PER_MOVE], start + len_diff - top
        ):
            matches = bitmasks.get(char, 0)
            d0 = (((matches & vp) + vp) ^ vp) | matches | vn
            if not d0 >> row & 1:
                distance += 1
                if distance > limit:
                    return False
            hp = (vn | (band_mask ^ (d0 | vp))) << 1 | 1
            vp = ((d0 & vp) << 1 | (band_mask ^ (d0 | hp))) & band_mask
            vn = hp & d0 & band_mask
    return True


def _ukkonen_within_limit(first: str, second: str, limit: int) -> bool:
    """Check the distance against `limit` with the diagonal transition algorithm (Ukkonen, 1985).

    For each edit count, track the furthest position in `first` reached on each DP diagonal.
    """
    a, b = (
        np.frombuffer(text.encode("utf-32-le"), np.int32) for text in (first, second)
    )
    suffix_len = _common_prefix_length(a[::-1], b[::-1])
    num_rows = len(a) - suffix_len
    num_cols = len(b) - suffix_len
    # Distinct sentinels stop every diagonal at the edge of the DP matrix.
    a = np.append(a[:num_rows], -1)
    b = np.append(b[:num_cols], -2)

    diagonals = np.zeros(1, np.int64)
    furthest = np.zeros(1, np.int64)
    for edits in range(limit + 1):
        _advance_diagonals(a, b, diagonals, furthest)
        if (
            edits
            + np.maximum(num_rows - furthest, num_cols - furthest - diagonals).min()
            <= limit
        ):
            return True
        previous = np.concatenate([[-1, -1], furthest, [-1, -1]])
        furthest = np.maximum(
            previous[:-2], np.maximum(previous[1:-1], previous[2:]) + 1
        )
        diagonals = np.arange(diagonals[0] - 1, diagonals[-1] + 2)
        in_bounds = (diagonals >= -num_rows) & (diagonals <= num_cols)
        diagonals = diagonals[in_bounds]
        furthest = np.minimum(
            furthest[in_bounds], np.minimum(num_rows, num_cols - diagonals)
        )
    return False


def _word_edit_upper_bound(first: str, second: str) -> int:
    """Return a cheap upper bound on the distance: the cost of replacing each mismatched word."""
    pairs = zip_longest(first.split(" "), second.split(" "), fillvalue="")
    replacement_cost = sum(max(len(a), len(b)) for a, b in pairs if a != b)
    return replacement_cost + abs(first.count(" ") - second.count(" "))


def _advance_diagonals(
    a: np.ndarray, b: np.ndarray, diagonals: np.ndarray, furthest: np.ndarray
) -> None:
    """Advance `furthest` in place past the matching characters on each diagonal."""
    active = np.flatnonzero(a[furthest] == b[furthest + diagonals])
    while len(active) > _FEW_DIAGONALS_THRESHOLD:
        furthest[active] += 1
        active = active[a[furthest[active]] == b[furthest[active] + diagonals[active]]]
    for i in active:
        furthest[i] += _common_prefix_length(
            a[furthest[i] :], b[furthest[i] + diagonals[i] :]
        )


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
    """Return the common prefix length, scanning in chunks that double in size."""
    start, length = 0, min(len(a), len(b))
    while start < length:
        end = min(2 * start + 512, length)
        differs = a[start:end] != b[start:end]
        if differs[pos := int(differs.argmax())]:
            return start + pos
        start = end
    return length
