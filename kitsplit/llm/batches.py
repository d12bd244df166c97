"""Helpers for the Arrow batches that tasks work on."""

import gc
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Working arrays are many times the size of their text. At this size they stay in the CPU's cache.
SLICE_SIZE = 1 << 18
_CACHE_LINE_BYTES = 64
# An interpreter may start with a few frozen objects. NumPy and Arrow alone bring more than these.
_GC_FREEZE_THRESHOLD = 10_000


def value_lengths(values: pa.Array) -> np.ndarray:
    """The bytes of each text, or the elements of each list; 0 for null."""
    is_list = pa.types.is_list(values.type) or pa.types.is_large_list(values.type)
    sizes = pc.list_value_length(values) if is_list else pc.binary_length(values)
    return sizes.fill_null(0).to_numpy().astype(np.int64)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where consecutive runs of these sizes begin, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each number in the ranges of these starts and sizes: its range, and the number."""
    owners = np.repeat(np.arange(len(sizes)), sizes)
    return owners, np.arange(len(owners)) + np.repeat(
        starts - sizes_to_offsets(sizes)[:-1], sizes
    )


def distinct_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The distinct pairs of positions in order, as a row of left and a row of right ones."""
    codes = np.sort(left.astype(np.int64) << 32 | right)
    codes = codes[np.diff(codes, prepend=-1) > 0]
    return np.stack([codes >> 32, codes & 0xFFFFFFFF])


def slices_by_size(sizes: np.ndarray, size: int) -> Iterator[slice]:
    """Consecutive runs of rows with these sizes, none larger than `size` plus its first row."""
    cuts = np.flatnonzero(np.diff(np.cumsum(sizes) // size)) + 1
    return (
        slice(start, end) for start, end in pairwise([0, *cuts.tolist(), len(sizes)])
    )


def iter_slices(values: pa.Array, size: int = SLICE_SIZE) -> Iterator[slice]:
    """Consecutive runs of rows, none larger than `size` plus its first row."""
    return slices_by_size(value_lengths(values), size)


def map_slices(
    work: Callable[[pa.Array], pa.Array], values: pa.Array, size: int = SLICE_SIZE
) -> pa.Array:
    """Apply a row-wise function a slice at a time, which bounds the memory it needs."""
    return pa.concat_arrays([work(values[rows]) for rows in iter_slices(values, size)])


def release_memory() -> None:
    """Hand freed memory back. A Python worker outlives its task, and would otherwise keep it."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def freeze_gc_once() -> None:
    """Once per process, exempt what is alive now, mostly modules, from the search for cycles.

    A Python worker makes that search after every task, and it can take longer than the task.
    """
    if gc.get_freeze_count() < _GC_FREEZE_THRESHOLD:
        gc.collect()
        gc.freeze()


def aligned_copy(values: np.ndarray, dtype: type) -> np.ndarray:
    """The values cast to `dtype`, from the start of a cache line, so no vector load spans two."""
    size = len(values) * np.dtype(dtype).itemsize
    room = np.empty(size + _CACHE_LINE_BYTES, np.uint8)
    copy = room[-room.ctypes.data % _CACHE_LINE_BYTES :][:size].view(dtype)
    copy[:] = values
    return copy


def as_byte_array(texts: pa.Array) -> np.ndarray:
    """The bytes of all texts, one after the other, without copying them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    first, last = np.frombuffer(offsets, np.int64)[
        [texts.offset, texts.offset + len(texts)]
    ]
    return np.frombuffer(data or b"", np.uint8)[first:last]


def split_bytes(data: np.ndarray | bytes, offsets: np.ndarray) -> pa.Array:
    """The byte strings between consecutive offsets, without copying them."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def byte_ngrams(data: np.ndarray, width: int) -> np.ndarray:
    """Every run of `width` bytes, at most 8, as a number whose low byte is the run's last."""
    count = max(len(data) - width + 1, 0)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    words = np.ndarray(count, ">u8", padded, strides=1)
    return words >> np.uint64(64 - 8 * width)
