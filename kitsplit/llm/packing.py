"""Pack arrays of small integers or strings into a single compressed binary value.

A Spark row costs about 20 bytes in a shuffle, several times the size of a word. A packed word code
takes less than two bytes.
"""

import numpy as np
import pyarrow as pa
import zstandard

from kitsplit.llm.batches import (
    as_byte_array,
    split_bytes,
    sizes_to_offsets,
    value_lengths,
)

# Marks a number of at least this value. The excess is stored in the following streams.
_CONTINUATION_BYTE = 255
_LENGTH_BYTES = 4


def pack_numbers(numbers: np.ndarray) -> bytes:
    """Encode and compress integers from 0 to 2**32 - 1. Smaller values take fewer bytes."""
    numbers = numbers.astype("<u4")
    byte_planes = (
        (numbers[numbers >= _CONTINUATION_BYTE] - _CONTINUATION_BYTE)
        .view(np.uint8)
        .reshape(-1, 4)
        .T
    )
    streams = [np.minimum(numbers, _CONTINUATION_BYTE).astype(np.uint8), *byte_planes]
    return _join_length_prefixed([_compress(stream) for stream in streams])


def unpack_numbers(packed: bytes) -> np.ndarray:
    """Decode the output of `pack_numbers`."""
    first_bytes, *byte_planes = map(_decompress, _split_length_prefixed(packed))
    numbers = first_bytes.astype(np.uint32)
    numbers[first_bytes == _CONTINUATION_BYTE] += (
        np.stack(byte_planes, axis=1).view("<u4").ravel()
    )
    return numbers


def pack_strings(strings: pa.Array) -> bytes:
    """Encode and compress an array of non-null byte strings."""
    return _join_length_prefixed(
        [pack_numbers(value_lengths(strings)), _compress(as_byte_array(strings))]
    )


def unpack_strings(packed: bytes) -> pa.Array:
    """Decode the output of `pack_strings`."""
    sizes, data = _split_length_prefixed(packed)
    return split_bytes(_decompress(data), sizes_to_offsets(unpack_numbers(sizes)))


def pack_lists(lists: pa.Array) -> bytes:
    """Encode and compress an array of integer lists. Nulls are not supported."""
    return _join_length_prefixed(
        [pack_numbers(value_lengths(lists)), pack_numbers(lists.flatten().to_numpy())]
    )


def unpack_lists(packed: bytes) -> pa.Array:
    """Decode the output of `pack_lists`. Values must fit in a signed 32-bit integer."""
    sizes, numbers = map(unpack_numbers, _split_length_prefixed(packed))
    return pa.ListArray.from_arrays(sizes_to_offsets(sizes), numbers.astype(np.int32))


def _compress(data: np.ndarray) -> bytes:
    return zstandard.compress(data.tobytes(), 1) if len(data) else b""


def _decompress(squeezed: bytes) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(squeezed) if squeezed else b"", np.uint8)


def _join_length_prefixed(parts: list[bytes]) -> bytes:
    return b"".join(len(part).to_bytes(_LENGTH_BYTES) + part for part in parts)


def _split_length_prefixed(data: bytes) -> list[bytes]:
    parts, end = [], 0
    while end < len(data):
        start = end + _LENGTH_BYTES
        end = start + int.from_bytes(data[end:start])
        parts.append(data[start:end])
    return parts
