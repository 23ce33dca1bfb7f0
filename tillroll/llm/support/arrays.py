"""Vectorized helpers for task-local processing.

A ragged array is a flat NumPy array of items plus ``offsets``: segment ``i`` runs from ``offsets[i]`` to
``offsets[i + 1]``. Arrow uses the same layout for binary columns, so conversion does not copy the items.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import zstandard
from numpy.typing import DTypeLike

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def flatten(
    values: pa.Array | pa.ChunkedArray, dtype: DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the items and offsets of a string or binary column. The column must not contain nulls."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not len(values):
        return np.empty(0, dtype), np.zeros(1, np.int64)
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    items = np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]].view(
        dtype
    )
    return items, (offsets - offsets[0]) // items.itemsize


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow binary array. Inverse of ``flatten``."""
    offsets_buffer = pa.array(offsets * items.itemsize).cast(pa.int32()).buffers()[1]
    data_buffer = pa.py_buffer(np.ascontiguousarray(items).view(np.uint8))
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, data_buffer]
    )


def to_list_array(items: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Convert a ragged array to an Arrow list array."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each item."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def segment_sums(items: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each segment."""
    return np.diff(lengths_to_offsets(items)[offsets])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that differ from their predecessor. The first entry is always true."""
    is_start = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=is_start[1:])
    return is_start


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans. The input must be sorted by start."""
    max_ends = np.maximum.accumulate(ends)
    is_start = np.ones(len(starts), bool)
    is_start[1:] = starts[1:] > max_ends[:-1]
    return starts[is_start], max_ends[np.roll(is_start, -1)]


def slices_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices, each with a total weight below ``limit`` when its last item is excluded."""
    starts = np.flatnonzero(run_start_mask(lengths_to_offsets(weights)[:-1] // limit))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(weights)])
    )


def sort_with_positions(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort non-negative integer keys and return them with their original positions.

    When a key and its position fit in one 64-bit word, a plain sort replaces the much slower argsort.
    """
    position_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + position_bits > 63:
        positions = np.argsort(keys)
        return keys[positions], positions
    packed = np.left_shift(keys, position_bits, dtype=np.int64, casting="unsafe")
    positions = np.arange(len(keys))
    packed |= positions
    packed.sort()
    np.bitwise_and(packed, (1 << position_bits) - 1, out=positions)
    packed >>= position_bits
    return packed.astype(keys.dtype, copy=False), positions


def dense_ranks(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values of non-negative integer keys, and each key's zero-based dense rank."""
    sorted_keys, positions = sort_with_positions(keys)
    is_start = run_start_mask(sorted_keys)
    ranks = np.empty(len(keys), np.int32)
    ranks[positions] = np.cumsum(is_start, dtype=np.int32) - 1
    return sorted_keys.compress(is_start), ranks


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer, to 64-bit words."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def machine_words(data: np.ndarray, dtype: DTypeLike) -> np.ndarray:
    """Return the machine word starting at each byte offset, zero-padded past the end of the data."""
    return np.ndarray(
        len(data), dtype, np.concatenate([data, np.zeros(8, np.uint8)]), strides=(1,)
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of the bytes in each span."""
    lane_counts = (lengths + 7) >> 3
    lane_offsets = concat_ranges(0, lane_counts) << 3
    remaining = np.repeat(lengths, lane_counts) - lane_offsets
    lanes = (
        machine_words(data, "<u8")[np.repeat(starts, lane_counts) + lane_offsets]
        & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
    )
    return segment_sums(
        mix64(mix64(lanes) + remaining.view(np.uint64)).view(np.int64),
        lengths_to_offsets(lane_counts),
    ).view(np.uint64)


def hash_values(values: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each value in a binary column."""
    data, offsets = flatten(values)
    return hash_spans(data, offsets[:-1], np.diff(offsets))


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


def word_spans(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split texts on ASCII whitespace and return the word starts, word lengths and per-text word offsets."""
    in_word = ~is_whitespace(data)
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    return (
        starts,
        np.flatnonzero(in_word & ~continues_word[1:]) + 1 - starts,
        np.searchsorted(starts, offsets),
    )


def pack(array: np.ndarray) -> bytes:
    """Serialize an array as its dtype, a colon and a Zstandard frame of its byte planes (all first bytes, then second, etc.)."""
    planes = np.ascontiguousarray(array).view(np.uint8).reshape(-1, array.itemsize).T
    return (
        array.dtype.str.encode()
        + b":"
        + zstandard.compress(np.ascontiguousarray(planes).ravel(), 1)
    )


def unpack(packed: bytes) -> np.ndarray:
    dtype_name, _, frame = packed.partition(b":")
    dtype = np.dtype(dtype_name.decode())
    planes = np.frombuffer(zstandard.decompress(frame), np.uint8).reshape(
        dtype.itemsize, -1
    )
    return np.stack(planes, axis=1).ravel().view(dtype)
