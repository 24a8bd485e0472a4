"""NumPy helpers for ragged arrays: variable-length rows stored contiguously in a flat array.

``offsets`` always has one more entry than there are rows: row ``i`` is ``offsets[i]:offsets[i + 1]``.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa

# SplitMix64 constants; all are odd and therefore invertible modulo 2 ** 64.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_MIX = 0xBF58476D1CE4E5B9
_SECOND_MIX = 0x94D049BB133111EB


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to row offsets."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs over which all of the equal-length columns are constant."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in columns]
    )
    return np.flatnonzero(is_boundary)


def unique_with_inverse(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique values and inverse indices of non-negative 64-bit keys."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits > 63:
        return np.unique(keys, return_inverse=True)
    # Sorting keys with their index packed into the low bits is several times faster than ``argsort``.
    packed = keys << index_bits
    packed |= np.arange(len(keys))
    packed.sort()
    sorted_keys = packed >> index_bits
    is_first = np.ones(len(keys), bool)
    np.not_equal(sorted_keys[1:], sorted_keys[:-1], out=is_first[1:])
    unique_keys = sorted_keys.compress(is_first)
    inverse = sorted_keys
    group_ids = is_first.astype(np.int64)
    group_ids[:1] = 0
    packed &= (1 << index_bits) - 1
    inverse[packed] = np.cumsum(group_ids, out=group_ids)
    return unique_keys, inverse


def approx_argsort(keys: np.ndarray) -> np.ndarray:
    """Argsort unsigned 64-bit keys, ignoring the low bits needed to store each key's index."""
    index_mask = np.uint64((1 << len(keys).bit_length()) - 1)
    packed = keys & ~index_mask
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    return packed.view(np.int64)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_list_array(offsets: np.ndarray, values) -> pa.ListArray:
    """Build an Arrow list array from row offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def hash_integers(values: np.ndarray) -> np.ndarray:
    """Compute an unsigned 64-bit hash of each integer; distinct integers never collide."""
    hashes = values.astype(np.uint64)
    for shift, multiplier in ((30, _FIRST_MIX), (27, _SECOND_MIX)):
        hashes ^= hashes >> np.uint64(shift)
        hashes *= np.uint64(multiplier)
    return hashes ^ (hashes >> np.uint64(31))


def hash_columns(matrix: np.ndarray) -> np.ndarray:
    """Compute an unsigned 64-bit hash of each column of a 64-bit integer matrix."""
    return reduce(lambda acc, row: hash_integers(acc ^ row.view(np.uint64)), matrix, 0)


def hash_byte_ranges(
    data: bytes, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Hash each byte range to a uint64. Reads 8-byte words, so 7 bytes must follow each range."""
    words = np.ndarray(len(data) - 7, "<u8", data, strides=1)

    def read_words(positions: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        return words[positions] << (np.maximum(8 - remaining_bytes, 0) << 3).view(
            np.uint64
        )

    hashes = hash_integers(read_words(starts, lengths)) + lengths.view(
        np.uint64
    ) * np.uint64(_GOLDEN)
    long_ranges = np.flatnonzero(lengths > 8)
    counts = (lengths[long_ranges] - 1) >> 3
    range_ids = np.repeat(long_ranges, counts)
    byte_offsets = concat_ranges(np.ones_like(counts), counts) << 3
    tail_words = read_words(
        starts[range_ids] + byte_offsets, lengths[range_ids] - byte_offsets
    )
    np.add.at(
        hashes, range_ids, hash_integers(tail_words ^ hash_integers(byte_offsets))
    )
    return hashes


class RangeHasher:
    """Position-independent polynomial hash of any range of a sequence, in constant time."""

    def __init__(self, values: np.ndarray):
        self._sums = np.full(len(values) + 1, _GOLDEN, np.uint64)
        np.cumprod(self._sums, out=self._sums)
        self._sums[1:] *= values
        np.cumsum(self._sums, out=self._sums)
        self._undo = np.full(len(values) + 1, pow(_GOLDEN, -1, 2**64), np.uint64)
        np.cumprod(self._undo, out=self._undo)

    def __call__(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        return hash_integers(
            (self._sums[ends] - self._sums[starts]) * self._undo[starts]
        )

    def windows(self, length: int) -> np.ndarray:
        """Return the hash of every sliding window of ``length``, indexed by start position."""
        return self(slice(None, -length), slice(length, None))
