"""Succinct integer sequences with vectorised random access to the encoded data."""

from __future__ import annotations

from functools import cached_property

import numpy as np

# Values per skip index block. A search locates the block, then binary searches within it.
_STRIDE = 4


class PackedInts:
    """Fixed-width non-negative integers packed into 64-bit words after a (length, width) header."""

    def __init__(self, words: np.ndarray):
        self.length = int(words[0])
        self.width = int(words[1])
        self.words = words[: self.length * self.width // 64 + 4]

    @classmethod
    def of(cls, values: np.ndarray, width: int | None = None) -> PackedInts:
        """Bit-pack ``values``. ``width`` defaults to the bit length of the largest value."""
        width = int(values.max(initial=0)).bit_length() if width is None else width
        words = np.zeros(len(values) * width // 64 + 4, "<u8")
        words[:2] = len(values), width
        bit_offsets = np.arange(len(values)) * width
        values = values.astype(np.uint64)
        word_indices = bit_offsets >> 6
        shifts = (bit_offsets & 63).astype(np.uint64)
        np.add.at(words[2:], word_indices, values << shifts)
        np.add.at(words[3:], word_indices, values >> (np.uint64(64) - shifts))
        return cls(words)

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices.astype(np.int64, copy=False) * self.width
        word_indices = bit_offsets >> 6
        shifts = bit_offsets.view(np.uint64)
        values = self.words[2:].take(word_indices)
        next_words = self.words[3:].take(word_indices)
        shifts &= np.uint64(63)
        values >>= shifts
        next_words <<= np.subtract(np.uint64(64), shifts, out=shifts)
        values |= next_words
        values &= np.uint64((1 << self.width) - 1)
        return values.view(np.int64)


class EliasFano:
    """A non-decreasing sequence encoded in about ``2 + log2(max_value / length)`` bits per value.

    The low bits of each value are bit-packed. The high bits (its bucket) are unary-coded: a 1 bit
    per value and a 0 bit to terminate each bucket. The select index and the skip index are not
    serialised; they are built lazily and cached on the instance.
    """

    def __init__(self, words: np.ndarray):
        self.words = words
        self._lows = PackedInts(words)
        self._unary = words[len(self._lows.words) :].view(np.uint8)

    @classmethod
    def of(cls, values: np.ndarray) -> EliasFano:
        """Encode non-negative 64-bit integers sorted in ascending order. Duplicates are allowed."""
        max_value = int(values.max(initial=0))
        width = (max_value // max(len(values), 1) // 2).bit_length()
        unary = np.zeros((len(values) + (max_value >> width) + 65) // 64 * 64, bool)
        unary[(values >> width) + np.arange(len(values))] = True
        low_bits = PackedInts.of(values & ((1 << width) - 1), width)
        return cls(np.concatenate([low_bits.words, np.packbits(unary).view("<u8")]))

    def __len__(self) -> int:
        return self._lows.length

    @cached_property
    def _ones(self) -> np.ndarray:
        return np.flatnonzero(np.unpackbits(self._unary).view(bool))

    @cached_property
    def _stride_ends(self) -> np.ndarray:
        return self[np.arange(_STRIDE - 1, len(self), _STRIDE)]

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        values = self._ones.take(indices)
        values -= indices
        if self._lows.width:
            values <<= self._lows.width
            values |= self._lows[indices]
        return values

    def successors(self, targets: np.ndarray) -> np.ndarray:
        """Return the index of the first value >= each target, or ``len(self)`` if there is none."""
        # Search by block: unlike buckets, blocks stay the same size where values are dense.
        indices = np.searchsorted(self._stride_ends, targets) * _STRIDE
        step = _STRIDE // 2
        while step and len(self):
            indices += (
                self[np.minimum(indices + (step - 1), len(self) - 1)] < targets
            ) * step
            step //= 2
        return np.minimum(indices, len(self))

    def find(self, targets: np.ndarray) -> np.ndarray:
        """Return the index of each target's first occurrence, or -1 if it is not found."""
        if not len(self):
            return np.full(len(targets), -1)
        indices = np.minimum(self.successors(targets), len(self) - 1)
        return np.where(self[indices] == targets, indices, -1)
