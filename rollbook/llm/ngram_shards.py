"""Shard assignment and word id encoding for the n-gram language model.

N-grams are partitioned by their last context word, which co-locates all orders needed to score a
token. A word too frequent for one shard is *spread* over several, salted by the next word's hash.

The most frequent words are encoded by rank, which compresses well, and the rest by a 62-bit hash.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa

from rollbook.llm.arrays import lengths_to_offsets, hash_byte_ranges, hash_integers
from rollbook.llm.tasks import batch_by_size

# Id of the token that marks both the start and the end of a text.
BOUNDARY = 0

BLOCK_BYTES = 4 * 2**20

# Bytes of text to tokenise at a time, small enough to keep the arrays in the CPU cache.
_SLICE_BYTES = 2**17

# Ids at or above this value are hashes; lower ids are frequency ranks.
MIN_HASHED_ID = 1 << 62


def iter_text_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Coalesce a task's record batches into blocks large enough to fill packets."""
    return map(
        pa.concat_batches,
        batch_by_size(batches, lambda batch: batch.nbytes, BLOCK_BYTES),
    )


def _hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    joined = b" ".join([b"", *texts, b" " * 7]).lower()
    codes = np.frombuffer(joined, np.uint8)
    is_whitespace = (codes == ord(" ")) | ((codes >= ord("\t")) & (codes <= ord("\r")))
    edges = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1])
    starts = edges[::2] + 1
    lengths = edges[1::2] - edges[::2]
    hashes = (hash_byte_ranges(joined, starts, lengths) >> np.uint64(2)).view(
        np.int64
    ) | MIN_HASHED_ID
    return hashes, np.diff(
        np.searchsorted(starts, lengths_to_offsets([len(text) + 1 for text in texts]))
    )


def tokenise(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase A-Z, split on ASCII whitespace, and return word hashes and per-text offsets."""
    slices = list(batch_by_size(texts.cast(pa.binary()).to_pylist(), len, _SLICE_BYTES))
    hashes, counts = zip(*map(_hash_words, slices or [[]]))
    return np.concatenate(hashes), lengths_to_offsets(np.concatenate(counts))


@dataclass(frozen=True)
class ShardLayout:
    """The model metadata that a task needs in addition to the shards themselves."""

    order: int
    shards: int
    spread_from: int  # minimum count at which a ranked word is spread across shards
    tokens: int  # number of training tokens, including end-of-text tokens
    types: int  # number of distinct training tokens
    word_hashes: (
        np.ndarray
    )  # the boundary token, then a bounded number of the most frequent words
    ranked_counts: np.ndarray

    @property
    def mass(self) -> float:
        """The smoothing denominator: ``count + 0.5`` summed over all types and one unknown type."""
        return self.tokens + 0.5 * (self.types + 1)

    @property
    def spreads_words(self) -> bool:
        """Whether any word is frequent enough to be spread across shards."""
        return bool((self.ranked_counts >= self.spread_from).any())

    @cached_property
    def _ranks(self) -> pd.Index:
        return pd.Index(self.word_hashes)

    @cached_property
    def _stretches(self) -> tuple[np.ndarray, np.ndarray]:
        """The start and length of each ranked word's shard range, in fractional shards.

        The length is 0 unless the word is spread. A trailing sentinel covers all hashed words.
        """
        scale = self.shards / (self.ranked_counts.sum() + 1)
        spread_counts = np.where(
            self.ranked_counts >= self.spread_from, self.ranked_counts, 0
        )
        return (
            lengths_to_offsets(self.ranked_counts) * scale,
            np.append(spread_counts, 0) * scale,
        )

    @cached_property
    def _spread(self) -> np.ndarray:
        """A mask of spread words, indexed by rank. A trailing sentinel covers all rarer words."""
        return np.append(np.trim_zeros(self._stretches[1] > 0, "b"), False)

    @cached_property
    def _only_shards(self) -> np.ndarray:
        """Shard ids indexed by rank, with -1 for spread words and a trailing -1 for hashed ones."""
        starts, lengths = self._stretches
        return np.append(np.where(lengths > 0, -1, starts)[:-1], -1).astype(np.int32)

    def is_ranked(self, word_ids: np.ndarray) -> np.ndarray:
        """Return a mask of the ids that are ranks rather than hashes."""
        return word_ids < MIN_HASHED_ID

    def counts_of(self, word_ids: np.ndarray) -> np.ndarray:
        """Return the count of each ranked word, or 0 for unranked words."""
        return self.ranked_counts.take(word_ids, mode="clip") * self.is_ranked(word_ids)

    def is_spread(self, word_ids: np.ndarray) -> np.ndarray:
        """Return a mask of the words whose continuations may span several shards."""
        return self._spread.take(word_ids, mode="clip")

    def spread_over(self, shard: int) -> np.ndarray:
        """Return the spread words whose shard range overlaps ``shard``."""
        starts, lengths = self._stretches
        return np.flatnonzero(
            (lengths > 0) & (starts < shard + 1) & (starts + lengths >= shard)
        )

    def shard_of(self, context_words: np.ndarray, salt_words: np.ndarray) -> np.ndarray:
        """Return the shard for each last context word, salting spread words with ``salt_words``."""
        shards = self._only_shards.take(context_words, mode="clip")
        unassigned = np.flatnonzero(shards < 0)
        context_words, salt_words = context_words[unassigned], salt_words[unassigned]
        starts, lengths = (
            array.take(context_words, mode="clip") for array in self._stretches
        )
        is_ranked = self.is_ranked(context_words)
        fractions = (
            hash_integers(np.where(is_ranked, salt_words, context_words))
            >> np.uint64(32)
        ) / 2**32
        shards[unassigned] = np.where(
            is_ranked, starts + lengths * fractions, fractions * self.shards
        )
        return shards

    def home_of(self, contexts: np.ndarray) -> np.ndarray:
        """Return each context's home shard, which stores it regardless of its continuations."""
        previous_words = (
            contexts[1] if len(contexts) > 1 else np.full(contexts.shape[1], BOUNDARY)
        )
        return self.shard_of(contexts[0], previous_words)

    def grams(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram ending at each word or end-of-text token, and the count per text."""
        word_ids, offsets = tokenise(texts)
        ranks = self._ranks.get_indexer(word_ids)
        np.copyto(word_ids, ranks, where=ranks >= 0)
        counts = np.diff(offsets) + 1
        ngrams = np.empty((self.order, counts.sum()), np.int64)
        text_starts = lengths_to_offsets(counts)[:-1]
        ngrams[-1] = np.insert(word_ids, offsets[1:], BOUNDARY)
        for row in range(self.order - 1):
            ngrams[row, 1:] = ngrams[row - 1, :-1]
            ngrams[row, text_starts] = BOUNDARY
        return ngrams, counts


def sum_by_key(matrix: np.ndarray, num_value_rows: int = 1) -> np.ndarray:
    """Group matrix columns by their leading key rows and sum the last ``num_value_rows`` rows."""
    names = [str(row) for row in range(len(matrix))]
    groups = pa.table(list(matrix), names).group_by(
        names[:-num_value_rows], use_threads=False
    )
    totals = groups.aggregate([(name, "sum") for name in names[-num_value_rows:]])
    return np.array([col.to_numpy() for col in totals.columns])
