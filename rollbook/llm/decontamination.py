"""Benchmark decontamination: find test items in training documents by fuzzy matching.

Items and documents are compared as word sequences, ignoring case, punctuation and whitespace. An
item with an edit budget of ``k`` is split into ``k + 1`` segments. Each edit affects at most one
segment, so by the pigeonhole principle any match contains one of them exactly. Segments are looked
up by hash, and only the window around a hit is verified, using Myers' bit-parallel edit distance
(1999). A common phrase can be a segment of thousands of items, so windows that share too few words
with the item are filtered out first. No match within the budget is missed.

Items are broadcast in blocks of bounded size. Documents are scanned once per block and never
shuffled, so a passage shared by many documents does not cause skew.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.arrays import (
    RangeHasher,
    lengths_to_offsets,
    hash_columns,
    concat_ranges,
    offsets_to_row_indices,
    find_run_offsets,
)
from rollbook.llm.tasks import with_arrow_columns, sanitise_text
from rollbook.llm.words import TokenisedTexts
from rollbook.sources.scratch import materialize

ERROR_RATE = 0.2
BLOCK_CHARS = 2**23

# To bound memory use, hits are verified in batches covering about this many item words.
_WORDS_AT_ONCE = 2**19

_LEAKS_SCHEMA = (
    "array<struct<item_id: bigint, distance: int, start: bigint, end: bigint>>"
)


def closest_ending(pattern: Sequence, text: Sequence) -> tuple[int, int]:
    """Return the edit distance and end offset of the best match of ``pattern`` within ``text``.

    Ties go to the earliest end. Bit ``i`` of ``v_pos`` or ``v_neg`` is set when the distance to the
    first ``i + 1`` pattern symbols is, respectively, one more or one less than to the first ``i``.
    """
    symbol_masks = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    all_bits = (1 << len(pattern)) - 1
    last_bit = 1 << (len(pattern) - 1)
    v_pos, v_neg, distance = all_bits, 0, len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (((match_mask & v_pos) + v_pos) ^ v_pos) | match_mask | v_neg
        h_pos = v_neg | ~(diag_zero | v_pos)
        h_neg = v_pos & diag_zero
        if h_pos & last_bit:
            distance += 1
        elif h_neg & last_bit:
            distance -= 1
            best = min(best, (distance, end))
        v_pos = (h_neg << 1 | ~(diag_zero | h_pos << 1)) & all_bits
        v_neg = h_pos << 1 & diag_zero & all_bits
    return best


def _merge_overlapping_spans(
    items: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Merge each item's overlapping word spans and return ``(item, start, end)`` rows."""
    order = np.lexsort([starts, items])
    items = items[order]
    starts = starts[order]
    ends = ends[order]
    item_offsets = items * ends.max()
    max_ends = np.maximum.accumulate(item_offsets + ends)
    group_starts = np.flatnonzero(item_offsets + starts >= np.append(0, max_ends[:-1]))
    return np.column_stack(
        [
            items[group_starts],
            starts[group_starts],
            np.maximum.reduceat(ends, group_starts),
        ]
    )


class _ItemIndex:
    """A search index over one block of items, with segments looked up by length and hash."""

    def __init__(self, ids: list[int | None], texts: list[str], error_rate: float):
        words = TokenisedTexts.of(texts)
        self.ids = ids
        self.words = words.hashes()
        self.bounds = words.bounds
        self.lengths = np.diff(self.bounds)
        self.budgets = np.floor(self.lengths * error_rate + 1e-9).astype(np.int64)

        counts = np.where(self.lengths > 0, self.budgets + 1, 0)
        items = offsets_to_row_indices(lengths_to_offsets(counts))
        segment_indices = concat_ranges(np.zeros_like(counts), counts)
        starts, ends = (
            (segment_indices + step) * self.lengths[items] // counts[items]
            for step in (0, 1)
        )
        hashes = RangeHasher(self.words)(
            self.bounds[items] + starts, self.bounds[items] + ends
        )
        order = np.argsort(hashes)
        self.piece_lengths = np.unique(ends - starts).tolist()
        self.piece_items = items[order]
        self.piece_offsets = starts[order]
        self.piece_bounds = find_run_offsets(hashes[order])
        self.pieces = pd.Index(hashes[order][self.piece_bounds[:-1]])
        self.piece_costs = np.diff(
            lengths_to_offsets(self.lengths[self.piece_items])[self.piece_bounds]
        )
        self.item_words = pd.Index(
            pd.unique(hash_columns([words.text_numbers, self.words]))
        )

    def _pattern(self, item: int) -> list[int]:
        return self.words[self.bounds[item] : self.bounds[item + 1]].tolist()

    def _hits(self, hashes: np.ndarray) -> Iterator[np.ndarray]:
        """Return batches of exact segment hits, as word positions and indices into ``pieces``."""
        hasher = RangeHasher(hashes)
        hits_by_length = [np.zeros((2, 0), np.int64)]
        for length in self.piece_lengths:
            hash_indices = self.pieces.get_indexer(hasher.windows(length))
            hits_by_length.append(
                [np.flatnonzero(hash_indices >= 0), hash_indices[hash_indices >= 0]]
            )
        hits = np.hstack(hits_by_length)
        hits = hits[:, np.argsort(hits[0])]
        batch_ids = np.cumsum(self.piece_costs[hits[1]]) // _WORDS_AT_ONCE
        return (
            hits[:, start:end] for start, end in pairwise(find_run_offsets(batch_ids))
        )

    def _windows(
        self, words: TokenisedTexts, positions: np.ndarray, hash_indices: np.ndarray
    ) -> np.ndarray:
        """Expand segment hits into merged ``(item, start, end)`` candidate windows."""
        first_segments = self.piece_bounds[hash_indices]
        counts = self.piece_bounds[hash_indices + 1] - first_segments
        segments = concat_ranges(first_segments, counts)
        positions = np.repeat(positions, counts)
        items = self.piece_items[segments]
        text_indices = words.text_numbers[positions]
        aligned_starts = positions - self.piece_offsets[segments]
        max_edits = self.budgets[items]
        starts = np.maximum(aligned_starts - max_edits, words.bounds[text_indices])
        ends = np.minimum(
            aligned_starts + self.lengths[items] + max_edits,
            words.bounds[text_indices + 1],
        )
        return _merge_overlapping_spans(items, starts, ends)

    def _with_enough_words(self, windows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Keep windows that share enough words with their item to match within its edit budget."""
        items, starts, ends = windows.T
        sizes = ends - starts
        keys = hash_columns(
            [np.repeat(items, sizes), hashes[concat_ranges(starts, sizes)]]
        )
        overlap = np.diff(
            lengths_to_offsets(self.item_words.get_indexer(keys) >= 0)[
                lengths_to_offsets(sizes)
            ]
        )
        return windows[overlap >= self.lengths[items] - self.budgets[items]]

    def _closest(
        self, words: TokenisedTexts, hashes: np.ndarray
    ) -> dict[tuple[int, int], tuple[int, int]]:
        """Map each ``(text, item)`` pair to its smallest ``(distance, end)`` within the budget."""
        best_matches = {}
        for hits in self._hits(hashes):
            windows = self._with_enough_words(self._windows(words, *hits), hashes)
            for item, start, end in windows.tolist():
                distance, end_offset = closest_ending(
                    self._pattern(item), hashes[start:end].tolist()
                )
                if distance <= self.budgets[item]:
                    key = (words.text_numbers[start], item)
                    match = (distance, start + end_offset)
                    best_matches[key] = min(match, best_matches.get(key, match))
        return best_matches

    def leaks(self, texts: list[str]) -> list[list[tuple]]:
        """Return, for each text, the best match of every item found within its edit budget."""
        words = TokenisedTexts.of(texts)
        hashes = words.hashes()
        leaks = [[] for _ in texts]
        for (text_index, item), (distance, end) in self._closest(words, hashes).items():
            start = max(end - self.lengths[item] - distance, words.bounds[text_index])
            _, length = closest_ending(
                self._pattern(item)[::-1], hashes[start:end].tolist()[::-1]
            )
            span = (words.starts[end - length], words.ends[end - 1]) - words.origins[
                text_index
            ]
            leaks[text_index].append((self.ids[item], distance, *span))
        return leaks


def _broadcast_item_indexes(
    items: DataFrame, error_rate: float, block_chars: int
) -> Iterator[Broadcast[_ItemIndex]]:
    items = items.select(
        F.col("item_id").cast("bigint"), sanitise_text("text").alias("text")
    )
    items = items.distinct()
    total_chars = items.agg(F.sum(F.length("text") + 1)).first()[0] or 1
    num_blocks = math.ceil(total_chars / block_chars)
    for block_id in range(num_blocks):
        block = items.where(
            F.pmod(F.xxhash64("item_id", "text"), num_blocks) == block_id
        ).toArrow()
        index = _ItemIndex(
            block["item_id"].to_pylist(), block["text"].to_pylist(), error_rate
        )
        yield items.sparkSession.sparkContext.broadcast(index)


def _append_leaks(
    index: Broadcast[_ItemIndex], texts: pa.Array, previous_leaks: pa.Array
) -> list:
    new_leaks = index.value.leaks(texts.to_pylist())
    old_leaks = (
        [tuple(leak.values()) for leak in leaks] for leaks in previous_leaks.to_pylist()
    )
    return [[old + new for old, new in zip(old_leaks, new_leaks)]]


def mark_leaks(
    docs: DataFrame,
    items: DataFrame,
    *,
    text: str = "text",
    error_rate: float = ERROR_RATE,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Add a ``leaks`` column of ``(item_id, distance, start, end)`` matches, sorted by item ID.

    ``items`` must have ``item_id`` and ``text`` columns. An item of ``n`` words matches if it is
    within ``error_rate * n`` word insertions, deletions or substitutions of a span of the text.
    Only the closest match per item is reported, with ties going to the earliest end. Item rows are
    deduplicated, a null ID is reported as null, and texts or items without words never match. All
    documents are preserved, including duplicates, and an existing ``leaks`` column is overwritten.

    Items totalling more than about ``block_chars`` characters require multiple passes.
    """
    if not 0 <= error_rate <= 0.5:
        raise ValueError("error_rate must be between 0 and 0.5")
    previous_leaks = F.array().cast(_LEAKS_SCHEMA)
    for block_id, index in enumerate(
        _broadcast_item_indexes(items, error_rate, block_chars)
    ):
        # Materialise between passes so that a task never holds more than one block.
        docs = materialize(docs) if block_id else docs
        search = partial(_append_leaks, index)
        docs = with_arrow_columns(
            docs, f"leaks {_LEAKS_SCHEMA}", search, sanitise_text(text), previous_leaks
        )
        previous_leaks = F.col("leaks")
    return docs.withColumn("leaks", F.array_sort("leaks"))


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    *,
    text: str = "text",
    error_rate: float = ERROR_RATE,
) -> DataFrame:
    """Drop rows in which ``mark_leaks`` finds a test item and return the rest unchanged."""
    packed_df = docs.select(
        F.struct("*").alias("row"), sanitise_text(text).alias("text")
    )
    marked_df = mark_leaks(packed_df, items, error_rate=error_rate)
    return marked_df.where(F.size("leaks") == 0).select("row.*")
