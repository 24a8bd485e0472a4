"""A single shard of an n-gram model, stored as an Elias-Fano trie (Pibiri and Venturini, 2017).

Each word in the shard is a root node, representing a context of length one. A context has two
kinds of children: longer contexts that prepend a word, and observed next words. There is one trie
level per kind and depth, encoded as three sequences:

* ``pointers``: the start offset of each parent's children;
* ``labels``: the child's word id plus the previous parent's last label, keeping labels monotonic;
* ``costs``: the quantised smoothed probability of a next word, or backoff weight of a context.

A child lookup is then a successor search for a target relative to the parent's range. Under a
longer context, a word id is remapped to its rank among the shorter context's next words, which is
a smaller number.

A batch of n-grams is a matrix with one column per n-gram: the context, most recent word first,
followed by the next word. Smoothing is interpolated Kneser-Ney, backing off to add-half smoothed
unigram frequencies.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow import fs

from rollbook.llm.arrays import (
    lengths_to_offsets,
    unique_with_inverse,
    find_run_offsets,
)
from rollbook.llm.ngram_shards import MIN_HASHED_ID, ShardLayout
from rollbook.llm.succinct import EliasFano, PackedInts

# A cost is -log10(probability) times this scale, so ten bits cover probabilities down to 1e-16.
LOG10_COST_SCALE = 64


def quantise_probabilities(probabilities: np.ndarray) -> np.ndarray:
    """Quantise probabilities to integer costs."""
    return np.rint(np.log10(probabilities) * -LOG10_COST_SCALE).astype(np.int64)


def shard_uri(model_uri: str, shard: int) -> str:
    """Return the URI of a model's shard file."""
    return f"{model_uri}/shard-{shard:08d}.arrow"


def save_arrays(uri: str, arrays: Mapping[str, np.ndarray]) -> None:
    """Write arrays to an Arrow file atomically, so that task retries are safe."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    batch = pa.record_batch(
        {
            name: pa.LargeListArray.from_arrays([0, len(arr)], arr)
            for name, arr in arrays.items()
        }
    )
    temp_path = f"{path}.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(temp_path) as file, pa.ipc.new_file(
        file, batch.schema
    ) as writer:
        writer.write_batch(batch)
    filesystem.move(temp_path, path)


def load_arrays(uri: str) -> dict[str, np.ndarray]:
    """Load arrays written by ``save_arrays``, memory-mapping files on a mounted filesystem."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    opener = (
        pa.memory_map
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file
    )
    with opener(path) as file:
        batch = pa.ipc.open_file(file).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.schema.names}


class TrieLevel:
    """A trie level holding the children of every node in its parent level."""

    def __init__(self, arrays: Mapping[str, np.ndarray], name: str):
        self._pointers = EliasFano(arrays[f"{name}.pointers"])
        self._labels = EliasFano(arrays[f"{name}.labels"])
        self.costs = PackedInts(arrays[f"{name}.costs"])

    @staticmethod
    def encode(
        name: str,
        parent_count: int,
        parents: np.ndarray,
        word_ids: np.ndarray,
        costs: np.ndarray,
    ) -> dict[str, np.ndarray]:
        """Encode a level as named arrays. Nodes must be sorted by parent and word id."""
        pointers = lengths_to_offsets(np.bincount(parents, minlength=parent_count))
        gaps = word_ids + 1
        gaps[1:] -= gaps[:-1] * (parents[1:] == parents[:-1])
        return {
            f"{name}.pointers": EliasFano.of(pointers).words,
            f"{name}.labels": EliasFano.of(lengths_to_offsets(gaps)).words,
            f"{name}.costs": PackedInts.of(costs).words,
        }

    def children(self, parents: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Return the child node per (parent, word) pair, or -1 if absent. Inputs may also be -1."""
        nodes = np.full(len(parents), -1)
        valid = np.flatnonzero((parents >= 0) & (word_ids >= 0))
        # Deduplicate and sort, so that frequent n-grams are searched once and reads stay local.
        word_bits = int(word_ids.max(initial=0)).bit_length()
        keys, inverse = unique_with_inverse(
            parents[valid] << word_bits | word_ids[valid]
        )
        nodes[valid] = self._search(keys >> word_bits, keys & ((1 << word_bits) - 1))[
            inverse
        ]
        return nodes

    def _search(self, parents: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
        """Look up children of parents sorted in ascending order, reading each range once."""
        run_offsets = find_run_offsets(parents)
        unique_parents = parents.take(run_offsets[:-1])
        starts = self._pointers[unique_parents]
        ends = self._pointers[unique_parents + 1]
        # Labels have a leading zero, so a start offset indexes the previous range's last label.
        starts, ends, bases = np.repeat(
            [starts, ends, self._labels[starts]], np.diff(run_offsets), 1
        )
        positions = self._labels.find(bases + word_ids + 1)
        return positions * ((positions > starts) & (positions <= ends)) - 1

    def places(self, parents: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return each node's rank among its siblings."""
        return nodes - self._pointers[parents]


@dataclass
class _ContextLevel:
    """Contexts of a single length and their next words. Keys are ``parent << bits | word``."""

    context_keys: np.ndarray
    context_of: np.ndarray  # context node of each input column
    next_keys: np.ndarray
    next_of: np.ndarray  # next-word node of each input n-gram
    examples: np.ndarray | None = (
        None  # index of a representative n-gram per next-word node
    )
    counts: np.ndarray | None = None  # count per next-word node
    totals: np.ndarray | None = None  # sum of next-word counts per context
    types: np.ndarray | None = None  # number of distinct next words per context


class CountedTrie:
    """A count trie over possibly duplicated n-grams, plus contexts with no next word locally."""

    def __init__(self, ngrams: np.ndarray, counts: np.ndarray, contexts: np.ndarray):
        self.words, codes = _factorise_word_ids(
            np.hstack([ngrams, np.pad(contexts, [(0, 1), (0, 0)])])
        )
        self.bits = len(self.words).bit_length()
        self.depths: list[_ContextLevel] = []
        keys = np.arange(len(self.words))
        nodes = codes[0].astype(np.int64)
        for depth, context_codes in enumerate(codes[:-1]):
            if depth:
                keys, nodes = unique_with_inverse(nodes << self.bits | context_codes)
            next_keys = (nodes << self.bits | codes[-1])[: len(counts)]
            self.depths.append(
                _ContextLevel(keys, nodes, *unique_with_inverse(next_keys))
            )

        # Lower orders use continuation counts: how many distinct longer contexts a word follows.
        ngram_indices = slice(None)
        for level in reversed(self.depths):
            level.examples = _representative_indices(
                level.next_of, len(level.next_keys)
            )
            level.counts = np.bincount(
                level.next_of[ngram_indices], counts, len(level.next_keys)
            )
            parents = level.next_keys >> self.bits
            level.totals = np.bincount(parents, level.counts, len(level.context_keys))
            level.types = np.bincount(parents, minlength=len(level.context_keys))
            ngram_indices, counts = level.examples, None

    def _parents_and_words(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return keys >> self.bits, keys & ((1 << self.bits) - 1)

    def encode(
        self, word_counts: np.ndarray, normaliser: float, discount: float
    ) -> dict[str, np.ndarray]:
        """Smooth and compress the trie. A unigram's probability is ``(count + 0.5) / normaliser``."""
        num_ranked = np.searchsorted(self.words, MIN_HASHED_ID)
        arrays = {
            "ranks": EliasFano.of(self.words[:num_ranked]).words,
            "hashes": EliasFano.of(self.words[num_ranked:] - MIN_HASHED_ID).words,
            "hashed_counts": PackedInts.of(word_counts[num_ranked:]).words,
        }
        # Word probability and sibling rank of each node in the next lower order.
        probs = (word_counts + 0.5) / normaliser
        sibling_ranks = np.arange(len(self.words))
        for depth, level in enumerate(self.depths):
            totals = np.maximum(level.totals, 1)
            backoffs = np.where(level.types > 0, discount * level.types / totals, 1)
            parents, lower_nodes = self._parents_and_words(level.next_keys)
            if depth:
                parent_level = self.depths[depth - 1]
                edges = *self._parents_and_words(
                    level.context_keys
                ), quantise_probabilities(backoffs)
                arrays |= TrieLevel.encode(
                    f"context{depth}", len(parent_level.context_keys), *edges
                )
                lower_nodes = parent_level.next_of[level.examples]
            else:
                arrays["backoffs"] = PackedInts.of(
                    quantise_probabilities(backoffs)
                ).words
            discounted_probs = (level.counts - discount) / totals[parents]
            probs = discounted_probs + backoffs[parents] * probs[lower_nodes]
            arrays |= TrieLevel.encode(
                f"next{depth}",
                len(totals),
                parents,
                sibling_ranks[lower_nodes],
                quantise_probabilities(probs),
            )
            if level is not self.depths[-1]:
                sibling_ranks = (
                    np.arange(len(parents))
                    - lengths_to_offsets(np.bincount(parents))[parents]
                )
        return arrays


def _build_rank_lookup(ranks: np.ndarray) -> np.ndarray:
    """Map each rank to its index in ``ranks``, or -1. A trailing -1 covers all higher ids."""
    lookup = np.full(ranks.max(initial=0) + 2, -1, np.int32)
    lookup[ranks] = np.arange(len(ranks))
    return lookup


def _factorise_word_ids(word_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique ids and the inverse indices. Only hashed ids need sorting."""
    is_hashed = word_ids >= MIN_HASHED_ID
    is_present = np.zeros(word_ids.max(initial=0, where=~is_hashed) + 2, bool)
    is_present.put(word_ids, True, mode="clip")
    ranks = np.flatnonzero(is_present[:-1])
    hashed_indices = np.flatnonzero(is_hashed)
    codes = _build_rank_lookup(ranks).take(word_ids, mode="clip")
    hash_codes, hashes = pd.factorize(word_ids.take(hashed_indices), sort=True)
    codes.put(hashed_indices, hash_codes + len(ranks))
    return np.concatenate([ranks, hashes]), codes


def _representative_indices(nodes: np.ndarray, num_nodes: int) -> np.ndarray:
    """Return the index of one occurrence of each of the ``num_nodes`` nodes."""
    indices = np.empty(num_nodes, np.int64)
    indices[nodes] = np.arange(len(nodes))
    return indices


def context_statistics(
    ngrams: np.ndarray, counts: np.ndarray
) -> list[tuple[np.ndarray, ...]]:
    """Return contexts (as columns), total counts and type counts per context length, from 1 up."""
    statistics = []
    for length, level in enumerate(
        CountedTrie(ngrams, counts, ngrams[:-1, :0]).depths, 1
    ):
        has_next = level.types > 0
        contexts = ngrams[
            :length, _representative_indices(level.context_of, len(has_next))[has_next]
        ]
        statistics.append(
            (contexts, level.totals[has_next].astype(np.int64), level.types[has_next])
        )
    return statistics


class Trie:
    """A trie shard loaded from storage.

    A token's cost has two terms. The base cost assumes the word was never observed after its
    context, and depends only on the context. The correction adjusts it for the longest observed
    n-gram. The two terms may be looked up in different shards.
    """

    def __init__(self, uri: str, layout: ShardLayout):
        arrays = load_arrays(uri)
        self._ranks = EliasFano(arrays["ranks"])
        self._hashes = EliasFano(arrays["hashes"])
        ranks = self._ranks[np.arange(len(self._ranks))]
        self._ranked_roots = _build_rank_lookup(ranks)
        # Unigram counts and costs are indexed by root, with a final entry for unknown words.
        hashed_counts = PackedInts(arrays["hashed_counts"])[
            np.arange(len(self._hashes))
        ]
        self._counts = np.concatenate([layout.counts_of(ranks), hashed_counts, [0]])
        self._alone = quantise_probabilities((self._counts + 0.5) / layout.mass)
        self._backoffs = PackedInts(arrays["backoffs"])
        self._contexts = [
            TrieLevel(arrays, f"context{depth}") for depth in range(1, layout.order - 1)
        ]
        self._next = [
            TrieLevel(arrays, f"next{depth}") for depth in range(layout.order - 1)
        ]

    def _roots(self, word_ids: np.ndarray) -> np.ndarray:
        """Return each word's root node, or -1 if absent."""
        roots = self._ranked_roots.take(word_ids, mode="clip").astype(np.int64)
        hashed_indices = np.flatnonzero(word_ids >= MIN_HASHED_ID)
        positions = self._hashes.find(word_ids.take(hashed_indices) - MIN_HASHED_ID)
        roots.put(
            hashed_indices, np.where(positions >= 0, positions + len(self._ranks), -1)
        )
        return roots

    def look_up(
        self, ngrams: np.ndarray, needs_correction: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the most recent context word's count, the base cost and the correction per n-gram.

        The base cost includes the unigram cost of that context word rather than the next word.
        The total over a text is the same, because one symbol marks both its start and its end.
        The correction is 0 where ``needs_correction`` is false.
        """
        roots = self._roots(ngrams)
        nodes = roots[0]
        backoffs = _gather_or_zero(self._backoffs, roots[0])
        corrections = np.zeros(len(nodes), np.int64)
        active = np.flatnonzero(needs_correction)
        labels = roots[-1][active]
        unigram_costs = self._alone.take(roots[-1])
        for depth, level in enumerate(self._next):
            if depth:
                nodes = self._contexts[depth - 1].children(nodes, roots[depth])
                backoffs += _gather_or_zero(self._contexts[depth - 1].costs, nodes)
            children = level.children(nodes[active], labels)
            matched = np.flatnonzero(children >= 0)
            active = active[matched]
            children = children[matched]
            corrections[active] = (
                level.costs[children] - backoffs[active] - unigram_costs[active]
            )
            if level is not self._next[-1]:
                labels = level.places(nodes[active], children)
        return (
            self._counts.take(roots[0]),
            self._alone.take(roots[0]) + backoffs,
            corrections,
        )


def _gather_or_zero(values: PackedInts, nodes: np.ndarray) -> np.ndarray:
    """Gather the value of each node, returning 0 for missing nodes (-1)."""
    return values[np.maximum(nodes, 0)] * (nodes >= 0)
