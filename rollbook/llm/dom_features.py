"""Feature extraction and tree-constrained decoding for the DOM nodes in a batch of pages."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import chain

import numpy as np

from rollbook.llm.arrays import (
    lengths_to_offsets,
    offsets_to_row_indices,
    find_run_offsets,
)
from rollbook.llm.dom import CUE_BITS, KINDS, Page

_LANDMARK = CUE_BITS["landmark"]
_CONTENT = CUE_BITS["content"]

# A header alone does not indicate boilerplate, since it may contain the article's title.
_BOILERPLATE_MASK = ~(_LANDMARK | _CONTENT | CUE_BITS["header"])
_SENTENCE_ENDS = tuple(".!?。")


class Forest:
    """The nodes of multiple pages, concatenated into flat arrays. Each root is its own parent."""

    def __init__(self, pages: Sequence[Page]):
        def concat_field(name: str) -> np.ndarray:
            return np.fromiter(
                chain.from_iterable(getattr(page, name) for page in pages), np.int64
            )

        self.bounds = lengths_to_offsets([len(page.parents) for page in pages])
        self.places = np.arange(self.bounds[-1])
        self.roots = self.bounds[offsets_to_row_indices(self.bounds)]
        self.parents = np.maximum(concat_field("parents"), 0) + self.roots
        self.kinds, self.cues, self.link_chars = map(
            concat_field, ("kinds", "cues", "link_chars")
        )
        self.texts = [text for page in pages for text in page.texts]
        self.chars = np.fromiter(map(len, self.texts), np.int64)

        self.depths, ancestors = (self.roots != self.places).astype(
            np.int64
        ), self.parents
        while (ancestors != self.roots).any():
            self.depths = self.depths + self.depths[ancestors]
            ancestors = ancestors[ancestors]
        order = np.argsort(self.depths, kind="stable")
        self._levels = np.split(order, find_run_offsets(self.depths[order])[1:-1])[1:]

    def is_kind(self, *kinds: str) -> np.ndarray:
        """Return a mask of the nodes that match any of the given ``KINDS``."""
        return np.isin(self.kinds, list(map(KINDS.index, kinds)))

    def over_subtree(
        self, values: np.ndarray, combine: np.ufunc = np.add
    ) -> np.ndarray:
        """Aggregate ``values`` over each node and all its descendants."""
        values = values.astype(np.int64)
        for level in reversed(self._levels):
            combine.at(values, self.parents[level], values[level])
        return values

    def over_ancestors(self, values: np.ndarray, combine: np.ufunc) -> np.ndarray:
        """Aggregate ``values`` over each node and all its ancestors."""
        values = values.copy()
        for level in self._levels:
            values[level] = combine(values[level], values[self.parents[level]])
        return values

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self in ``mask``, falling back to its root."""
        return self.over_ancestors(np.where(mask, self.places, self.roots), np.maximum)

    def marked_up_content(self) -> np.ndarray:
        """Return a mask of the leaves inside an article or main element, excluding boilerplate."""
        inherited = self.over_ancestors(self.cues, np.bitwise_or)
        return (
            (inherited & _LANDMARK > 0)
            & (inherited & _BOILERPLATE_MASK == 0)
            & self.is_kind("text")
        )

    def features(self) -> np.ndarray:
        """Return the feature matrix, with shape ``(num_features, num_nodes)``."""
        stats = _SubtreeStats(self)
        groups = (
            stats.density(),
            stats.attributes(),
            stats.position(),
            stats.containers(),
        )
        return np.array(list(chain.from_iterable(groups)), np.float32)

    def decode(self, log_odds: np.ndarray) -> np.ndarray:
        """Return the most likely node mask in which every selected node has a selected parent.

        A node's score is its log odds plus its children's positive scores, so high-confidence
        descendants can outweigh a low-confidence ancestor. A node scoring exactly 0 is dropped.
        """
        scores = log_odds.astype(np.float64)
        for level in reversed(self._levels):
            np.add.at(scores, self.parents[level], np.maximum(scores[level], 0))
        return self.over_ancestors(scores > 0, np.logical_and)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


class _SubtreeStats:
    """Subtree aggregates for each node, and the four feature groups derived from them."""

    def __init__(self, forest: Forest):
        self.forest = forest
        self.chars = forest.over_subtree(forest.chars)
        self.prose = self.chars - forest.over_subtree(forest.link_chars)
        self.blocks = forest.over_subtree(forest.is_kind("text"))
        self.titles = forest.over_subtree(forest.is_kind("title"))
        self.link_share = _safe_ratio(self.chars - self.prose, self.chars)
        self.page_share = _safe_ratio(self.prose, self.prose[forest.roots])

    def density(self) -> list[np.ndarray]:
        """Return features for each subtree's text length and text, link and sentence density."""
        forest = self.forest
        is_sentence = np.array([text.endswith(_SENTENCE_ENDS) for text in forest.texts])
        return [
            self.chars,
            self.blocks,
            self.titles,
            self.link_share,
            self.page_share,
            _safe_ratio(self.chars, forest.over_subtree(np.ones_like(forest.places))),
            _safe_ratio(self.chars, self.blocks),
            _safe_ratio(forest.over_subtree(is_sentence), self.blocks),
        ]

    def attributes(self) -> list[np.ndarray]:
        """Encode each node's kind and the cues on it, its ancestors, its subtree and elsewhere."""
        forest, cues = self.forest, self.forest.cues
        ancestor_cues = forest.over_ancestors(cues, np.bitwise_or)
        subtree_cues = forest.over_subtree(cues, np.bitwise_or)
        other_cues = subtree_cues[forest.roots] & ~(subtree_cues | ancestor_cues)
        element_kinds = np.where(
            forest.is_kind("text"), forest.kinds[forest.parents], forest.kinds
        )
        nearest_boilerplate = forest.nearest(cues & _BOILERPLATE_MASK > 0)
        in_boilerplate = nearest_boilerplate != forest.roots
        return [
            forest.is_kind("text"),
            *[element_kinds == kind for kind in range(1, len(KINDS))],
            *[
                np.sign(cues & bit) + np.sign(ancestor_cues & bit)
                for bit in CUE_BITS.values()
            ],
            *[
                mask & bit > 0
                for mask in (subtree_cues, other_cues)
                for bit in (_LANDMARK, _CONTENT)
            ],
            # A cue on a wrapper of the main text, e.g. <body class="has-sidebar">, is a weak signal.
            np.sign(
                forest.nearest(cues & (_LANDMARK | _CONTENT) > 0) - nearest_boilerplate
            ),
            in_boilerplate & (self.titles[nearest_boilerplate] == 0),
            np.where(in_boilerplate, self.page_share[nearest_boilerplate], 2),
        ]

    def position(self) -> list[np.ndarray]:
        """Return features for each node's depth and position among its siblings and in its page."""
        forest = self.forest
        parents = self.forest.parents
        roots = self.forest.roots
        sibling_counts = np.bincount(parents, forest.depths > 0)[parents]
        prose_before = lengths_to_offsets(forest.chars - forest.link_chars)[:-1]
        titles_before = lengths_to_offsets(forest.is_kind("title"))
        return [
            forest.depths,
            sibling_counts,
            _safe_ratio(self.prose * sibling_counts, self.prose[parents]),
            _safe_ratio(prose_before - prose_before[parents], self.prose[parents]),
            _safe_ratio(prose_before - prose_before[roots], self.prose[roots]),
            titles_before[1:] - titles_before[roots],
            self.titles[roots],
        ]

    def containers(self) -> list[np.ndarray]:
        """Return stats for the two nearest containers, plus title and most-prose indicators."""
        forest = self.forest
        container = forest.nearest(forest.is_kind("box", "cell"))
        paragraph_chars = forest.chars * forest.is_kind("paragraph")[forest.parents]
        container_prose = np.bincount(container, paragraph_chars, len(container))
        max_prose = forest.over_subtree(container_prose, np.maximum)[forest.roots]
        has_most_prose = (container_prose == max_prose) & (container_prose > 0)
        has_title = np.bincount(container, forest.is_kind("title"), len(container)) > 0
        stats = self.link_share, self.page_share, self.blocks, self.titles
        return [
            forest.over_subtree(has_most_prose) > 0,
            *[
                forest.over_ancestors(mask * 1, np.maximum) + mask[container]
                for mask in (has_most_prose, has_title)
            ],
            *[
                values[nodes]
                for nodes in (container, container[forest.parents[container]])
                for values in stats
            ],
        ]
