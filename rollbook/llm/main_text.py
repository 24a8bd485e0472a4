"""Main text extraction (boilerplate removal) for web pages.

Gradient-boosted trees predict whether each DOM node contains main text, based on its subtree's text
and link density, its attribute keywords, its depth and its siblings. Tree-constrained decoding then
selects the most likely set of nodes in which no selected node has a dropped ancestor.

The model is trained on a bounded sample of nodes. Extraction is a single pass with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.cells import column
from rollbook.llm.arrays import to_list_array, offsets_to_row_indices, hash_integers
from rollbook.llm.boosting import BoostedTrees
from rollbook.llm.dom import Page
from rollbook.llm.dom_features import Forest
from rollbook.llm.page_layouts import MAIN_LETTER, generate_synthetic_page
from rollbook.llm.tasks import with_arrow_columns, map_batches, sanitise_text

SAMPLE_PAGES = 300
LAYOUT_PAGES = 1200
SAMPLE_NODES = 60_000

_EXAMPLES_SCHEMA = "lot bigint, holds_main boolean, features array<float>"


def _build_examples(
    forest: Forest, is_main: np.ndarray, page_keys: np.ndarray
) -> pa.RecordBatch:
    """Build one training example per node, with a sampling and sort key hashed from its page's."""
    features = forest.features()
    page_indices = offsets_to_row_indices(forest.bounds)
    node_keys = hash_integers(
        hash_integers(page_keys).view(np.int64)[page_indices]
        + forest.places
        - forest.roots
    )
    feature_vectors = to_list_array(
        np.arange(len(page_indices) + 1) * len(features), features.T.ravel()
    )
    columns = [
        node_keys.view(np.int64),
        forest.over_subtree(is_main) > 0,
        feature_vectors,
    ]
    return pa.record_batch(columns, ["lot", "holds_main", "features"])


def _generate_synthetic_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for batch in batches:
        forest = Forest(
            [Page(generate_synthetic_page(seed)) for seed in batch["id"].to_pylist()]
        )
        is_main = np.array([text.startswith(MAIN_LETTER) for text in forest.texts])
        yield _build_examples(forest, is_main, batch["id"].to_numpy()).columns


def _extract_crawled_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    for batch in batches:
        forest = Forest([Page(source) for source in batch["html"].to_pylist()])
        is_main = forest.marked_up_content()
        is_labelled = forest.over_subtree(is_main)[forest.roots] > 0
        for (start, end), ground_truth in zip(
            pairwise(forest.bounds), batch["wanted"].to_pylist()
        ):
            if ground_truth is not None:
                main_blocks = set(ground_truth.split("\n")) - {""}
                is_main[start:end] = [
                    text in main_blocks for text in forest.texts[start:end]
                ]
                is_labelled[start:end] = True
        yield _build_examples(forest, is_main, batch["lot"].to_numpy()).filter(
            is_labelled
        ).columns


@dataclass(frozen=True)
class MainTextExtractor:
    """A fitted main text extractor. The model is only a few kilobytes."""

    trees: BoostedTrees

    @classmethod
    def fit(
        cls,
        pages: DataFrame,
        *,
        html: str = "html",
        wanted: str | None = None,
        sample_pages: int = SAMPLE_PAGES,
        layout_pages: int = LAYOUT_PAGES,
        sample_nodes: int = SAMPLE_NODES,
    ) -> MainTextExtractor:
        """Train on up to ``sample_nodes`` nodes from ``sample_pages`` pages plus synthetic layouts.

        Labels come from the ground-truth main text in the ``wanted`` column, if given and non-null,
        and otherwise from the page's ``<article>`` or ``<main>`` element. Pages with neither are
        skipped. Pages and nodes are both sampled by content hash, so training is deterministic.
        """
        ground_truth = F.lit(None) if wanted is None else column(wanted)
        sample_df = pages.select(
            sanitise_text(html).alias("html"),
            ground_truth.cast("string").alias("wanted"),
        )
        sample_df = sample_df.withColumn("lot", F.xxhash64("html", "wanted"))
        sample_keys_df = (
            sample_df.select("lot").distinct().orderBy("lot").limit(sample_pages)
        )
        sample_df = sample_df.join(F.broadcast(sample_keys_df), "lot").dropDuplicates(
            ["lot"]
        )
        synthetic_df = map_batches(
            pages.sparkSession.range(layout_pages),
            _EXAMPLES_SCHEMA,
            _generate_synthetic_examples,
        )
        examples = map_batches(
            sample_df, _EXAMPLES_SCHEMA, _extract_crawled_examples
        ).union(synthetic_df)
        examples = examples.orderBy("lot").limit(sample_nodes).toArrow()
        if not len(examples):
            raise ValueError("there is no labelled page to learn from")
        features = (
            pc.list_flatten(examples["features"]).to_numpy().reshape(len(examples), -1)
        )
        return cls(
            BoostedTrees.fit(features.T.copy(), examples["holds_main"].to_numpy())
        )

    def _main_texts(self, sources: pa.Array) -> list:
        forest = Forest([Page(source) for source in sources.to_pylist()])
        is_main = (
            forest.decode(self.trees.log_odds(forest.features())) & (forest.chars > 0)
        ).tolist()
        page_slices = (slice(*bounds) for bounds in pairwise(forest.bounds))
        return [
            [
                "\n".join(compress(forest.texts[page], is_main[page]))
                for page in page_slices
            ]
        ]

    def extract(self, pages: DataFrame, *, html: str = "html") -> DataFrame:
        """Add a ``text`` column with the main text blocks in document order, one per line.

        Character references are decoded, and whitespace within a block, including ``<br>``, is
        collapsed to one space. Pages that are null, empty or have no main text give an empty string.
        All rows are preserved, including duplicates, and an existing ``text`` column is overwritten.
        """
        return with_arrow_columns(
            pages, "text string", self._main_texts, sanitise_text(html)
        )
