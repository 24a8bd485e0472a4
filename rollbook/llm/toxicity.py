"""Toxicity scoring using ordinal regression on word and word-prefix features.

Each feature value is the square root of its relative term frequency, so scores reflect the
proportion of toxic content rather than text length. The model is trained on a bounded sample of
the labelled documents and has a weight for every feature in that sample. Scoring is a single pass
with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.cells import column
from rollbook.llm.arrays import RangeHasher, find_run_offsets
from rollbook.llm.ordinal import CooMatrix, fit_ordinal, sigmoid
from rollbook.llm.simhash import MAX_DISTANCE, with_simhash
from rollbook.llm.tasks import with_arrow_columns, sanitise_text
from rollbook.llm.words import TokenisedTexts

SAMPLE_ROWS = 20_000
PREFIX_LENGTHS = (4, 5, 6, 7)
L2_PENALTY = 0.1

# Smoothing term added to each word count, so that one word cannot dominate a very short text.
_LENGTH_PRIOR = 20
# Document frequency at which a feature's trend gets half weight as evidence.
_TEXTS_PRIOR = 3
# Trend z-score that is equally likely to be noise or signal.
_TREND_SHRINKAGE = 2
_BYTES_PER_BATCH = 2**19


def _vectorise(
    texts: pa.Array, features: pd.Index | None = None
) -> tuple[CooMatrix, pd.Index]:
    """Return the feature matrix and feature hashes. ``features`` defaults to all in ``texts``."""
    words = TokenisedTexts.of(texts.to_pylist())
    vocab, word_ids = words.distinct()
    # Whole words are hashed with their trailing space to distinguish them from prefixes.
    prefix_ends = [vocab.starts + length for length in PREFIX_LENGTHS]
    is_valid = np.array([vocab.ends, *prefix_ends]) <= vocab.ends
    ends = np.minimum([vocab.ends + 1, *prefix_ends], vocab.ends + 1)
    hashes = RangeHasher(vocab.points)(vocab.starts, ends)[is_valid]
    if features is None:
        features = pd.Index(pd.unique(hashes))
    columns = np.full(is_valid.shape, -1)
    columns[is_valid] = features.get_indexer(hashes)

    matched_words = np.flatnonzero((columns >= 0).any(axis=0)[word_ids])
    feature_ids = columns[:, word_ids[matched_words]]
    num_columns = max(len(features), 1)
    flat_indices = (words.text_numbers[matched_words] * num_columns + feature_ids)[
        feature_ids >= 0
    ]
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    rows = flat_indices // num_columns
    values = np.sqrt(counts / (np.diff(words.bounds)[rows] + _LENGTH_PRIOR))
    return (
        CooMatrix(
            rows, flat_indices % num_columns, values, (len(texts), len(features))
        ),
        features,
    )


def _sample_training_data(docs: DataFrame, labels: DataFrame, size: int) -> pa.Table:
    """Sample up to ``size`` distinct (text, grade) pairs, with each text's digest and SimHash."""
    docs = docs.withColumn("digest", F.xxhash64("text"))
    pairs = docs.drop("text").join(labels, "id").groupBy("digest", "grade")
    deduplicated = pairs.agg(F.min("id").alias("id"))
    sampled = deduplicated.orderBy(F.xxhash64("id"), "id", "digest").limit(size)
    texts = docs.join(F.broadcast(sampled), ["id", "digest"])
    return with_simhash(texts.select("digest", "grade", "text").distinct()).toArrow()


def _compute_sample_weights(fingerprints: np.ndarray, grades: np.ndarray) -> np.ndarray:
    """Return weights that sum to 1 per connected component of same-grade near-duplicates."""
    fingerprints = fingerprints.view(np.uint64)
    weights = np.ones(len(grades))
    unvisited = np.ones(len(grades), bool)
    for root in range(len(grades)):
        if unvisited[root]:
            unvisited[root], component = False, [root]
            for member in component:
                distances = np.bitwise_count(fingerprints ^ fingerprints[member])
                is_neighbour = (
                    unvisited & (distances <= MAX_DISTANCE) & (grades == grades[root])
                )
                unvisited[is_neighbour] = False
                component.extend(np.flatnonzero(is_neighbour))
            weights[component] = 1 / len(component)
    return weights


def _iter_text_blocks(texts: pa.ChunkedArray, order: np.ndarray) -> Iterator[pa.Array]:
    """Yield the texts in ``order``, in blocks of roughly ``_BYTES_PER_BATCH`` bytes."""
    cumulative_bytes = np.cumsum(pc.binary_length(texts).to_numpy()[order])
    for start, end in pairwise(find_run_offsets(cumulative_bytes // _BYTES_PER_BATCH)):
        yield pa.array([texts[row].as_py() for row in order[start:end].tolist()])


def _vectorise_blocks(blocks: Iterable[pa.Array]) -> tuple[CooMatrix, pd.Index]:
    """Build one feature matrix from all blocks, growing it in place to avoid a second copy."""
    hashes, row_lengths, offsets = [], [], [0]
    columns, values = bytearray(), bytearray()
    for texts in blocks:
        block, block_features = _vectorise(texts)
        hashes.append(block_features.to_numpy())
        row_lengths.extend(np.bincount(block.rows, minlength=len(texts)))
        offsets.append(offsets[-1] + len(block.values))
        columns += block.columns.astype(np.int32).tobytes()
        values += block.values.astype(np.float32).tobytes()
    features = pd.Index(pd.unique(np.concatenate([np.zeros(0, np.uint64), *hashes])))
    columns = np.frombuffer(columns, np.int32)
    values = np.frombuffer(values, np.float32)
    for block_features, (start, end) in zip(hashes, pairwise(offsets)):
        columns[start:end] = features.get_indexer(block_features)[columns[start:end]]
    rows = np.repeat(
        np.arange(len(row_lengths), dtype=np.min_scalar_type(len(row_lengths))),
        row_lengths,
    )
    return CooMatrix(rows, columns, values, (len(row_lengths), len(features))), features


def _compute_feature_scales(
    matrix: CooMatrix, grades: np.ndarray, sample_weights: np.ndarray
) -> np.ndarray:
    """Compute feature scales from a Cochran-Armitage trend test of presence against grade.

    Insignificant trends are shrunk because they are enough to overfit a small sample. Scales are
    never 0: a feature equally present in all grades may still discriminate by its frequency.
    """
    if len(np.unique(grades)) < 2:
        return np.ones(matrix.shape[1])
    presence = replace(matrix, values=np.broadcast_to(1.0, matrix.values.shape))
    deviations = grades - np.average(grades, weights=sample_weights)
    doc_freqs = presence.transposed_times(sample_weights)
    variances = (
        doc_freqs
        * (1 - doc_freqs / sample_weights.sum())
        * np.average(deviations**2, weights=sample_weights)
    )
    deviation_sums = presence.transposed_times(sample_weights * deviations)
    z_scores = np.maximum(
        np.abs(deviation_sums) / np.sqrt(np.maximum(variances, 1e-9)), 1
    )
    evidence = z_scores * doc_freqs / (doc_freqs + _TEXTS_PRIOR)
    # Lower the threshold to keep weak features when the sample is too small to have strong ones.
    noise_threshold = min(_TREND_SHRINKAGE, evidence.max(initial=0) / 3)
    return z_scores * sigmoid(evidence**2 - noise_threshold**2)


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal model with a weight per feature and thresholds between adjacent sorted ``grades``."""

    features: pd.Index
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        grades: DataFrame,
        *,
        key: str = "doc_id",
        text: str = "text",
        sample_rows: int = SAMPLE_ROWS,
        ridge: float = L2_PENALTY,
    ) -> SeverityModel:
        """Fit to ``grades``, which holds ``key`` and an integer ``grade`` (0 means non-toxic).

        At most ``sample_rows`` documents are sampled by key hash. Duplicates with the same grade
        count once: exact duplicates are dropped before sampling, and near-duplicates share a total
        weight of 1. Rows with a null key or grade are ignored, and a key with multiple grades uses
        the highest. If all grades are equal, the model always predicts that grade. If there are no
        grades, it predicts 0.
        """
        labels = grades.select(
            column(key).alias("id"), F.col("grade").cast("int")
        ).dropna()
        labels = labels.groupBy("id").agg(F.max("grade").alias("grade"))
        texts = docs.select(column(key).alias("id"), sanitise_text(text).alias("text"))
        sample = _sample_training_data(texts, labels, sample_rows)
        order = np.lexsort([sample[name].to_numpy() for name in ("grade", "digest")])
        sample_grades = sample["grade"].to_numpy()[order]
        sample_weights = _compute_sample_weights(
            sample["simhash"].to_numpy()[order], sample_grades
        )
        matrix, features = _vectorise_blocks(_iter_text_blocks(sample["text"], order))
        del sample

        # Scaling by trend makes the L2 penalty regularise weak features more than strong ones.
        scales = _compute_feature_scales(matrix, sample_grades, sample_weights).astype(
            np.float32
        )
        matrix.scale_columns(scales)
        levels, ranks = np.unique(sample_grades, return_inverse=True)
        weights, thresholds = fit_ordinal(matrix, ranks, ridge, sample_weights)
        return cls(
            features,
            weights * scales,
            thresholds,
            levels if len(levels) else np.array([0]),
        )

    def _predict(self, texts: pa.Array) -> list:
        margins = _vectorise(texts, self.features)[0].times(self.weights)
        tail_probs = sigmoid(margins[:, None] - [-np.inf, *self.thresholds, np.inf])
        grade_probs = -np.diff(tail_probs, axis=1)
        return [
            grade_probs @ self.grades,
            self.grades[np.searchsorted(self.thresholds, margins)],
            tail_probs[:, np.searchsorted(self.grades, 1)],
        ]

    def score(self, docs: DataFrame, *, text: str = "text") -> DataFrame:
        """Add ``severity`` (expected grade), ``grade`` (median grade) and ``toxic_probability``.

        ``toxic_probability`` is the probability of a grade above 0. A text exactly on a threshold
        gets the lower grade. Null and empty texts score as texts with no known features. All rows
        are preserved, including duplicates, and existing columns with these names are overwritten.
        """
        ddl = "severity double, grade int, toxic_probability double"
        return with_arrow_columns(docs, ddl, self._predict, sanitise_text(text))
