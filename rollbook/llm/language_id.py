"""Span-level language identification.

A word's script determines its candidate languages, which are scored by naive Bayes over character
n-grams. Viterbi decoding then finds the highest-scoring label sequence, with a penalty for each
language switch.

Training counts n-grams from all labelled texts into a fixed number of hash buckets per language.
Model size therefore depends only on the number of languages, and inference needs no shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.cells import column
from rollbook.llm.arrays import RangeHasher, to_list_array, lengths_to_offsets
from rollbook.llm.tasks import with_arrow_columns, map_batches, sanitise_text
from rollbook.llm.viterbi import decode_best_runs
from rollbook.llm.words import NUM_CODE_POINTS, TokenisedTexts, code_point_ranges

UNDETERMINED = "und"

# Unicode names of widely used scripts. All other letters are grouped into one extra script.
SCRIPTS = """
    Latin Greek Cyrillic Armenian Georgian Hebrew Arabic Thaana Devanagari Bengali Gurmukhi
    Gujarati Oriya Tamil Telugu Kannada Malayalam Sinhala Thai Lao Tibetan Myanmar Khmer Mongolian
    Ethiopic Hangul Hiragana Katakana Han
""".split()

MAX_LANGUAGES = 256
MIN_SCRIPT_FRACTION = 0.02
MAX_NGRAM_LENGTH = 4
SMOOTHING = 0.01

# In natural log units. A single word, such as a name, can never outweigh the switch penalty.
SWITCH_PENALTY = 10.0
MAX_WORD_EVIDENCE = 8.0

_BUCKET_BITS = 17
_NUM_BUCKETS = 2**_BUCKET_BITS
_NO_NGRAM = _NUM_BUCKETS
_NO_LETTER = 0
_OTHER_SCRIPT = 1
_SCRIPT_SLOTS = len(SCRIPTS) + 2
_NUM_SLOTS = _NUM_BUCKETS + _SCRIPT_SLOTS
_QUANTISATION_SCALE = 16
_EXCLUDED_SCORE = -(2**14)


@cache
def _build_script_table() -> np.ndarray:
    table = np.full(NUM_CODE_POINTS, _NO_LETTER, np.uint8)
    for span in code_point_ranges(r"\p{L}"):
        table[span] = _OTHER_SCRIPT
    for script_id, name in enumerate(SCRIPTS, _OTHER_SCRIPT + 1):
        for span in code_point_ranges(rf"\p{{Script={name}}}"):
            table[span][table[span] != _NO_LETTER] = script_id
    return table


class _WordFeatures:
    """Script and hashed n-gram features for the distinct words in a batch.

    ``grams`` has one column per character, including the space before each word, holding the
    buckets of the n-grams that start there. ``wholes`` holds each word's whole-word bucket.
    """

    def __init__(self, words: TokenisedTexts):
        vocab, self.numbers = words.distinct()
        self.columns = vocab.starts - 1
        self.widths = vocab.ends - vocab.starts + 1
        self.scripts = np.maximum.reduceat(
            _build_script_table()[vocab.points], self.columns
        )
        hasher = RangeHasher(vocab.points)
        shift = np.uint64(64 - _BUCKET_BITS)
        self.wholes = (hasher(self.columns, vocab.ends + 1) >> shift).astype(np.int64)
        remaining_chars = np.repeat(vocab.ends + 1, self.widths) - np.arange(
            len(vocab.points) - 1
        )
        self.grams = np.empty((MAX_NGRAM_LENGTH, len(remaining_chars)), np.int64)
        for length, row in enumerate(self.grams, 1):
            buckets = hasher.windows(length)[: len(row)] >> shift
            row[: len(buckets)] = buckets
            row[remaining_chars < length] = _NO_NGRAM

    def counts(self) -> np.ndarray:
        """Return the count for each hash bucket, followed by the word count for each script."""
        word_counts = np.bincount(self.numbers) * (self.scripts != _NO_LETTER)
        bucket_counts = np.bincount(self.wholes, word_counts, _NUM_BUCKETS + 1)
        column_counts = np.repeat(word_counts.astype(np.float64), self.widths)
        for row in self.grams:
            bucket_counts += np.bincount(row, column_counts, _NUM_BUCKETS + 1)
        script_counts = np.bincount(self.scripts, word_counts, _SCRIPT_SLOTS)
        return np.concatenate([bucket_counts[:_NUM_BUCKETS], script_counts]).astype(
            np.int64
        )

    def sums(self, weights: np.ndarray) -> np.ndarray:
        """Sum the bucket weights for each distinct word."""
        column_sums = weights.take(self.grams).sum(axis=0, dtype=np.int64)
        return np.add.reduceat(column_sums, self.columns) + weights[self.wholes]


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
    counts = defaultdict(lambda: np.zeros(_NUM_SLOTS, np.int64))
    for batch in batches:
        for language in batch["language"].unique().to_pylist():
            texts = batch["text"].filter(pc.equal(batch["language"], language))
            counts[language] += _WordFeatures(
                TokenisedTexts.of(texts.to_pylist())
            ).counts()
    for language, slot_counts in counts.items():
        slots = np.flatnonzero(slot_counts)
        yield [language * _NUM_SLOTS + slots, slot_counts[slots]]


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identifier, with ``languages`` sorted by descending training word count."""

    languages: list[str]
    weights: np.ndarray  # [language, bucket]: quantised log probability
    writes: np.ndarray  # [language, script]: whether the language uses the script

    @classmethod
    def fit(
        cls, docs: DataFrame, *, label: str = "lang", text: str = "text"
    ) -> LanguageModel:
        """Train on all rows with a non-null label, without deduplicating them.

        Labels whose texts contain no letters are skipped. More than ``MAX_LANGUAGES`` distinct
        labels raises ``ValueError``, which ensures the model fits in a task's memory.
        """
        labelled_df = docs.where(column(label).isNotNull())
        label_text = column(label).cast("string")
        labels = labelled_df.select(label_text).distinct().take(MAX_LANGUAGES + 1)
        names = sorted(name for name, in labels)
        if len(names) > MAX_LANGUAGES:
            raise ValueError(f"{label} has more than {MAX_LANGUAGES} different values")
        label_index = (
            F.array_position(F.lit(names).cast("array<string>"), label_text) - 1
        )
        labelled_df = labelled_df.select(
            label_index.alias("language"), sanitise_text(text).alias("text")
        )
        partial_counts_df = map_batches(
            labelled_df, "slot int, count bigint", _count_features
        )
        totals = (
            partial_counts_df.groupBy("slot")
            .agg(F.sum("count").alias("count"))
            .toArrow()
        )
        counts = np.zeros((len(names), _NUM_SLOTS), np.float32)
        counts.flat[totals["slot"].to_numpy()] = totals["count"].to_numpy()

        word_counts = counts[:, _NUM_BUCKETS:].sum(axis=1)
        order = np.argsort(-word_counts, kind="stable")[: np.count_nonzero(word_counts)]
        weights = np.zeros((len(order), _NUM_BUCKETS + 1), np.int16)
        for row, language in zip(weights, order):
            bucket_counts = counts[language, :_NUM_BUCKETS]
            probs = (
                1 - SMOOTHING
            ) * bucket_counts / bucket_counts.sum() + SMOOTHING / _NUM_BUCKETS
            row[:_NUM_BUCKETS] = np.rint(np.log(probs) * _QUANTISATION_SCALE)
        uses_script = (
            counts[order, _NUM_BUCKETS:]
            >= MIN_SCRIPT_FRACTION * word_counts[order, None]
        )
        return cls([names[language] for language in order], weights, uses_script)

    def _word_scores(self, features: _WordFeatures) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate languages for the batch's scripts and their per-word scores.

        The last row is the undetermined label, the fallback for words with no candidate language.
        """
        candidates = np.flatnonzero(
            self.writes[:, np.unique(features.scripts)].any(axis=1)
        )
        allowed = self.writes[candidates][:, features.scripts]
        scores = np.full(
            (len(candidates) + 1, len(features.scripts)), _EXCLUDED_SCORE, np.int16
        )
        scores[-1, ~allowed.any(axis=0)] = 0
        if len(candidates):
            sums = np.array(
                [features.sums(self.weights[language]) for language in candidates]
            )
            # Scale down because overlapping n-grams count the same evidence several times.
            relative_scores = (
                sums - sums.max(axis=0, where=allowed, initial=sums.min())
            ) // MAX_NGRAM_LENGTH
            scores[:-1][allowed] = np.maximum(
                relative_scores, -MAX_WORD_EVIDENCE * _QUANTISATION_SCALE
            )[allowed]
        return candidates, scores

    def _label(self, texts: pa.Array, penalty: int) -> list:
        words = TokenisedTexts.of(texts.to_pylist())
        features = _WordFeatures(words)
        candidates, scores = self._word_scores(features)
        has_letters = features.scripts[features.numbers] != _NO_LETTER
        words = words.where(has_letters)
        scores = scores.take(features.numbers[has_letters], axis=1)
        runs, states = decode_best_runs(scores, words.bounds, penalty)

        unknown_id = len(self.languages)
        names = pa.array([*self.languages, UNDETERMINED])
        labels = np.append(candidates, unknown_id)[states]
        text_indices = words.text_numbers[runs[:-1]]
        starts = words.starts[runs[:-1]]
        ends = words.ends[runs[1:] - 1]
        spans = pa.StructArray.from_arrays(
            [
                names.take(labels),
                starts - words.origins[text_indices],
                ends - words.origins[text_indices],
            ],
            ["lang", "start", "end"],
        )
        char_counts = np.zeros((len(texts), unknown_id + 1), np.int64)
        np.add.at(
            char_counts,
            (text_indices, labels),
            np.diff(lengths_to_offsets(words.ends - words.starts)[runs]),
        )
        total_chars = char_counts.sum(axis=1)
        char_counts[:, unknown_id] = 0
        return [
            names.take(
                np.where(total_chars > 0, char_counts.argmax(axis=1), unknown_id)
            ),
            char_counts.max(axis=1) / np.maximum(total_chars, 1),
            to_list_array(
                lengths_to_offsets(np.bincount(text_indices, minlength=len(texts))),
                spans,
            ),
        ]

    def identify(
        self,
        docs: DataFrame,
        *,
        text: str = "text",
        switch_penalty: float = SWITCH_PENALTY,
    ) -> DataFrame:
        """Add ``lang_pred``, ``lang_share`` and ``lang_spans`` columns, using only the text.

        Spans are ``(lang, start, end)``, labelled ``und`` if no trained language uses their script.
        ``lang_pred`` is the trained language with the largest share of word characters, with ties
        broken by training word count. It is ``und``, with share 0, only if the text is null or has
        no letters, or the model is empty. All rows are preserved, including duplicates, and
        existing columns with the output names are overwritten.
        """
        if not 0 <= switch_penalty <= 400:
            raise ValueError("switch_penalty must be between 0 and 400")
        broadcast_model = docs.sparkSession.sparkContext.broadcast(self)
        penalty = round(switch_penalty * _QUANTISATION_SCALE)
        return with_arrow_columns(
            docs,
            "lang_pred string, lang_share double, "
            "lang_spans array<struct<lang: string, start: bigint, end: bigint>>",
            lambda texts: broadcast_model.value._label(texts, penalty),
            sanitise_text(text),
        )

    def keep_identified(
        self, docs: DataFrame, *, text: str = "text", min_share: float = 0.5
    ) -> DataFrame:
        """Return, unchanged, the rows where a trained language's share is at least ``min_share``.

        Texts without letters are always dropped. An empty model keeps all other rows.
        """
        packed_df = docs.select(F.struct("*").alias("row"), column(text).alias("text"))
        threshold = min_share if self.languages else 0
        is_identified = (F.size("lang_spans") > 0) & (F.col("lang_share") >= threshold)
        return self.identify(packed_df).where(is_identified).select("row.*")
