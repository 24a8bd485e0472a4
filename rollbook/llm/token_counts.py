"""Token counting for unigram tokenizers, without materialising the tokens.

An Aho-Corasick automaton finds the vocabulary pieces in a word, and a Viterbi pass tracks only the
best score and its token count at each position. No lattice or backtracking is needed. The rules
follow the unigram models in ``tokenizers`` and SentencePiece:

* ties go to the path whose last piece starts earliest;
* a character that is not itself a piece may be treated as unknown, at the lowest score minus 10;
* unknowns count as one token per UTF-8 byte with byte fallback, or one per run without it.

Scores are summed per word in double precision, as in ``tokenizers``. SentencePiece sums over the
whole text in single precision, so rounding can turn nearly equal scores in a long text into a tie.
"""

from __future__ import annotations

import math
import re
from functools import lru_cache
from pathlib import Path

import ahocorasick
import sentencepiece
from pyspark.sql import DataFrame

from rollbook.llm.tasks import with_arrow_columns, sanitise_text

UNKNOWN_PENALTY = 10.0

# Limits for each worker's cache of per-word token counts.
WORD_CACHE_SIZE = 2**20
MAX_CACHED_WORD_LENGTH = 32

_WORD = re.compile("▁*[^▁]+|▁+")
_WHOLE_TEXT = re.compile(".+", re.DOTALL)


class _PieceCounter(dict):
    """Cache that maps each word to its token count, computed on first access."""

    def __init__(self, model_file: bytes):
        super().__init__()
        self._model = model = sentencepiece.SentencePieceProcessor(
            model_proto=model_file
        )
        special_token_checks = (
            model.is_unknown,
            model.is_control,
            model.is_unused,
            model.is_byte,
        )
        scores = {
            model.id_to_piece(token_id): model.get_score(token_id)
            for token_id in range(len(model))
            if not any(check(token_id) for check in special_token_checks)
        }
        self._automaton = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._automaton.add_word(piece, (len(piece), score))
        self._automaton.make_automaton()
        self._characters = {piece for piece in scores if len(piece) == 1}
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._byte_fallback = any(map(model.is_byte, range(len(model))))
        # Words can be counted independently only if no piece spans a word boundary.
        self._units = _WORD if all(map(_WORD.fullmatch, scores)) else _WHOLE_TEXT

    def __missing__(self, word: str) -> int:
        count = self._best_path_length(word)
        if len(word) <= MAX_CACHED_WORD_LENGTH:
            if len(self) >= WORD_CACHE_SIZE:
                self.clear()
            self[word] = count
        return count

    def _best_path_length(self, word: str) -> int:
        scores, counts, prev_unknown = [0.0], [0], False
        # Matches are ordered by end position, then longest first, so ">" gives ties to the longest.
        matches = self._automaton.iter(word)
        no_match = (-1, (0, 0.0))
        match_end, (length, score) = next(matches, no_match)
        for position, character in enumerate(word):
            best_score, count = -math.inf, 0
            while match_end == position:
                if scores[-length] + score > best_score:
                    best_score = scores[-length] + score
                    count = counts[-length] + 1
                match_end, (length, score) = next(matches, no_match)
            is_unknown = (
                character not in self._characters
                and scores[-1] + self._unknown_score > best_score
            )
            if is_unknown:
                increment = (
                    len(character.encode()) if self._byte_fallback else not prev_unknown
                )
                best_score = scores[-1] + self._unknown_score
                count = counts[-1] + increment
            prev_unknown = is_unknown
            scores.append(best_score)
            counts.append(count)
        return counts[-1]

    def count(self, text: str) -> int:
        """Count the tokens in ``text`` after applying the model's normalisation."""
        return sum(
            map(self.__getitem__, self._units.findall(self._model.normalize(text)))
        )


@lru_cache(maxsize=1)
def _load_counter(model_file: bytes) -> _PieceCounter:
    return _PieceCounter(model_file)


def count_tokens(docs: DataFrame, model_path: str, *, text: str = "text") -> DataFrame:
    """Add an ``n_tokens`` column, excluding BOS and EOS tokens. Null or empty texts get 0.

    The SentencePiece model at ``model_path`` is broadcast. Its pieces and scores are used as a
    unigram vocabulary regardless of the model type. Texts are never truncated. All rows are
    preserved, including duplicates, and an existing ``n_tokens`` column is overwritten.
    """
    model = docs.sparkSession.sparkContext.broadcast(Path(model_path).read_bytes())
    return with_arrow_columns(
        docs,
        "n_tokens bigint",
        lambda texts: [list(map(_load_counter(model.value).count, texts.to_pylist()))],
        sanitise_text(text),
    )
