"""Vectorised word tokenisation that avoids creating a Python object per word."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex

from rollbook.llm.arrays import (
    RangeHasher,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
)

NUM_CODE_POINTS = sys.maxunicode + 1
SPACE = ord(" ")

# Scripts that are written without spaces between words.
_UNSPACED_SCRIPTS = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)
_SINGLE_CHAR_WORD_FLAG = np.uint32(1 << 31)


def split_on_whitespace(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase A-Z and split on ASCII whitespace, returning the words and per-text offsets."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = word_lists.values
    offsets = word_lists.offsets.to_numpy()
    is_empty = pc.binary_length(words).to_numpy() == 0
    if is_empty.any():
        words = words.filter(~is_empty)
        offsets = lengths_to_offsets(~is_empty)[offsets]
    return words, offsets.astype(np.int64)


@cache
def _assigned_planes() -> str:
    return (
        np.arange(0x40000, dtype="<u4").tobytes().decode("utf-32-le", "surrogatepass")
    )


def code_point_ranges(character_class: str) -> Iterator[slice]:
    """Yield the code point ranges matched by a character class of the ``regex`` package."""
    for match in regex.finditer(f"{character_class}+", _assigned_planes()):
        yield slice(*match.span())


@cache
def _build_case_fold_table() -> np.ndarray:
    """Build a lookup table that case-folds letters, marks and digits and maps the rest to a space.

    Characters from unspaced scripts are flagged as single-character words.
    """
    table = np.full(NUM_CODE_POINTS, SPACE, np.uint32)
    for span in code_point_ranges(r"[\p{L}\p{M}\p{N}]"):
        table[span] = np.arange(span.start, span.stop)
    for letter in regex.findall(r"[\p{Lu}\p{Lt}\p{Ll}]", _assigned_planes()):
        folded = letter.casefold()
        table[ord(letter)] = ord(folded if len(folded) == 1 else letter.lower()[0])
    for span in code_point_ranges(_UNSPACED_SCRIPTS):
        table[span][table[span] != SPACE] |= _SINGLE_CHAR_WORD_FLAG
    return table


@dataclass(frozen=True)
class TokenisedTexts:
    """A batch of texts tokenised into case-folded words: runs of letters, marks and digits.

    In scripts written without spaces, each character is a separate word.
    """

    points: (
        np.ndarray
    )  # case-folded code points of all texts; non-word characters become spaces
    starts: np.ndarray  # start offset of each word in ``points``
    ends: np.ndarray
    origins: (
        np.ndarray
    )  # start offset of each text in ``points``, plus a final end offset

    @classmethod
    def of(cls, texts: Sequence[str]) -> TokenisedTexts:
        """Tokenise ``texts`` into words."""
        joined = " ".join(["", *texts, ""]).encode("utf-32-le")
        code_points = _build_case_fold_table().take(np.frombuffer(joined, "<u4"))
        is_word_char = code_points != SPACE
        is_joinable = is_word_char & (code_points < _SINGLE_CHAR_WORD_FLAG)
        is_boundary = ~(is_joinable[:-1] & is_joinable[1:])
        code_points &= ~_SINGLE_CHAR_WORD_FLAG
        return cls(
            code_points,
            np.flatnonzero(is_word_char[1:] & is_boundary) + 1,
            np.flatnonzero(is_word_char[:-1] & is_boundary) + 1,
            lengths_to_offsets([len(text) + 1 for text in texts]) + 1,
        )

    @cached_property
    def bounds(self) -> np.ndarray:
        """Offsets that delimit each text's words."""
        return np.searchsorted(self.starts, self.origins)

    @cached_property
    def text_numbers(self) -> np.ndarray:
        """Index of the text that contains each word."""
        return offsets_to_row_indices(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return RangeHasher(self.points)(self.starts, self.ends)

    def where(self, selection: np.ndarray) -> TokenisedTexts:
        """Filter to the selected words, preserving their offsets."""
        return TokenisedTexts(
            self.points, self.starts[selection], self.ends[selection], self.origins
        )

    def distinct(self) -> tuple[TokenisedTexts, np.ndarray]:
        """Return the vocabulary as one space-separated text, and each word's index into it."""
        word_ids, hashes = pd.factorize(self.hashes())
        representatives = np.empty(len(hashes), np.int64)
        representatives[word_ids] = np.arange(len(word_ids))
        lengths = self.ends[representatives] - self.starts[representatives]
        space_offsets = lengths_to_offsets(lengths + 1)
        code_points = np.empty(space_offsets[-1] + 1, np.uint32)
        code_points[1:] = self.points[
            concat_ranges(self.starts[representatives], lengths + 1)
        ]
        code_points[space_offsets] = SPACE
        return (
            TokenisedTexts(
                code_points,
                space_offsets[:-1] + 1,
                space_offsets[1:],
                np.array([1, len(code_points)]),
            ),
            word_ids,
        )
