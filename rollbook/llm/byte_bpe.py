"""Byte-level BPE encoding and decoding with tiktoken and a local rank file.

The file is read once and broadcast; its size does not depend on the corpus. No shuffle is needed.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import cached_property, lru_cache
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.cells import column
from rollbook.llm.arrays import to_list_array, lengths_to_offsets
from rollbook.llm.tasks import with_arrow_columns, sanitise_text

# Pre-tokenization regex: splits text into pieces that BPE encodes independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

CHUNK_CHARS = 2**15

# Positions that are piece boundaries regardless of context: where whitespace begins, and
# where punctuation follows a Latin letter, a digit, a kana or an ideograph.
_SAFE_BOUNDARY = re.compile(
    r"(?<=\S)(?=[ \t\n\r])|(?<=[A-Za-z0-9ぁ-んァ-ン一-龥])(?=[!-/:-@、。，])"
)

# tiktoken's regex engine overflows its stack on a piece of about a million characters.
_MAX_MATCH_LENGTH = 2**18


def split_at_safe_boundaries(text: str, size: int = CHUNK_CHARS) -> Iterator[str]:
    """Yield chunks of at least ``size`` characters (except the last), preserving tokenization."""
    start = 0
    while len(text) - start > size and (
        boundary := _SAFE_BOUNDARY.search(text, start + size)
    ):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


class _Codec:
    """Encodes and decodes Arrow columns using a single BPE rank file."""

    def __init__(self, rank_file: bytes):
        entries = (line.split() for line in rank_file.splitlines() if line.strip())
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        self._texts = self._encoding(SPLIT_PATTERN)

    def _encoding(self, pattern: str) -> tiktoken.Encoding:
        return tiktoken.Encoding(
            "local", pat_str=pattern, mergeable_ranks=self._ranks, special_tokens={}
        )

    @cached_property
    def _single_pieces(self) -> tiktoken.Encoding:
        return self._encoding(r"(?s).+")

    def _encode_chunk(self, chunk: str) -> np.ndarray:
        if len(chunk) <= _MAX_MATCH_LENGTH:
            ids = self._texts.encode_ordinary(chunk)
        else:
            pieces = map(
                self._single_pieces.encode_ordinary, regex.findall(SPLIT_PATTERN, chunk)
            )
            ids = [token for piece in pieces for token in piece]
        return np.fromiter(ids, np.int32, len(ids))

    def encode(self, texts: pa.Array, chunk_chars: int) -> pa.ListArray:
        rows = [
            np.concatenate(
                [
                    self._encode_chunk(chunk)
                    for chunk in split_at_safe_boundaries(text, chunk_chars)
                ]
            )
            for text in texts.to_pylist()
        ]
        return to_list_array(
            lengths_to_offsets([len(ids) for ids in rows]), np.concatenate(rows)
        )

    def decode(self, rows: pa.ListArray) -> list[bytes | None]:
        ids = rows.flatten().to_numpy()
        offsets = lengths_to_offsets(pc.list_value_length(rows).to_numpy())
        return [self._decode_row(ids[start:end]) for start, end in pairwise(offsets)]

    def _decode_row(self, ids: np.ndarray) -> bytes | None:
        chunks = (
            ids[i : i + CHUNK_CHARS].tolist() for i in range(0, len(ids), CHUNK_CHARS)
        )
        try:
            return b"".join(map(self._texts.decode_bytes, chunks))
        except (KeyError, OverflowError):
            return None


@lru_cache(maxsize=2)
def _load_codec(rank_file: bytes) -> _Codec:
    return _Codec(rank_file)


def _broadcast_rank_file(df: DataFrame, rank_path: str) -> Broadcast[bytes]:
    return df.sparkSession.sparkContext.broadcast(Path(rank_path).read_bytes())


def encode(
    docs: DataFrame,
    rank_path: str,
    *,
    text: str = "text",
    chunk_chars: int = CHUNK_CHARS,
) -> DataFrame:
    """Add ``token_ids``. Null or empty text has no tokens; special tokens are encoded as plain text.

    Long texts are encoded in chunks of about ``chunk_chars``, which does not affect the ids. All
    rows are kept, including duplicates, and an existing ``token_ids`` column is overwritten.
    """
    ranks = _broadcast_rank_file(docs, rank_path)
    return with_arrow_columns(
        docs,
        "token_ids array<int>",
        lambda texts: [_load_codec(ranks.value).encode(texts, chunk_chars)],
        sanitise_text(text),
    )


def decode(df: DataFrame, rank_path: str, *, ids: str = "token_ids") -> DataFrame:
    """Add ``decoded``, the tokens' raw bytes, which may start or end mid-character.

    A null array decodes to empty bytes. An array with a null or out-of-vocabulary id gives null.
    """
    ranks = _broadcast_rank_file(df, rank_path)
    filled_ids = F.transform(column(ids), lambda token: F.coalesce(token, F.lit(-1)))
    return with_arrow_columns(
        df,
        "decoded binary",
        lambda id_lists: [_load_codec(ranks.value).decode(id_lists)],
        F.coalesce(filled_ids, F.array()),
    )


def round_trip(
    docs: DataFrame,
    rank_path: str,
    *,
    text: str = "text",
    chunk_chars: int = CHUNK_CHARS,
) -> DataFrame:
    """Apply ``encode`` and then ``decode`` in a single pass through the Python worker."""
    ranks = _broadcast_rank_file(docs, rank_path)

    def encode_and_decode(texts: pa.Array) -> list:
        codec = _load_codec(ranks.value)
        ids = codec.encode(texts, chunk_chars)
        return [ids, codec.decode(ids)]

    return with_arrow_columns(
        docs,
        "token_ids array<int>, decoded binary",
        encode_and_decode,
        sanitise_text(text),
    )
