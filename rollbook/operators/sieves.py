"""Bloom filter prefiltering, to avoid shuffling rows that an operation would not change.

In a large table, few rows have a duplicate key or a missing parent. A key-only scan finds those
keys, and a Bloom filter of them is broadcast. Matching rows are then grouped or joined on their
actual keys, and all other rows skip the shuffle.

The filter has no false negatives, and its size is bounded. Exceeding its capacity only raises
the false positive rate, which affects performance but not results.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.cells import quote_identifier
from rollbook.session import (
    get_broadcast_threshold,
    estimate_size_in_bytes,
    is_deterministic,
)
from rollbook.sources.scratch import ScratchTable, materialize, requires_shuffle

WORTH_SIEVING_BYTES = 8 * 2**20

# A page is 64 words of 64 bits, so a filter is at most 16 MB. Each key sets four bits in one word.
KEYS_PER_PAGE = 192
MAX_PAGES = 2**15

# Column names or expressions.
Key = Sequence[str | Column]

_HASH = "_sieve_hash"
_PAGE = "_sieve_page"
_MIXED = "_sieve_mixed"
_WORDS = "_sieve_words"
_WORD = f"int({_MIXED} & 63)"
_BITS = " | ".join(
    f"shiftleft(1L, int(shiftright({_MIXED}, {6 * n}) & 63))" for n in range(1, 5)
)

# These types either cannot be hashed or may hash equal values differently.
_UNHASHABLE = re.compile(r"map<|\bvariant\b|\bcollate\b")


def should_prefilter(rows: DataFrame) -> bool:
    """Return whether the input is large, hashable and cheap to rescan, with broadcasts enabled."""
    if rows.isStreaming or get_broadcast_threshold(rows.sparkSession) < 0:
        return False
    if estimate_size_in_bytes(rows) <= WORTH_SIEVING_BYTES or not is_deterministic(
        rows
    ):
        return False
    return not any(
        _UNHASHABLE.search(dtype) for _, dtype in rows.dtypes
    ) and not requires_shuffle(rows)


def _hash_key(key: Key) -> Column:
    """Hash the key to 40 bits, which shrinks the shuffle and adds few false positives."""
    key_cols = [quote_identifier(col) if isinstance(col, str) else col for col in key]
    return F.shiftrightunsigned(F.xxhash64(*key_cols), 24).alias(_HASH)


def _with_filter_position(hashed_df: DataFrame, num_pages: int) -> DataFrame:
    return hashed_df.withColumns(
        {_PAGE: F.col(_HASH) % num_pages, _MIXED: F.xxhash64(_HASH)}
    )


@dataclass(frozen=True, eq=False)
class BloomPrefilter:
    """A Bloom filter that matches rows on ``key``, with occasional false positives.

    Matching is null-safe, and the key must have the same data types wherever it is used.
    ``BloomPrefilter()`` is a no-op filter that matches every row.
    """

    key: Key = ()
    table: DataFrame | None = None
    pages: int = 0

    @classmethod
    def _of_hashes(cls, hashes: DataFrame, key: Key) -> BloomPrefilter:
        if get_broadcast_threshold(hashes.sparkSession) < 0:
            return cls()
        scratch = ScratchTable(hashes.select(_HASH), count=F.count("*"))
        num_pages = min(scratch.totals["count"] // KEYS_PER_PAGE + 1, MAX_PAGES)
        words = _with_filter_position(scratch.rows, num_pages).groupBy(
            _PAGE, F.expr(_WORD).alias("word")
        )
        words = words.agg(F.expr(f"bit_or({_BITS}) AS bits"))
        pages_df = words.groupBy(_PAGE).agg(
            F.expr("map_from_entries(collect_list(struct(word, bits))) AS by_word")
        )
        word_array = F.expr(
            "transform(sequence(0, 63), word -> coalesce(by_word[word], 0L))"
        )
        filter_df = materialize(pages_df.select(_PAGE, word_array.alias(_WORDS)))
        scratch.discard()
        return cls(key, filter_df, num_pages)

    @classmethod
    def of(cls, values: DataFrame, key: Key) -> BloomPrefilter:
        """Build a filter from ``values``, which must have exactly one column per key column."""
        return cls._of_hashes(values.select(_hash_key(values.columns)), key)

    @classmethod
    def of_repeats(cls, rows: DataFrame, key: Key) -> BloomPrefilter:
        """Build a filter of the duplicate keys in ``rows``."""
        return cls._of_hashes(
            rows.groupBy(_hash_key(key)).count().where("count > 1"), key
        )

    @classmethod
    def of_shared(cls, left: DataFrame, right: DataFrame, key: Key) -> BloomPrefilter:
        """Build a filter of the keys present in both DataFrames."""
        left_hashes_df = left.select(_hash_key(key), F.lit(1).alias("side"))
        all_hashes_df = left_hashes_df.union(right.select(_hash_key(key), F.lit(2)))
        sides_df = all_hashes_df.groupBy(_HASH).agg(F.bit_or("side").alias("sides"))
        return cls._of_hashes(sides_df.where("sides = 3"), key)

    def flag(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a non-null boolean column ``name`` that is true for rows matching the filter."""
        if self.table is None:
            return rows.withColumn(name, F.lit(True))
        probe_df = _with_filter_position(
            rows.select("*", _hash_key(self.key)), self.pages
        )
        is_match = F.expr(f"(~get({_WORDS}, {_WORD}) & ({_BITS})) <=> 0").alias(name)
        joined_df = probe_df.join(F.broadcast(self.table), _PAGE, "left")
        return joined_df.select(*map(quote_identifier, rows.columns), is_match)

    def caught(self, rows: DataFrame) -> DataFrame:
        """Return the rows that match the filter, including any false positives."""
        if self.table is None:
            return rows
        return self.flag(rows, "_caught").where("_caught").drop("_caught")

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split the rows into possible matches and definite non-matches."""
        return self.caught(rows), self.flag(rows, "_caught").where("NOT _caught").drop(
            "_caught"
        )
