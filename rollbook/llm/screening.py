"""Bloom filter pruning that keeps most non-matching rows out of a selective join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Caps the broadcast at 2 ** 22 64-bit words, regardless of the number of keys.
BITMAP_BITS = 2**28


def split_by_bloom_filter(
    rows: DataFrame, table: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches with ``table`` on ``key``.

    The comparison is null-safe and uses a bitmap of the table's hashed keys. The false positive
    rate grows as the bitmap fills, but there are no false negatives.
    """
    bit_index_sql = f"pmod(xxhash64({key}), {BITMAP_BITS})"
    word_index = F.expr(f"{bit_index_sql} DIV 64")
    mask = F.expr(f"shiftleft(1L, int({bit_index_sql} % 64))")
    bitmap_df = table.groupBy(word_index.alias("word_no")).agg(
        F.bit_or(mask).alias("word")
    )
    joined_df = rows.join(
        F.broadcast(bitmap_df), word_index == F.col("word_no"), "left"
    )
    is_set = F.coalesce(F.col("word").bitwiseAND(mask) != 0, F.lit(False))
    return joined_df.where(is_set).select(rows.columns), joined_df.where(
        ~is_set
    ).select(rows.columns)
