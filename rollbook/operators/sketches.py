"""Approximate key checks that use sketches to bound memory and minimise shuffle size."""

from __future__ import annotations

import math
import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from rollbook.functions.cells import any_missing, column, quote_identifier
from rollbook.operators.columns import require_fields

# 2**14 registers give a standard error of 0.8%.
HLL_PRECISION = 14

# Sketches are pre-aggregated into this many groups, so that no single task has to merge them all.
MERGE_GROUPS = 256

# Each Bloom filter block has 8 words, and a key sets one bit per word. At 24 keys per block,
# the false positive rate is about 1 in 4,000.
WORDS_PER_BLOCK = 8
KEYS_PER_BLOCK = 24


def _group_for_merge(df: DataFrame) -> GroupedData:
    return df.groupBy(F.spark_partition_id() % MERGE_GROUPS)


def estimate_distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row: ``total_rows``, ``null_key_rows`` and the non-null ``distinct_estimate``."""
    has_null_key = any_missing(*require_fields(df, *keys))
    sketch = F.hll_sketch_agg(
        F.when(~has_null_key, F.xxhash64(*map(quote_identifier, keys))), HLL_PRECISION
    )
    partial_df = _group_for_merge(df).agg(
        F.count("*").alias("rows"),
        F.count_if(has_null_key).alias("nulls"),
        sketch.alias("sketch"),
    )
    return partial_df.agg(
        F.zeroifnull(F.sum("rows")).alias("total_rows"),
        F.zeroifnull(F.sum("nulls")).alias("null_key_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_estimate"),
    )


def frequent_values(df: DataFrame, col_name: str, support: float = 0.01) -> DataFrame:
    """Return ``(column_name, key_value, estimated_rows, total_rows)`` for non-null heavy hitters.

    Every value with a relative frequency of at least ``support`` is reported, and none below half
    that. The sketch tracks enough values to keep its error under a tenth of ``support``.
    """
    max_tracked = math.ceil(40 / support)
    k = math.ceil(2 / support)
    partial_df = _group_for_merge(df).agg(
        F.expr(
            f"approx_top_k_accumulate(string({quote_identifier(col_name)}), {max_tracked})"
        ).alias("sketch"),
        F.count("*").alias("rows"),
    )
    top_k_sql = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {k})"
    )
    merged_df = partial_df.groupBy(F.lit(col_name).alias("column_name")).agg(
        F.expr(top_k_sql).alias("top"), F.sum("rows").alias("total_rows")
    )
    top_k_df = merged_df.select(
        "column_name",
        F.inline("top").alias("key_value", "estimated_rows"),
        "total_rows",
    )
    is_frequent = F.col("estimated_rows") >= 0.75 * support * F.col("total_rows")
    return top_k_df.where(F.isnotnull("key_value") & is_frequent)


def _block_and_bits(key: str, num_blocks: int) -> tuple[Column, list[Column]]:
    """Return a key's block index and one-bit mask per word. Keys are always hashed as strings."""
    key_sql = f"string({quote_identifier(key)})"
    masks = [
        F.expr(
            f"shiftleft(1L, int(shiftright(xxhash64('bits', {key_sql}), {6 * word}) & 63))"
        )
        for word in range(WORDS_PER_BLOCK)
    ]
    return F.expr(f"pmod(xxhash64('block', {key_sql}), {num_blocks})"), masks


@dataclass(frozen=True)
class KeyFilter:
    """A blocked Bloom filter of about 3 bytes per key, stored as a table with one row per block.

    The table is built, stored and probed in parallel, so it need not fit on one machine.
    """

    table: DataFrame

    @classmethod
    def of(cls, df: DataFrame, key: str) -> KeyFilter:
        """Build a filter from a column's non-null values."""
        non_null_df = df.where(column(key).isNotNull())
        num_blocks = non_null_df.count() // KEYS_PER_BLOCK + 1
        block, masks = _block_and_bits(key, num_blocks)
        words = [F.bit_or(mask).alias(f"word_{i}") for i, mask in enumerate(masks)]
        filter_df = non_null_df.groupBy(block.alias("block")).agg(*words)
        return cls(filter_df.withColumn("blocks", F.lit(num_blocks).cast("bigint")))

    def surely_absent(self, keys_df: DataFrame, key: str) -> DataFrame:
        """Return rows of ``keys_df`` (one per key) whose key is definitely not in the filter."""
        first_row = self.table.select("blocks").first()
        if first_row is None:
            return keys_df
        block, masks = _block_and_bits(key, first_row.blocks)
        bits_set = [
            F.col(f"word_{i}").bitwiseAND(mask) != 0 for i, mask in enumerate(masks)
        ]
        might_contain = reduce(operator.and_, bits_set, block == F.col("block"))
        return keys_df.join(self.table, might_contain, "left_anti")
