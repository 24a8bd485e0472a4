"""Row indexes and running totals without a single-partition sort.

Rows are ordered by a unique integer. Dropping its low ``BLOCK_BITS`` bits splits the table
into blocks of at most ``2 ** BLOCK_BITS`` rows, regardless of the value distribution. Rows
are numbered within their block, then offset by the total size of the preceding blocks.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate, pairwise

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.cells import column
from rollbook.operators.coercion import apply_schema
from rollbook.operators.columns import (
    LINE_ID,
    available_columns,
    create_literal_df,
    union_all,
)
from rollbook.operators.joins import fits_broadcast
from rollbook.session import estimate_size_in_bytes, get_shuffle_partitions
from rollbook.sources.scratch import ScratchTable, materialize, requires_shuffle

BLOCK_BITS = 18
MAX_LISTED_BLOCKS = 20_000
MAX_BROADCAST_BLOCKS = 2**20
SORTED_ROWS_PER_TASK = 2**20
MIN_ROWS_PER_GAP = 1000

MAX_CHAINED_FILES = 1000
WORTH_CHAINING_BYTES = 16 * 2**20


class LineIdError(ValueError):
    """Raised when an input's ``line_id`` does not uniquely identify its rows."""


def with_validated_line_id(
    rows: DataFrame, further_ids: Sequence[str] = ()
) -> DataFrame:
    """Cast the existing ``line_id`` to bigint, raising ``LineIdError`` if it is invalid.

    It must be an integer in every row and form a unique key with any ``further_ids`` columns
    present. Otherwise the row order would be ambiguous.
    """
    rows = apply_schema(rows, f"{LINE_ID} bigint")
    # Count distinct ids in 64-bit bitmaps, which greatly reduces the shuffle size.
    range_start = F.expr(f"{LINE_ID} & ~63L").alias("near")
    duplicate_count = F.expr(
        f"count(*) - bit_count(bit_or(shiftleft(1L, int({LINE_ID} & 63))))"
    )
    id_ranges = rows.groupBy(range_start, *available_columns(rows, further_ids)).agg(
        duplicate_count.alias("surplus")
    )
    if (
        invalid := id_ranges.where("near IS NULL OR surplus > 0")
        .orderBy("near")
        .first()
    ):
        reason = (
            "null or no integer"
            if invalid.near is None
            else f"repeated near {invalid.near}"
        )
        raise LineIdError(f"a {LINE_ID} is {reason}")
    return rows


def _compute_block_offsets(
    blocks: DataFrame, sections: Sequence[str], bits: int
) -> tuple[DataFrame, int]:
    """Return the block offsets ``(*sections, _block, _start)`` and the total row count.

    ``blocks`` has the columns ``(*sections, _block, _size, _rows)``. Small inputs are summed on the
    driver. Larger ones use a recursive prefix sum ordered by the block id, a unique integer of
    ``bits`` bits. Up to ``MAX_BROADCAST_BLOCKS`` offsets are broadcast.
    """
    collected = sorted(blocks.take(MAX_LISTED_BLOCKS + 1))
    if len(collected) <= MAX_LISTED_BLOCKS:
        starts = accumulate((block["_size"] for block in collected), initial=0)
        rows = [(*block[:-2], start) for block, start in zip(collected, starts)]
        offsets = create_literal_df(
            blocks.sparkSession, rows, blocks.drop("_rows").schema
        )
        row_count = sum(block["_rows"] for block in collected)
        return F.broadcast(offsets.withColumnRenamed("_size", "_start")), row_count
    if bits <= 0:
        raise ValueError(f"too many different values of {list(sections)} to number by")
    materialized = ScratchTable(blocks, blocks=F.count("*"), row_count=F.sum("_rows"))
    weights = materialized.rows.drop("_rows").toDF(*sections, "_inner_block", "_weight")
    prefix_sums = _with_prefix_sum(
        weights, weights, sections, "_inner_block", F.col("_weight"), bits
    )
    offsets = prefix_sums.select(*sections, "_inner_block", "_before").toDF(
        *sections, "_block", "_start"
    )
    if materialized.totals["blocks"] <= MAX_BROADCAST_BLOCKS:
        offsets = F.broadcast(materialize(offsets))
    return offsets, materialized.totals["row_count"]


def _repartition_for_sort(
    rows: DataFrame, row_count: int, key: Sequence[str], in_order: bool
) -> DataFrame:
    """Repartition by ``key``, using enough partitions for each to be sorted in memory."""
    spark = rows.sparkSession
    repartition = rows.repartitionByRange if in_order else rows.repartition
    num_partitions = math.ceil(row_count / SORTED_ROWS_PER_TASK)
    # Without an explicit count, AQE coalesces partitions by compressed size, down to one per core.
    if num_partitions > min(
        get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism
    ):
        return repartition(num_partitions, *key)
    return repartition(*key)


def _with_prefix_sum(
    rows: DataFrame,
    count_source: DataFrame,
    sections: Sequence[str],
    order: str,
    weight: Column,
    bits: int = 64,
    in_order: bool = False,
) -> DataFrame:
    """Add ``_before``, the sum of ``weight`` over all preceding rows."""
    block_id = F.shiftright(column(order).cast("bigint"), BLOCK_BITS).alias("_block")
    size_aggs = F.sum(weight).alias("_size"), F.count("*").alias("_rows")
    blocks = count_source.groupBy(*sections, block_id).agg(*size_aggs)
    offsets, row_count = _compute_block_offsets(blocks, sections, bits - BLOCK_BITS)
    key = [*sections, "_block"]
    running_window = (
        Window.partitionBy(*key)
        .orderBy(column(order))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    def with_local_sum(df: DataFrame) -> DataFrame:
        partitioned = _repartition_for_sort(df, row_count, key, in_order)
        return partitioned.withColumn(
            "_within", F.sum(weight).over(running_window) - weight
        )

    with_block = rows.select("*", block_id)
    # A non-broadcast join can reuse hash partitioning, but would discard range partitioning.
    joined = (
        with_local_sum(with_block.join(offsets, key))
        if in_order
        else with_local_sum(with_block).join(offsets, key)
    )
    return joined.select(
        *map(column, rows.columns), F.expr("_start + _within").alias("_before")
    )


def with_row_index(
    rows: DataFrame,
    name: str = "row_index",
    *,
    order: str = LINE_ID,
    sections: Sequence[str] = (),
    count_source: DataFrame | None = None,
    in_order: bool = False,
) -> DataFrame:
    """Add a consecutive, zero-based row index in ascending ``order``.

    ``sections`` are non-null, low-cardinality columns that sort before ``order``, which then
    only needs to be unique within a section. Block sizes are counted in a separate pass, which
    can scan ``count_source`` instead: a cheaper DataFrame with the same ``order`` values.
    With ``in_order``, blocks are range partitioned, which avoids a shuffle in ``sorted_by_index``.
    """
    rows_to_count = rows if count_source is None else count_source
    indexed = _with_prefix_sum(
        rows, rows_to_count, sections, order, F.lit(1), in_order=in_order
    )
    return indexed.withColumnRenamed("_before", name)


def _list_sorted_files(table: DataFrame, index_col: str) -> list[str]:
    """List the table's files in index order if they are few, sorted and disjoint, else ``[]``."""
    try:
        positions = table.select(
            "_metadata.file_path", "_metadata.row_index", column(index_col)
        )
    except AnalysisException:
        return []
    file_ranges = (
        positions.toDF("path", "place", "n")
        .groupBy("path")
        .agg(
            F.min("n").alias("low"),
            F.max("n").alias("high"),
            F.expr("min(n - place) = max(n - place) AS in_order"),
        )
    )
    files = sorted(file_ranges.take(MAX_CHAINED_FILES + 1), key=lambda file: file.low)
    disjoint = all(file.high < next_file.low for file, next_file in pairwise(files))
    usable = (
        len(files) <= MAX_CHAINED_FILES
        and disjoint
        and all(file.in_order for file in files)
    )
    return [file.path for file in files] if usable else []


def sorted_by_index(table: DataFrame, index_col: str = "row_index") -> DataFrame:
    """Sort a stored table by row index, reading presorted files in sequence to avoid a shuffle."""
    if estimate_size_in_bytes(table) > WORTH_CHAINING_BYTES and not requires_shuffle(
        table
    ):
        if files := _list_sorted_files(table, index_col):
            return union_all(
                table.where(F.col("_metadata.file_path") == file) for file in files
            )
    return table.orderBy(column(index_col))


def _find_gaps_by_block(values: DataFrame, block_bits: int) -> DataFrame:
    """Return the ``_first`` value, ``_size`` and ``_gaps`` of column ``n`` per ``_block_no``."""
    block_id = F.shiftright("n", block_bits).alias("_block_no")
    bitmaps = values.groupBy(block_id, F.shiftright("n", 6)).agg(
        F.min("n").alias("low"),
        F.max("n").alias("high"),
        F.expr("bit_or(shiftleft(1L, int(n & 63))) AS bits"),
    )
    expected_start = (
        F.lag("high").over(Window.partitionBy("_block_no").orderBy("low")) + 1
    )
    bitmaps = bitmaps.withColumn("since", F.coalesce(expected_start, "low"))
    missing_sql = (
        "filter(sequence(since, high), n -> n < low OR bit_get(bits, int(n & 63)) = 0)"
    )
    gaps = F.when(F.expr("high - since >= bit_count(bits)"), F.expr(missing_sql))
    return bitmaps.groupBy("_block_no").agg(
        F.min("low").alias("_first"),
        F.sum(F.bit_count("bits")).alias("_size"),
        F.flatten(F.collect_list(gaps)).alias("_gaps"),
    )


def with_dense_index(
    rows: DataFrame, name: str, *, order: str, block_bits: int
) -> DataFrame:
    """Add a row index, optimised for an ``order`` column with few gaps within each block.

    The gaps are broadcast to avoid shuffling the rows. Falls back to ``with_row_index`` if there
    are too many.
    """
    blocks = ScratchTable(
        _find_gaps_by_block(
            rows.select(column(order).cast("bigint").alias("n")), block_bits
        ),
        excess=F.sum(
            F.size("_gaps").cast("bigint") * MIN_ROWS_PER_GAP - F.col("_size")
        ),
    )
    if (blocks.totals["excess"] or 0) > 0 or not fits_broadcast(blocks.rows):
        return with_row_index(rows, name, order=order)
    end_offsets = materialize(
        with_running_total(blocks.rows, "_end", of="_size", order="_block_no")
    )
    value = column(order).cast("bigint")
    gaps_before = F.size(F.filter("_gaps", lambda gap: gap < value))
    index = F.expr("_end - _size") + (value - F.col("_first") - gaps_before)
    joined = rows.join(
        F.broadcast(end_offsets), F.shiftright(value, block_bits) == F.col("_block_no")
    )
    return joined.select(*map(column, rows.columns), index.alias(name))


def with_running_total(rows: DataFrame, name: str, *, of: str, order: str) -> DataFrame:
    """Add the inclusive running total of the non-null integer column ``of``, by ``order``."""
    prefix_sums = _with_prefix_sum(rows, rows, (), order, column(of))
    return prefix_sums.withColumn(name, F.col("_before") + column(of)).drop("_before")


def head(
    rows: DataFrame, count: int = 5, order: Sequence[str] = (LINE_ID,)
) -> DataFrame:
    """Return the first ``count`` rows with a leading ``row_index``, using a per-partition top-N."""
    sortable_row = F.struct(F.struct(*order), F.struct("*").alias("row"))
    sorted_rows = F.array_sort(F.collect_list(sortable_row)).alias("all")
    top_rows = rows.orderBy(*order).limit(count).agg(sorted_rows)
    return top_rows.select(F.posexplode("all")).select(
        F.col("pos").cast("bigint").alias("row_index"), "col.row.*"
    )


def build_surrogate_keys(rows: DataFrame, name: str, key_name: str) -> DataFrame:
    """Number the distinct non-null values of a column from 1, in order of first appearance."""
    grouped = rows.where(column(name).isNotNull()).groupBy(column(name))
    indexed = with_row_index(materialize(grouped.agg(F.min(LINE_ID).alias(LINE_ID))))
    return indexed.select(column(name), (F.col("row_index") + 1).alias(key_name))
