"""Read and write CSV files of any size, compressed or uncompressed.

Files use the spreadsheet dialect: a header row, doubled quotes inside quoted fields, literal
backslashes, preserved whitespace and nulls written as empty fields.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rollbook.functions.text import NULL_TOKENS
from rollbook.operators.columns import LINE_ID, nans_to_nulls
from rollbook.operators.joins import lookup
from rollbook.operators.ordering import (
    with_validated_line_id,
    with_dense_index,
    with_row_index,
)
from rollbook.sources.csv_records import BLOCK_BITS, read_records
from rollbook.sources.scratch import ScratchTable, materialize
from rollbook.sources.uploads import field_value, parse_header, split_fields

# Up to this many records, indexing with a shuffle is faster than the shuffle-free approach.
MAX_SHUFFLED_RECORDS = 2**19

_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

RECORDS_PER_FILE = 500_000


def write_csv(rows: DataFrame, folder: str, *, cut_files: bool = True) -> None:
    """Overwrite ``folder`` with UTF-8 CSV files, each with a header, even if there are no rows.

    If ``rows`` is sorted, reading the files in name order preserves the sort order.
    Most readers cannot split multiline CSV files, so each file is capped at
    ``RECORDS_PER_FILE`` records unless ``cut_files`` is false.
    """
    writer = nans_to_nulls(rows).write.mode("overwrite").options(**_DIALECT)
    writer.option("maxRecordsPerFile", RECORDS_PER_FILE if cut_files else 0)
    writer.csv(folder, header=True, emptyValue="", lineSep="\n")


def write_sorted_csv(
    rows: DataFrame,
    folder: str,
    order: Sequence[str],
    format_output: Callable[[DataFrame], DataFrame],
    *,
    single_file: bool = False,
) -> tuple[DataFrame, int]:
    """Sort ``rows`` by ``order``, apply ``format_output`` and write the result as CSV.

    ``single_file`` writes everything in one task, so use it only for spreadsheet-sized output.
    The input is materialized first because sorting scans it twice. Returns the materialized
    DataFrame and its row count.
    """
    scratch = ScratchTable(rows, count=F.count("*"))
    unsorted_df = scratch.rows.coalesce(1) if single_file else scratch.rows
    write_csv(
        format_output(unsorted_df.orderBy(*order)), folder, cut_files=not single_file
    )
    return scratch.rows, scratch.totals["count"]


def read_export(
    spark: SparkSession, folder: str, schema: StructType | str
) -> DataFrame:
    """Read the output of ``write_csv``. Only empty fields become null; ``NA`` stays a string."""
    reader = spark.read.schema(schema).options(**_DIALECT)
    return reader.csv(
        folder, header=True, multiLine=True, lineSep="\n", mode="FAILFAST"
    )


def _find_name_index(names_col: str, name: Column) -> Column:
    """Return the zero-based index of the first case-insensitive match in an array column."""
    lowercase_names = F.transform(names_col, lambda x: F.lower(x))
    return (F.array_position(lowercase_names, F.lower(name)) - 1).cast("int")


def _extract_headers(records: DataFrame) -> DataFrame:
    """Return each file's header position (``header_place``), ``records`` count and ``names``.

    Empty or duplicate column names are suffixed with their index.
    """

    def deduplicate_name(name: Column, index: Column) -> Column:
        is_valid = (name != "") & (_find_name_index("names", name) == index)
        return F.when(is_valid, name).otherwise(F.concat_ws("_", name, index))

    # Including the header text in this aggregation would make Spark sort all the records.
    stats_df = records.groupBy("file_no").agg(
        F.min("place").alias("header_place"), F.count("*").alias("records")
    )
    raw_headers_df = lookup(records, materialize(stats_df), ["file_no"]).where(
        "place = header_place"
    )
    headers_df = raw_headers_df.select(
        *stats_df.columns, parse_header(F.col("text")).alias("names")
    )
    return headers_df.withColumn("names", F.transform("names", deduplicate_name))


def _collect_column_names(headers_df: DataFrame) -> list[str]:
    """Return the distinct column names, keeping the order and case of their first occurrence."""
    names_df = headers_df.select(
        "file_no", F.posexplode("names").alias("position", "name")
    )
    first_seen_df = names_df.groupBy(F.lower("name")).agg(
        F.min(F.struct(*names_df.columns)).alias("first")
    )
    return [row.name for row in sorted(first_seen_df.select("first.*").collect())]


def read_csv(
    spark: SparkSession,
    path: str,
    *,
    null_tokens: Sequence[str] = NULL_TOKENS,
    further_ids: Sequence[str] = (),
) -> DataFrame:
    """Read a CSV file or folder as string columns with a leading ``line_id``.

    Each file has its own encoding (UTF-8, falling back to Latin-1) and header. Column names are
    stripped and matched case-insensitively across files. Empty fields and ``null_tokens`` become
    null. ``line_id`` is a zero-based index ordered by file name and line, unless the files already
    have that column; see ``with_validated_line_id``. The text is parsed once and materialized.
    """
    records = read_records(spark, path)
    headers = ScratchTable(
        _extract_headers(records).hint("rebalance"), records=F.sum("records")
    )
    names = _collect_column_names(headers.rows)
    output_names = F.lit(names).cast("array<string>")
    field_indices = F.transform(
        output_names, lambda name: _find_name_index("names", name)
    )
    layouts_df = headers.rows.select(
        "file_no", "header_place", field_indices.alias("places")
    )
    data_df = lookup(records, layouts_df, ["file_no"]).where("place > header_place")
    values = [field_value(F.col("places")[i], null_tokens) for i in range(len(names))]
    has_line_id = LINE_ID in map(str.lower, names)
    if not has_line_id:
        data_df = data_df.select("place", "text", "places")
        if (headers.totals["records"] or 0) > MAX_SHUFFLED_RECORDS:
            data_df = with_dense_index(
                data_df, LINE_ID, order="place", block_bits=BLOCK_BITS
            )
        else:
            data_df = with_row_index(data_df, LINE_ID, order="place")
        names, values = [LINE_ID, *names], [LINE_ID, *values]
    data_df = data_df.withColumn("fields", split_fields(F.col("text")))
    parsed_df = materialize(data_df.select(*values).toDF(*names))
    return with_validated_line_id(parsed_df, further_ids) if has_line_id else parsed_df
