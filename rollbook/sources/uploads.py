"""Read CSV files with different headers and encodings as a single table.

An *uploads* table has one row per file, with a unique ``file_id`` and the file contents in
``file_bytes``. Spark's CSV source requires one schema for all files, so they are parsed here
with built-in expressions, which needs no shuffle for large batches. Each file is split into
records by one task; use ``rollbook.sources.csv_files`` for files too large to fit in one value.

Files are decoded as UTF-8 with the byte order mark removed. If any byte is invalid, the whole
file is decoded as Latin-1. Records end with LF or CRLF, and empty lines are skipped. Fields that
start with a double quote may contain commas, line breaks and doubled quotes. Header names are
stripped, and duplicates resolve to the first occurrence. Values are not stripped. Missing
fields, empty fields and null tokens become null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.numbers import narrowest_type
from rollbook.functions.text import NULL_TOKENS, null_if_token, strip
from rollbook.session import repartition_small_input
from rollbook.sources.scratch import materialize

UPLOADS_SCHEMA = "file_id bigint, dataset string, file_name string, file_bytes binary"

# Possessive quantifiers prevent stack overflows on long fields or files.
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_CONTENT_PATTERN}")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD_PATTERN = rf"(?!\r?\n|\z){_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+"


def read_uploads(
    spark: SparkSession, folder: str, dataset: str | None = None
) -> DataFrame:
    """Read a folder's CSV files as an uploads table, assigning ``file_id`` in file name order."""
    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.[cC][sS][vV]")
        .load(folder)
    )
    paths_df = files_df.select("path").orderBy("path")
    file_ids_df = materialize(
        paths_df.withColumn("file_id", F.monotonically_increasing_id())
    )
    return files_df.join(file_ids_df, "path").select(
        "file_id",
        F.lit(dataset).cast("string").alias("dataset"),
        F.substring_index("path", "/", -1).alias("file_name"),
        F.col("content").alias("file_bytes"),
    )


def has_bytes() -> Column:
    """Return a predicate that is true when ``file_bytes`` is neither null nor empty."""
    return F.expr("coalesce(length(file_bytes), 0) > 0")


def split_fields(record: Column) -> Column:
    """Split a CSV record into raw fields, preserving their quotes."""
    regex_fields = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),")
    )
    return F.when(record.contains('"'), regex_fields).otherwise(F.split(record, ","))


def _unquote(field: Column) -> Column:
    inner = F.regexp_replace(field, rf'\A"({_QUOTED_CONTENT_PATTERN})"', "$1")
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def field_value(index: Column, null_tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Return the parsed field at a zero-based index in a row from ``split_records``."""
    return null_if_token(_unquote(F.get("fields", index)), null_tokens)


def parse_header(record: Column) -> Column:
    """Parse a header record into an array of stripped column names."""
    return F.transform(split_fields(record), lambda name: strip(_unquote(name)))


def decode_files(uploads_df: DataFrame) -> DataFrame:
    """Decode each file, replacing ``file_bytes`` with ``file_encoding``, ``header`` and ``text``.

    ``header`` is the array of stripped column names, or null if the file has no records.
    """
    as_utf8 = F.col("file_bytes").cast("string")
    is_utf8 = F.is_valid_utf8(as_utf8)
    text = F.when(is_utf8, F.regexp_replace(as_utf8, r"\A\uFEFF", ""))
    files_df = repartition_small_input(uploads_df, "file_id").withColumns(
        {
            "file_encoding": F.when(is_utf8, "utf-8").when(~is_utf8, "latin-1"),
            "text": text.otherwise(F.decode("file_bytes", "ISO-8859-1")),
        }
    )
    first_record = F.nullif(F.regexp_extract("text", _RECORD_PATTERN, 0), F.lit(""))
    names = parse_header(F.col("header"))
    return (
        files_df.drop("file_bytes")
        .withColumn("header", first_record)
        .withColumn("header", names)
    )


def split_records(files_df: DataFrame, *, keep_files: bool = False) -> DataFrame:
    """Explode the output of ``decode_files`` into one row per data record.

    Adds a zero-based ``record_no`` and raw ``fields``. With ``keep_files``, each file gets an
    extra row where both are null, so files with no records still appear when grouping by file.
    """
    lines = F.posexplode_outer(F.regexp_extract_all("text", F.lit(_RECORD_PATTERN), 0))
    records_df = files_df.select("*", lines.alias("_place", "_record"))
    is_data = F.col("_place") > 0
    if not keep_files:
        records_df = records_df.where(is_data)
    # Small batches can be skewed, with one file holding most of the records.
    records_df = repartition_small_input(records_df, "file_id", "_place")
    return records_df.withColumns(
        {
            "record_no": F.when(is_data, F.col("_place").cast("bigint") - 1),
            "fields": F.when(is_data, split_fields(F.col("_record"))),
        }
    ).drop("text", "_place", "_record")


def read_columns(
    uploads_df: DataFrame, columns: Mapping[str, str | Sequence[str]]
) -> DataFrame:
    """Return ``split_records`` output with a string column for each ``{name: header name}``.

    If several header aliases are given, each file uses the first alias that it contains.
    """
    index_cols = {}
    for i, aliases in enumerate(columns.values()):
        aliases = [aliases] if isinstance(aliases, str) else aliases
        positions = [
            F.nullifzero(F.array_position("header", alias)) for alias in aliases
        ]
        index_cols[f"_place_{i}"] = (F.coalesce(*positions) - 1).cast("int")
    records_df = split_records(decode_files(uploads_df).withColumns(index_cols))
    values = {
        name: field_value(F.col(index_col))
        for name, index_col in zip(columns, index_cols)
    }
    return records_df.withColumns(values).drop(*index_cols)


def infer_column_types(uploads_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values, returning one row per file and column.

    Columns: ``file_id``, ``column_no``, ``column_name``, ``inferred_type``, ``records`` and
    ``null_count``.
    """
    cells_df = split_records(decode_files(uploads_df), keep_files=True).select(
        "file_id",
        "record_no",
        "fields",
        F.posexplode_outer("header").alias("column_no", "name"),
    )
    values_df = cells_df.dropna(subset=["name"]).withColumn(
        "value", field_value(F.col("column_no"))
    )
    return values_df.groupBy(
        "file_id", "column_no", F.col("name").alias("column_name")
    ).agg(
        narrowest_type(F.col("value"), F.isnotnull("record_no")).alias("inferred_type"),
        F.count("record_no").alias("records"),
        (F.count("record_no") - F.count("value")).alias("null_count"),
    )
