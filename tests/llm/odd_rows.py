"""Synthetic text data and DataFrame helpers for tests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.columns import create_literal_df

PLAIN_TEXT = "The quick brown fox jumps over the lazy dog"
LONG_TEXT = " ".join(f"word{i * i % 5003}" for i in range(300_000))

EDGE_CASE_ROWS = [
    (1, PLAIN_TEXT, "en"),
    (1, PLAIN_TEXT, "en"),
    (1, "another text under the same id", "en"),
    (2, PLAIN_TEXT, None),
    (None, "a text without an id", "en"),
    (None, None, None),
    (3, None, "en"),
    (4, "", "en"),
    (5, " \t\n\x0b\x0c\r ", "en"),
    (6, "12 34 !?", "en"),
    (7, "Über\x00 ÉCOLE 東京 🙂 İ x <|endoftext|>", "de"),
    (8, "one", "en"),
    (9, LONG_TEXT, "en"),
]

# Names of the operators' output and intermediate columns.
CONFLICTING_COLUMNS = """
    id row blob ticket secrets rules simhash component first copies leaks severity grade score count
    n_tokens token_ids decoded lang_pred lang_share lang_spans variant shard vector lot _slice
""".split()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns with conflicting names, plus a map column that cannot be hashed or sorted."""
    extra_columns = dict.fromkeys([*CONFLICTING_COLUMNS, "a.b"], F.lit("extra"))
    return df.withColumns(
        extra_columns | {"notes": F.create_map(F.lit("key"), F.lit(1))}
    )


def create_edge_case_documents(spark) -> DataFrame:
    """Create a DataFrame of ``EDGE_CASE_ROWS`` with conflicting columns."""
    df = create_literal_df(
        spark, EDGE_CASE_ROWS, "doc_id bigint, text string, lang string"
    )
    return with_conflicting_columns(df).coalesce(2)


def create_text_df(spark, texts, key: str = "doc_id") -> DataFrame:
    """Create a DataFrame of texts with sequential keys starting at 0."""
    return create_literal_df(
        spark, enumerate(texts), f"{key} bigint, text string"
    ).coalesce(2)


def in_order(df: DataFrame, column: str, key: str = "doc_id") -> list:
    """Collect a column's values in ascending ``key`` order."""
    return [
        row[1]
        for row in sorted(df.select(key, column).collect(), key=lambda row: row[0])
    ]


def collect_results_by_text(df: DataFrame, column: str) -> dict:
    """Map each text to its ``column`` value, asserting the row count matches ``EDGE_CASE_ROWS``."""
    rows = df.select("text", column, "notes").collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    results = {text: value for text, value, _ in rows}
    assert all(results[text] == value for text, value, _ in rows)
    return results
