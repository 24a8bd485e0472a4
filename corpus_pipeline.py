"""Pipeline that converts raw documents into token ids for training.

Each stage takes the session, the previous stage's output, and the data directory. All but the
last return the ``documents`` schema. Every stage processes full texts, preserves extra columns
regardless of name, accepts nulls in any column, and returns empty output for empty input.
Duplicate rows are treated identically, except in the second stage, which keeps only one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm import byte_bpe
from rollbook.llm.corpus import BPE_RANKS, read_table, get_tokenizer_path
from rollbook.llm.decontamination import drop_contaminated
from rollbook.llm.language_id import LanguageModel
from rollbook.llm.secret_scan import BlobScanCache
from rollbook.llm.simhash import drop_near_duplicates
from rollbook.sources.scratch import ScratchTable


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are at least half in one language, using a model trained on ``lang``.

    Null texts and texts with no letters are dropped. A null ``lang`` does not exclude a document;
    if ``lang`` is null everywhere, no languages are learned and nothing else is dropped.
    """
    return LanguageModel.fit(docs).keep_identified(docs)


def deduplicate_by_simhash(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents linked by a SimHash distance of at most 2 and keep each lowest id.

    Null ids sort last, and ties are broken by text. Texts with no words count as duplicates.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def decontaminate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars``. Null texts stay null."""
    return (
        BlobScanCache(spark)
        .redact(docs)
        .withColumn("n_chars", F.length("text").cast("bigint"))
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace ``token_ids`` and ``n_tokens``; a null or empty text has no tokens."""
    encoded_df = byte_bpe.encode(docs, get_tokenizer_path(BPE_RANKS))
    return encoded_df.withColumn("n_tokens", F.size("token_ids").cast("bigint"))


STAGES = [
    ("language_id", filter_by_language),
    ("simhash_near_dedup", deduplicate_by_simhash),
    ("benchmark_decontamination", decontaminate_documents),
    ("secret_scan", redact_secrets),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    previous_table = None
    for _, stage in STAGES:
        stage_table = ScratchTable(stage(spark, docs, sf_dir))
        if previous_table:
            previous_table.discard()
        docs = stage_table.rows
        previous_table = stage_table
    return docs
