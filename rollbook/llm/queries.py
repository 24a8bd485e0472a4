"""Queries that run each corpus operator over its full table, given ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm import byte_bpe
from rollbook.llm.corpus import (
    BPE_RANKS,
    PIECE_MODEL,
    held_out,
    read_table,
    get_tokenizer_path,
)
from rollbook.llm.decontamination import mark_leaks
from rollbook.llm.language_id import LanguageModel
from rollbook.llm.main_text import MainTextExtractor
from rollbook.llm.neighbours import VectorIndex
from rollbook.llm.ngram_model import NgramModel
from rollbook.llm.secret_scan import BASE_RULES, BlobScanCache
from rollbook.llm.simhash import near_duplicate_groups
from rollbook.llm.token_counts import count_tokens
from rollbook.llm.toxicity import SeverityModel


def toxicity_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected severity and whether it is more likely toxic than not.

    Labels map to three grades: 0 is non-toxic, 1 is toxic, and 2 is toxic and low quality.
    """
    docs_df = read_table(spark, data_dir, "documents")
    grades_df = read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "sign(toxic) * if(quality = 0, 2, 1) AS grade"
    )
    return (
        SeverityModel.fit(docs_df, grades_df)
        .score(docs_df)
        .selectExpr(
            "doc_id", "severity", "grade", "toxic_probability", "grade > 0 AS toxic"
        )
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secrets found in each document as ``kind:start:end``.

    ``spans`` covers the full matches, such as a variable name and its assigned value, while
    ``value_spans`` covers only the secret values. For ``BASE_RULES``, the result also includes a
    count per kind and a SHA-256 digest of their ``spans``.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(
        secrets: Column, start_field: str = "start", end_field: str = "end"
    ) -> Column:
        spans = F.transform(
            secrets, lambda s: F.concat_ws(":", s["kind"], s[start_field], s[end_field])
        )
        return F.array_join(spans, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    docs_df = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return (
        BlobScanCache(spark)
        .scan(docs_df)
        .select(
            "doc_id",
            *[
                F.size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
                for kind in base_kinds
            ],
            F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
            format_spans(F.col("secrets")).alias("spans"),
            format_spans(F.col("secrets"), "value_start", "value_end").alias(
                "value_spans"
            ),
        )
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item with at most 20% of its words edited."""
    docs_df = read_table(spark, data_dir, "documents")
    return mark_leaks(docs_df, read_table(spark, data_dir, "benchmark")).selectExpr(
        "doc_id", "size(leaks) > 0 AS contaminated", "size(leaks) AS n_leaks", "leaks"
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search for every 20th embedding's top 20 neighbours by inner product, excluding itself."""
    index = VectorIndex(read_table(spark, data_dir, "embeddings"))
    return index.search(F.col("vec_id") % 20 == 0, 20)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and spans, holding out a third of them from training.

    ``score`` is the fraction of the text that is in the predicted language.
    """
    docs_df = read_table(spark, data_dir, "documents")
    return (
        LanguageModel.fit(docs_df.where(~held_out(3)))
        .identify(docs_df)
        .select(
            "doc_id",
            held_out(3).alias("held_out"),
            "lang_pred",
            F.col("lang_share").alias("score"),
            F.col("lang_spans").alias("spans"),
        )
    )


def ngram_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's trigram log10 probability, holding out a fifth from training."""
    docs_df = read_table(spark, data_dir, "documents")
    model = NgramModel.fit(docs_df.where(~held_out(5)))
    return model.score(docs_df).select(
        "doc_id",
        held_out(5).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.layout.tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the minimum document id in its connected component.

    Documents are linked when their fingerprints have a Hamming distance of at most 2.
    """
    docs_df = read_table(spark, data_dir, "documents")
    return near_duplicate_groups(docs_df, shingle_words=3, max_distance=2).selectExpr(
        "doc_id", "lower(lpad(hex(simhash), 16, '0')) AS fingerprint", "component_id"
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, dropping menus, adverts, notices, comments and markup."""
    pages_df = read_table(spark, data_dir, "pages")
    return (
        MainTextExtractor.fit(pages_df)
        .extract(pages_df)
        .selectExpr("page_id", "url", "text", "CAST(length(text) AS bigint) AS n_chars")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count, with digests of its token ids and decoded bytes."""
    docs_df = read_table(spark, data_dir, "documents")
    return byte_bpe.round_trip(docs_df, get_tokenizer_path(BPE_RANKS)).selectExpr(
        "doc_id",
        "CAST(size(token_ids) AS bigint) AS n_tokens",
        "sha2(array_join(CAST(token_ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tokens in each document's best segmentation under the unigram model."""
    docs_df = read_table(spark, data_dir, "documents")
    return count_tokens(docs_df, get_tokenizer_path(PIECE_MODEL)).select(
        "doc_id", "n_tokens"
    )
