"""Helpers for reading corpus tables and locating tokenizer files."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

BPE_RANKS = "byte_bpe_multi_50k.tiktoken"
PIECE_MODEL = "piece_bpe_32k.model"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the file or directory ``<name>.parquet``. Available tables:

    * ``documents``: doc_id, text, lang, source, n_chars
    * ``labels``: doc_id, quality, toxic (0 or 1, for a subset of the documents)
    * ``benchmark``: item_id, text
    * ``embeddings``: vec_id, embedding
    * ``pages``: page_id, url, html
    """
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def get_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def held_out(num_folds: int) -> Column:
    """Flag about one in ``num_folds`` documents as test data that must be excluded from training."""
    return F.equal_null(F.crc32(F.col("doc_id").cast("string")) % num_folds, F.lit(1))
