"""Score texts with an n-gram language model trained on a full corpus.

Nothing is pruned or sampled, so the model grows with the corpus. It is stored in a shared folder as
fixed-size Elias-Fano tries and is never broadcast or shuffled. Instead, the n-grams to be scored
are shuffled to the task that has memory-mapped their shard, which returns only per-document sums.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import fields
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.cells import column
from rollbook.llm.arrays import find_run_offsets
from rollbook.llm.ngram_counts import count_words, plan_layout, write_shards
from rollbook.llm.ngram_shards import (
    BOUNDARY,
    ShardLayout,
    sum_by_key,
    iter_text_blocks,
)
from rollbook.llm.ngram_trie import (
    LOG10_COST_SCALE,
    Trie,
    load_arrays,
    save_arrays,
    shard_uri,
)
from rollbook.llm.parcels import (
    PACKET_SCHEMA,
    rebatch_matrices,
    unpack_matrices,
    unpack_by_shard,
    pack_by_shard,
    pack_by_hash,
    shuffle_by_shard,
)
from rollbook.llm.tasks import map_batches, sanitise_text
from rollbook.operators.columns import union_all
from rollbook.operators.joins import lookup
from rollbook.session import (
    override_config,
    estimate_size_in_bytes,
    get_shuffle_partitions,
)
from rollbook.sources.folders import Folder
from rollbook.sources.scratch import ScratchTable, create_scratch_folder, materialize

ORDER = 3
DISCOUNT = 0.9
SHARD_TOKENS = 2**20
RANKED_WORDS = 2**20

# Shuffled n-grams are several times the size of their source text. A corpus above this threshold is
# therefore scored in splits, each of which frees its shuffle files before the next one starts.
ONE_LOT_BYTES = 32 * 2**20
NUM_SPLITS = 2

_NULL_KEY = -(2**63)
_SUM_COLUMNS = ["copies", "tokens", "known", "base_cost", "cost"]

# Log probabilities are summed as fixed-point integers so that the result is order-independent.
_BASE_COST_SCALE = 2**32

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _build_lookup_requests(
    shared: Broadcast[ShardLayout], batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Yield packets of n-grams, each prefixed with its document key (the non-text columns).

    When an n-gram's cost is split across two shards, each request flags the part to skip by taking
    the bitwise complement of the corresponding word: the last context word or the next word.
    """
    layout = shared.value
    for block in iter_text_blocks(batches):
        ngrams, counts = layout.grams(block["text"])
        shards = layout.shard_of(ngrams[0], ngrams[-1])
        spread_indices = np.flatnonzero(layout.is_spread(ngrams[0]))
        home_shards = layout.home_of(ngrams[:-1].take(spread_indices, axis=1))
        is_split = home_shards != shards[spread_indices]
        doc_keys = [
            col.to_numpy().repeat(counts) for col in block.drop_columns("text").columns
        ]
        requests = np.vstack([*doc_keys, ngrams])
        split_indices = spread_indices[is_split]
        home_requests = requests.take(split_indices, axis=1)
        home_requests[-1], requests[len(doc_keys), split_indices] = (
            ~BOUNDARY,
            ~ngrams[0, split_indices],
        )
        yield pack_by_shard(shards, requests)
        yield pack_by_shard(home_shards[is_split], home_requests)


def _score_requests(
    trie: Trie, layout: ShardLayout, requests: np.ndarray
) -> np.ndarray:
    """Return the document key and ``_SUM_COLUMNS`` for each run of requests from one document."""
    doc_keys = requests[: -layout.order]
    flagged_ngrams = requests[-layout.order :]
    ngrams = np.maximum(flagged_ngrams, ~flagged_ngrams)
    is_primary = flagged_ngrams[0] >= 0
    counts, costs, corrections = trie.look_up(ngrams, flagged_ngrams[-1] >= 0)
    base_costs = np.rint(
        np.log10((counts + 0.5) / layout.mass) * -_BASE_COST_SCALE
    ).astype(np.int64)
    terms = [
        is_primary * term
        for term in (ngrams[0] == BOUNDARY, 1, counts > 0, base_costs, costs)
    ]
    terms[-1] += corrections
    starts = find_run_offsets(*doc_keys)[:-1]
    return np.array(
        [*doc_keys.take(starts, axis=1), *[np.add.reduceat(t, starts) for t in terms]]
    )


def _score_partition(
    uri: str,
    shared: Broadcast[ShardLayout],
    num_partitions: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[list]:
    """Return packets of partial sums partitioned by document. Requests must be sorted by shard."""

    def iter_partial_sums() -> Iterator[np.ndarray]:
        for shard, requests in unpack_by_shard(batches):
            trie = Trie(shard_uri(uri, shard), shared.value)
            yield from (
                _score_requests(trie, shared.value, batch) for batch in requests
            )

    return (
        pack_by_hash(sums[: -len(_SUM_COLUMNS)], num_partitions, sums)
        for sums in rebatch_matrices(iter_partial_sums())
    )


def _combine_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Pre-aggregate each document's per-shard sums ahead of Spark's final aggregation."""
    partial_sums = (sums for batch in batches for sums in unpack_matrices(batch))
    return (
        sum_by_key(sums, len(_SUM_COLUMNS)) for sums in rebatch_matrices(partial_sums)
    )


class NgramModel:
    """An n-gram language model loaded from the folder ``path``, as written by ``fit``.

    Texts are split on ASCII whitespace, with A-Z lowercased and one end-of-text token appended.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._uri = Folder(spark, path).uri()
        arrays = load_arrays(f"{self._uri}/layout.arrow")
        if "word_hashes" not in arrays:
            raise ValueError(
                f"the model in {path} hashes words another way; fit it again"
            )
        self.layout = ShardLayout(*arrays.pop("sizes").tolist(), **arrays)

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        path: str | None = None,
        *,
        text: str = "text",
        order: int = ORDER,
        discount: float = DISCOUNT,
        shard_tokens: int = SHARD_TOKENS,
        ranked_words: int = RANKED_WORDS,
    ) -> NgramModel:
        """Train on all rows, including duplicates. A null text adds only an end-of-text token.

        ``path`` must not exist yet. If omitted, the model is deleted when the application exits.
        A model trained on an empty corpus assigns every token probability 1. ``shard_tokens`` and
        ``ranked_words`` bound task memory and broadcast size, and do not affect scores.
        """
        if order < 2 or not 0 < discount < 1:
            raise ValueError("order must be at least 2, and discount between 0 and 1")
        spark = docs.sparkSession
        if path is None:
            folder = create_scratch_folder(spark, "ngram_model")
            folder.remove_on_exit()
        elif (folder := Folder(spark, path)).exists():
            raise FileExistsError(path)
        folder.create()
        texts = docs.select(sanitise_text(text).alias("text"))
        with override_config(spark, _SHUFFLE_CLEANUP_CONF):
            vocabulary = count_words(texts)
            layout = plan_layout(vocabulary, order, shard_tokens, ranked_words)
            write_shards(texts, vocabulary.rows, layout, folder.uri(), discount)
        vocabulary.discard()
        # Write the layout last so that an interrupted run cannot leave a loadable partial model.
        *sizes, hashes, counts = (
            getattr(layout, field.name) for field in fields(layout)
        )
        arrays = {
            "sizes": np.array(sizes),
            "word_hashes": hashes,
            "ranked_counts": counts,
        }
        save_arrays(f"{folder.uri()}/layout.arrow", arrays)
        return cls(spark, folder.path)

    def _sums(self, rows: DataFrame, layout: Broadcast[ShardLayout]) -> DataFrame:
        """Aggregate ``_SUM_COLUMNS`` per document, keyed by all columns except ``text``."""
        key_cols = rows.drop("text").columns
        requests = shuffle_by_shard(
            map_batches(rows, PACKET_SCHEMA, partial(_build_lookup_requests, layout))
        )
        score_fn = partial(
            _score_partition,
            self._uri,
            layout,
            get_shuffle_partitions(rows.sparkSession),
        )
        partial_sums = shuffle_by_shard(map_batches(requests, PACKET_SCHEMA, score_fn))
        schema = ", ".join(f"{name} bigint" for name in key_cols + _SUM_COLUMNS)
        grouped = map_batches(partial_sums, schema, _combine_partial_sums).groupBy(
            key_cols
        )
        return grouped.agg(*[F.sum(name).alias(name) for name in _SUM_COLUMNS])

    def score(
        self, docs: DataFrame, *, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Score each row, returning only its integer ``key`` (possibly null or duplicated) and:

        * ``n_tokens``, the token count, and ``n_known``, the number of in-vocabulary tokens;
        * ``base_score``, the text's unigram log10 probability with add-half smoothing;
        * ``score``, its log10 probability under the model, and per-token ``perplexity``.
        """
        rows = docs.select(
            F.coalesce(column(key).cast("bigint"), F.lit(_NULL_KEY)).alias("id"),
            sanitise_text(text).alias("text"),
        )
        # Disambiguate duplicate keys by text hash. Identical rows split their combined sums evenly.
        duplicate_keys = ScratchTable(
            rows.groupBy("id").count().where("count > 1"), keys=F.count("*")
        )
        if duplicate_keys.totals["keys"]:
            variant = (
                F.when(F.isnull("count"), 0)
                .otherwise(F.xxhash64("text"))
                .alias("variant")
            )
            rows = lookup(rows, duplicate_keys.rows, ["id"]).select(
                "id", variant, "text"
            )
        key_cols = rows.drop("text").columns

        layout = docs.sparkSession.sparkContext.broadcast(self.layout)
        num_splits = NUM_SPLITS if estimate_size_in_bytes(docs) > ONE_LOT_BYTES else 1
        splits = [
            rows.where(F.pmod(F.xxhash64(*key_cols), num_splits) == i)
            for i in range(num_splits)
        ]
        with override_config(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
            materialized_sums = [
                materialize(self._sums(split, layout)) for split in splits[:-1]
            ]
        sums = union_all([*materialized_sums, self._sums(splits[-1], layout)])
        return sums.select("*", F.explode(F.sequence(F.lit(1), "copies"))).select(
            F.nullif("id", F.lit(_NULL_KEY)).alias(key),
            F.expr("tokens DIV copies AS n_tokens"),
            F.expr("known DIV copies AS n_known"),
            F.expr(f"-(base_cost DIV copies) / {_BASE_COST_SCALE} AS base_score"),
            F.expr(f"-(cost DIV copies) / {LOG10_COST_SCALE} AS score"),
            F.expr(f"pow(10, cost / {LOG10_COST_SCALE} / tokens) AS perplexity"),
        )
