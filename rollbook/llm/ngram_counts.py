"""Count the words and n-grams in a corpus and build the model's shards from the counts.

Each shard computes its probabilities locally, except for two kinds of global statistics supplied by
one small exchange: totals for contexts spread over several shards, and counts of rare words. Each
statistic is a matrix column with the rows ``shard`` (the requesting shard), ``total``, ``types``,
``length`` and the words of a context of that length. Length 0 denotes a unigram count.

All n-grams ending in the same two words belong to one shard. If both words are spread, the pair is
a potential hot key that can cover any fraction of the corpus, so its n-grams are pre-aggregated
across the cluster before being shuffled to that shard.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.llm.arrays import (
    hash_columns,
    approx_argsort,
    offsets_to_row_indices,
    find_run_offsets,
)
from rollbook.llm.ngram_shards import (
    BOUNDARY,
    ShardLayout,
    sum_by_key,
    iter_text_blocks,
    tokenise,
)
from rollbook.llm.ngram_trie import (
    CountedTrie,
    context_statistics,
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
from rollbook.llm.tasks import map_batches
from rollbook.sources.scratch import ScratchTable

log = logging.getLogger(__name__)

_COLUMNS_PER_BATCH = 2**21
_SHARD, _TOTAL, _TYPES, _LENGTH, _WORDS = range(5)
_NO_SHARD = -1


def _count_partition_words(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    def count_block_words(block: pa.RecordBatch) -> np.ndarray:
        word_counts = np.unique(tokenise(block["text"])[0], return_counts=True)
        return np.column_stack([word_counts, [BOUNDARY, len(block)]])

    return map(
        sum_by_key,
        rebatch_matrices(
            map(count_block_words, iter_text_blocks(batches)), _COLUMNS_PER_BATCH
        ),
    )


def count_words(texts: DataFrame) -> ScratchTable:
    """Return the ``count`` for each ``word`` hash, including the end-of-text token."""
    counts = map_batches(texts, "word bigint, count bigint", _count_partition_words)
    counts = counts.groupBy("word").agg(F.sum("count").alias("count"))
    return ScratchTable(counts, tokens=F.sum("count"), types=F.count("*"))


def plan_layout(
    vocabulary: ScratchTable, order: int, shard_tokens: int, ranked_words: int
) -> ShardLayout:
    """Rank the most frequent words and allocate one shard per ``shard_tokens`` tokens."""
    by_rank = vocabulary.rows.orderBy(
        F.col("word") != BOUNDARY, F.desc("count"), "word"
    )
    ranked = by_rank.limit(ranked_words + 1).toArrow()
    hashes, counts = (
        col.to_numpy() if len(ranked) else np.array([0]) for col in ranked.columns
    )
    num_tokens = vocabulary.totals["tokens"] or 0
    num_types = vocabulary.totals["types"]
    num_shards = max(math.ceil(num_tokens / shard_tokens), 1)
    return ShardLayout(
        order, num_shards, shard_tokens // 2, num_tokens, num_types, hashes, counts
    )


def _count_block_ngrams(
    layout: ShardLayout, batches: Iterator[pa.RecordBatch], *, common_pairs: bool
) -> Iterator[np.ndarray]:
    """Yield a matrix of n-grams per text block, with their counts in the last row.

    If ``common_pairs`` is true, count only n-grams ending in two spread words; otherwise the rest.
    """
    for block in iter_text_blocks(batches):
        ngrams, _ = layout.grams(block["text"])
        is_common_pair = layout.is_spread(ngrams[0]) & layout.is_spread(ngrams[-1])
        ngrams = ngrams.compress(is_common_pair == common_pairs, axis=1)
        # One sort both groups duplicates and orders by last context word, which compresses well.
        sort_prefix = np.minimum(ngrams[0], 2**20 - 1).view(np.uint64) << np.uint64(44)
        ngrams = ngrams.take(
            approx_argsort(sort_prefix | hash_columns(ngrams) >> np.uint64(20)), axis=1
        )
        offsets = find_run_offsets(*ngrams)
        yield np.vstack([ngrams.take(offsets[:-1], axis=1), np.diff(offsets)])


def _merge_ngram_counts(
    layout: ShardLayout, partial_counts: Iterator[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return n-grams and their counts, summing duplicates incrementally to limit memory use."""
    batches = rebatch_matrices(partial_counts, _COLUMNS_PER_BATCH)
    merged = next(batches, np.zeros((layout.order + 1, 0), np.int64))
    for batch in batches:
        merged = sum_by_key(np.hstack([merged, batch]))
    return merged[:-1], merged[-1]


def _route_ngrams_to_shards(
    texts: DataFrame, shared: Broadcast[ShardLayout]
) -> DataFrame:
    """Return packets of n-gram counts for all texts, keyed by destination shard."""

    def pack_counts(counts: np.ndarray) -> list[pa.Array]:
        return pack_by_shard(shared.value.shard_of(counts[0], counts[-2]), counts)

    def route_directly(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        return map(
            pack_counts, _count_block_ngrams(shared.value, batches, common_pairs=False)
        )

    def partition_common_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for counts in _count_block_ngrams(shared.value, batches, common_pairs=True):
            yield pack_by_hash(counts[:-1], shared.value.shards, counts)

    def aggregate_and_route(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        merged = (
            _merge_ngram_counts(shared.value, partials)
            for _, partials in unpack_by_shard(batches)
        )
        return map(
            pack_counts,
            rebatch_matrices(sum_by_key(np.vstack(counts)) for counts in merged),
        )

    packets = map_batches(texts, PACKET_SCHEMA, route_directly)
    if shared.value.spreads_words:
        shuffled = shuffle_by_shard(
            map_batches(texts, PACKET_SCHEMA, partition_common_pairs)
        )
        packets = packets.union(
            map_batches(shuffled, PACKET_SCHEMA, aggregate_and_route)
        )
    return packets


def _build_stats(
    layout: ShardLayout, shard: int, words: np.ndarray, length: int, total=0, types=0
):
    stats = np.zeros((_WORDS + layout.order - 1, words.shape[1]), np.int64)
    stats[_SHARD], stats[_TOTAL], stats[_TYPES], stats[_LENGTH] = (
        shard,
        total,
        types,
        length,
    )
    stats[_WORDS : _WORDS + len(words)] = words
    return stats


def _unpack_stats(layout: ShardLayout, packets: pa.Table) -> np.ndarray:
    num_rows = _WORDS + layout.order - 1
    return np.hstack([np.zeros((num_rows, 0), np.int64), *unpack_matrices(packets)])


def _route_stats_by_key(layout: ShardLayout, stats: np.ndarray) -> list[pa.Array]:
    return pack_by_hash(stats[_LENGTH:], layout.shards, stats)


def _emit_rare_word_stats(
    shared: Broadcast[ShardLayout], batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    for batch in batches:
        words, counts = (col.to_numpy() for col in batch.columns)
        yield _route_stats_by_key(
            shared.value, _build_stats(shared.value, _NO_SHARD, words[None], 0, counts)
        )


def _compute_partial_stats(
    layout: ShardLayout, shard: int, packets: pa.Table
) -> list[pa.Array]:
    """Compute a shard's partial aggregate for each global statistic it needs."""
    rare_words = [np.zeros(0, np.int64)]

    def iter_spread_ngrams() -> Iterator[np.ndarray]:
        for counts in unpack_matrices(packets):
            required_words = counts[[0, -2]]
            rare_words.append(
                pd.unique(required_words[~layout.is_ranked(required_words)])
            )
            yield counts.compress(layout.is_spread(counts[0]), axis=1)

    stats = [
        _build_stats(layout, shard, contexts, len(contexts), totals, types)
        for contexts, totals, types in context_statistics(
            *_merge_ngram_counts(layout, iter_spread_ngrams())
        )
    ]
    stats.append(_build_stats(layout, shard, layout.spread_over(shard)[None], 1))
    stats.append(
        _build_stats(layout, shard, pd.unique(np.concatenate(rare_words))[None], 0)
    )
    return _route_stats_by_key(layout, np.hstack(stats))


def _aggregate_stats(layout: ShardLayout, packets: pa.Table) -> list[pa.Array]:
    """Sum partial stats and route them to contributing shards and each context's home shard."""
    stats = _unpack_stats(layout, packets)
    stats = stats.take(np.lexsort(stats[_LENGTH:]), axis=1)
    offsets = find_run_offsets(*stats[_LENGTH:])
    sums = np.add.reduceat(stats[_TOTAL:_LENGTH], offsets[:-1], axis=1)
    stats[_TOTAL:_LENGTH] = sums[:, offsets_to_row_indices(offsets)]
    home_stats = stats[:, offsets[:-1]]
    home_stats = home_stats[:, home_stats[_LENGTH] > 0]
    home_stats[_SHARD] = layout.home_of(home_stats[_WORDS:])
    stats = np.hstack([stats[:, stats[_SHARD] != _NO_SHARD], home_stats])
    return pack_by_shard(stats[_SHARD], stats)


def _encode_shard(
    layout: ShardLayout,
    discount: float,
    ngram_packets: pa.Table,
    stats_packets: pa.Table,
) -> dict:
    """Encode a shard's trie as arrays from its n-gram counts and aggregated statistics."""
    stats = _unpack_stats(layout, stats_packets)
    trie = CountedTrie(
        *_merge_ngram_counts(layout, unpack_matrices(ngram_packets)), stats[_WORDS:]
    )

    def get_nodes_and_stats(length: int) -> tuple[np.ndarray, np.ndarray]:
        level = trie.depths[max(length - 1, 0)]
        mask = stats[_LENGTH] == length
        return level.context_of[len(level.next_of) :][mask], stats[:, mask]

    for length, level in enumerate(trie.depths, 1):
        nodes, node_stats = get_nodes_and_stats(length)
        level.totals[nodes], level.types[nodes] = node_stats[_TOTAL], node_stats[_TYPES]
    word_counts = layout.counts_of(trie.words)
    nodes, node_stats = get_nodes_and_stats(0)
    word_counts[nodes] = node_stats[_TOTAL]
    return trie.encode(word_counts, layout.mass, discount)


def write_shards(
    texts: DataFrame,
    vocabulary: DataFrame,
    layout: ShardLayout,
    uri: str,
    discount: float,
) -> None:
    """Count n-grams, aggregate the global statistics, and write each shard's trie under ``uri``."""
    spark = texts.sparkSession
    shared = spark.sparkContext.broadcast(layout)

    def emit_partial_stats(key: tuple, ngram_packets: pa.Table) -> pa.Table:
        return pa.table(
            _compute_partial_stats(shared.value, key[0].as_py(), ngram_packets),
            ["shard", "parcel"],
        )

    def merge_stats(partial_stats: pa.Table) -> pa.Table:
        return pa.table(
            _aggregate_stats(shared.value, partial_stats), ["shard", "parcel"]
        )

    def write_shard(
        key: tuple, ngram_packets: pa.Table, stats_packets: pa.Table
    ) -> pa.Table:
        arrays = _encode_shard(shared.value, discount, ngram_packets, stats_packets)
        save_arrays(shard_uri(uri, key[0].as_py()), arrays)
        return pa.table({"bytes": [sum(array.nbytes for array in arrays.values())]})

    def group_by_shard(df: DataFrame):
        return df.repartition(layout.shards, "shard").groupBy("shard")

    # Add a placeholder row per shard so that shards with no n-grams are still written.
    all_shards = spark.range(layout.shards).select(F.col("id").cast("int"), F.lit(None))
    ngram_counts = group_by_shard(
        _route_ngrams_to_shards(texts, shared).union(all_shards)
    )
    rare_words = vocabulary.where(
        F.col("count") <= int(layout.ranked_counts[1:].min(initial=layout.tokens))
    )
    partial_stats = map_batches(
        rare_words, PACKET_SCHEMA, partial(_emit_rare_word_stats, shared)
    )
    partial_stats = partial_stats.union(
        ngram_counts.applyInArrow(emit_partial_stats, PACKET_SCHEMA)
    )
    stats = group_by_shard(
        partial_stats.groupBy("shard").applyInArrow(merge_stats, PACKET_SCHEMA)
    )
    sizes = (
        ngram_counts.cogroup(stats)
        .applyInArrow(write_shard, "bytes bigint")
        .agg(F.sum("bytes"))
        .collect()
    )
    log.info(
        "wrote %d bytes in %d shards for %d tokens",
        sizes[0][0],
        layout.shards,
        layout.tokens,
    )
