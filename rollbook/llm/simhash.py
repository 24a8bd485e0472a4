"""Near-duplicate detection using SimHash with pigeonring filtering (Qin and Xiao, 2018).

Each fingerprint is split into ``m`` bit segments arranged in a ring. If two fingerprints are
within Hamming distance ``d``, there is a start segment from which every chain of ``l`` consecutive
segments differs in at most ``l * d / m`` bits. With ``m = 2 * d + 1``, the first two segments of
that chain must match, so they serve as a bucket key. Longer chains prune the candidate pairs in
each bucket, and the full distance is computed only for the remaining pairs.

Fingerprints are deduplicated before the search. Oversized buckets are split recursively on the
bits outside the bucket key, which limits task skew without missing any matching pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache, partial
from itertools import accumulate, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.cells import column
from rollbook.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
)
from rollbook.llm.screening import split_by_bloom_filter
from rollbook.llm.tasks import with_arrow_columns, map_batches, sanitise_text
from rollbook.llm.words import split_on_whitespace
from rollbook.operators.columns import union_all
from rollbook.operators.graphs import connected_components
from rollbook.operators.joins import anti_join, lookup, semi_join
from rollbook.sources.scratch import ScratchTable, materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SEED = 42
BUCKET_SIZE = 2048

_BUCKET_KEY_COLUMNS = ["ring", "start", "shared_bits"]
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def _hash_shingles(shingles: pa.Array) -> np.ndarray:
    encoded = shingles.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh64_intdigest, encoded, repeat(SEED)), "<u8", len(encoded)
    )


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> list[np.ndarray]:
    words, offsets = split_on_whitespace(texts)
    word_counts = np.diff(offsets)
    shingle_counts = np.maximum(word_counts - shingle_words + 1, 0)
    num_windows = max(len(words) - shingle_words + 1, 0)
    shifted = [
        words.slice(min(i, len(words)), num_windows) for i in range(shingle_words)
    ]
    hashes = _hash_shingles(pc.binary_join_element_wise(*shifted, " "))[
        concat_ranges(offsets[:-1], shingle_counts)
    ]

    bin_offsets = offsets_to_row_indices(lengths_to_offsets(shingle_counts)) * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > shingle_counts[:, None]
    fingerprints = np.packbits(majority, axis=1, bitorder="little").view("<u8").ravel()

    is_short = (word_counts > 0) & (shingle_counts == 0)
    fingerprints[is_short] = _hash_shingles(
        pc.binary_join(to_list_array(offsets, words).filter(is_short), " ")
    )
    return [fingerprints.view(np.int64)]


def with_simhash(
    docs: DataFrame, *, text: str = "text", shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add a ``simhash`` column: the bitwise majority of the XXH64 hashes of a text's shingles.

    Texts are split on ASCII whitespace and A-Z is lowercased. Repeated shingles count every time.
    A text with too few words is hashed as one shingle, and a text with no words has fingerprint 0.
    """
    return with_arrow_columns(
        docs,
        "simhash bigint",
        partial(_compute_fingerprints, shingle_words),
        sanitise_text(text),
    )


@cache
def build_prefix_masks(ring: int, start: int, max_distance: int) -> list[int]:
    """Return masks for the first 1, 2, ... segments of the ``ring`` bitmask from ``start``."""
    bits = [1 << position for position in range(63) if ring >> position & 1] + [
        -(2**63)
    ] * (ring < 0)
    num_segments = 2 * max_distance + 1
    offsets = [len(bits) * i // num_segments for i in range(num_segments + 1)]
    segments = [sum(bits[offsets[i] : offsets[i + 1]]) for i in range(num_segments)]
    return list(accumulate(segments[start:] + segments[:start]))


def _build_candidate_buckets(
    fingerprints: DataFrame, max_distance: int, bucket_size: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of ``(ring, start, members)`` buckets that cover every matching pair."""
    num_segments = 2 * max_distance + 1
    pending, rings = fingerprints.select(
        "simhash", F.lit(-1).cast("bigint").alias("ring")
    ), [-1]
    while rings:
        # The number of rings depends only on the split depth, which is bounded by the 64-bit width.
        remaining_masks = [
            [
                ring & ~build_prefix_masks(ring, start, max_distance)[:2][-1]
                for start in range(num_segments)
            ]
            for ring in rings
        ]
        remaining_masks = F.map_from_arrays(F.lit(rings), F.lit(remaining_masks)).cast(
            "map<bigint, array<bigint>>"
        )
        keyed = pending.select(
            "*", F.posexplode(remaining_masks[F.col("ring")]).alias("start", "rest")
        )
        keyed = keyed.withColumn("shared_bits", F.expr("simhash & ~rest"))
        needs_split = (F.col("count") > bucket_size) & (
            F.bit_count("rest") >= num_segments
        )
        oversized = ScratchTable(
            keyed.groupBy(*_BUCKET_KEY_COLUMNS, "rest").count().where(needs_split),
            rings=F.collect_set("rest"),
        )
        rings = oversized.totals.get("rings")
        if rings:
            to_split = semi_join(keyed, oversized.rows, _BUCKET_KEY_COLUMNS)
            pending = materialize(
                to_split.select("simhash", F.col("rest").alias("ring")).distinct()
            )
            keyed = anti_join(keyed, oversized.rows, _BUCKET_KEY_COLUMNS)
        buckets = keyed.groupBy(*_BUCKET_KEY_COLUMNS).agg(
            F.collect_list("simhash").alias("members")
        )
        yield buckets.where(F.size("members") > 1).drop("shared_bits")


def _union_components(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Merge new edges into ``roots`` in place, mapping each node to its component's minimum."""
    while (disjoint := roots[src] != roots[dst]).any():
        src = roots[src[disjoint]]
        dst = roots[dst[disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots[:] = grandparents


def _find_spanning_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[list]:
    """Yield a spanning forest of each batch's matches, with at most one edge per fingerprint."""
    num_segments = 2 * max_distance + 1
    for batch in batches:
        members = batch["members"].flatten().to_numpy()
        offsets = lengths_to_offsets(pc.list_value_length(batch["members"]).to_numpy())
        bucket_ids = offsets_to_row_indices(offsets)
        ring_starts = zip(batch["ring"].to_pylist(), batch["start"].to_pylist())
        masks = (
            np.array(
                [
                    build_prefix_masks(*ring_start, max_distance)
                    for ring_start in ring_starts
                ]
            )
            .view(np.uint64)
            .T
        )
        nodes, node_ids = np.unique(members, return_inverse=True)
        roots = np.arange(len(nodes))
        bits = members.view(np.uint64)

        indices, gap = np.arange(len(members)), 1
        num_following = offsets[bucket_ids + 1] - indices - 1
        while (indices := indices[num_following[indices] >= gap]).size:
            candidates = indices
            diff_bits = bits[indices] ^ bits[indices + gap]
            for chain_length in range(3, num_segments):
                chain_distances = np.bitwise_count(
                    diff_bits & masks[chain_length - 1][bucket_ids[candidates]]
                )
                within_bound = (
                    chain_distances <= chain_length * max_distance // num_segments
                )
                candidates = candidates[within_bound]
                diff_bits = diff_bits[within_bound]
            matches = candidates[np.bitwise_count(diff_bits) <= max_distance]
            _union_components(roots, node_ids[matches], node_ids[matches + gap])
            gap += 1
        is_child = roots != np.arange(len(nodes))
        yield [nodes[is_child], nodes[roots[is_child]]]


def _find_duplicate_components(
    hashed: DataFrame, max_distance: int, bucket_size: int
) -> DataFrame:
    """Return ``(simhash, component, first, copies)`` for groups of 2+ ``(id, simhash)`` rows."""
    aggregations = [F.min("id").alias("first"), F.count("*").alias("copies")]
    fingerprints = materialize(hashed.groupBy("simhash").agg(*aggregations))
    buckets = union_all(
        _build_candidate_buckets(fingerprints, max_distance, bucket_size)
    )
    edges = map_batches(
        buckets, "high bigint, low bigint", partial(_find_spanning_edges, max_distance)
    )
    components = connected_components(materialize(edges.distinct())).toDF(
        "simhash", "component"
    )
    labelled = lookup(fingerprints, components, ["simhash"])
    labelled = materialize(
        labelled.withColumn("component", F.coalesce("component", "simhash"))
    )
    component_stats = labelled.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("copies").alias("copies")
    )
    members = labelled.select("simhash", "component")
    joined = lookup(members, component_stats.where("copies > 1"), ["component"])
    return materialize(joined.where("copies IS NOT NULL"))


def near_duplicate_groups(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return only ``key``, ``simhash``, ``component_id`` and ``component_rows`` for every row.

    Two rows share an edge if their fingerprints are within Hamming distance ``max_distance``. Each
    connected component is identified by its smallest non-null key. Texts with no words are
    duplicates of each other. ``bucket_size`` limits the work per task and never affects the result.
    """
    hashed = docs.select(column(key).alias("id"), column(text).alias("text"))
    hashed = materialize(with_simhash(hashed, shingle_words=shingle_words).drop("text"))
    return lookup(
        hashed,
        _find_duplicate_components(hashed, max_distance, bucket_size),
        ["simhash"],
    ).select(
        F.col("id").alias(key),
        "simhash",
        F.coalesce("first", "id").alias("component_id"),
        F.coalesce("copies", F.lit(1)).alias("component_rows"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate ``docs``, keeping one unmodified row per ``near_duplicate_groups`` component.

    The row with the smallest key is kept (nulls last). Ties are broken by the smallest text.
    """
    records = docs.select(
        column(key).alias("id"), column(text).alias("text"), F.struct("*").alias("row")
    )
    hashed = materialize(
        with_simhash(records, shingle_words=shingle_words).select("id", "simhash")
    )
    components = _find_duplicate_components(hashed, max_distance, BUCKET_SIZE)
    is_canonical = F.expr("component IS NULL OR id <=> first")
    by_key = lookup(hashed, components, ["simhash"]).groupBy("id")
    by_key = by_key.agg(
        F.bool_or(is_canonical).alias("leads"), F.count("*").alias("rows")
    )
    excluded_keys = ScratchTable(
        by_key.where("NOT leads OR rows > 1"), undecided=F.count_if("leads")
    )
    bloom_hits, bloom_misses = split_by_bloom_filter(
        records.drop("text"), excluded_keys.rows, "id"
    )
    false_positives = anti_join(
        bloom_hits, excluded_keys.rows, ["id"], null_safe=True, key_source=hashed
    )
    retained = bloom_misses.union(false_positives)
    if not excluded_keys.totals["undecided"]:
        return retained.select("row.*")

    # A non-unique key cannot identify the row to keep, so those rows are fingerprinted again.
    ambiguous_keys = excluded_keys.rows.where("leads")
    ambiguous_rows = semi_join(
        records, ambiguous_keys, ["id"], null_safe=True, key_source=hashed
    )
    ambiguous_rows = with_simhash(ambiguous_rows, shingle_words=shingle_words)
    candidates = lookup(
        ambiguous_rows, components, ["simhash"], key_source=hashed
    ).where(is_canonical)
    resolved = candidates.groupBy(F.coalesce("component", "simhash"))
    resolved = resolved.agg(F.min_by("row", F.struct("text")).alias("row"))
    return retained.select("row.*").union(resolved.select("row.*"))
