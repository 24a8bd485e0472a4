"""Tests for SimHash fingerprints and near-duplicate groups, validated against brute force."""

from __future__ import annotations

import re
from random import Random

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from rollbook.llm import queries, simhash
from rollbook.operators.columns import create_literal_df, union_all
from tests.comparing import assert_distributed, collect_sorted_rows
from tests.llm.odd_rows import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    PLAIN_TEXT,
    collect_results_by_text,
)


def reference_simhash(text: str | None, size: int = 3) -> int:
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    shingles = [
        words[i : i + size] for i in range(max(len(words) - size + 1, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def reference_component_ids(fingerprints: list[int], max_distance: int) -> list[int]:
    bits = np.array(fingerprints, np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    labels = np.arange(len(bits))
    while (
        (new_labels := np.where(adjacency, labels, len(bits)).min(axis=1)) < labels
    ).any():
        labels = new_labels
    return labels.tolist()


def test_query_matches_brute_force(spark, documents, tmp_path):
    near_duplicates_df = documents.where("doc_id < 200").selectExpr(
        "-1 - doc_id", "text || ' more'"
    )
    docs_df = documents.select("doc_id", "text").union(near_duplicates_df)
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    ids, texts = zip(*collect_sorted_rows(docs_df))
    fingerprints = list(map(reference_simhash, texts))
    component_ids = [ids[i] for i in reference_component_ids(fingerprints, 2)]
    expected = list(zip(ids, map("{:016x}".format, fingerprints), component_ids))
    assert (
        collect_sorted_rows(queries.simhash_components(spark, str(tmp_path)))
        == expected
    )
    assert len(set(component_ids)) < len(set(fingerprints)) < len(ids)


@pytest.mark.parametrize(("distance", "bucket_size"), [(0, 9), (2, 40), (3, 2048)])
def test_splitting_oversized_buckets_preserves_components(spark, distance, bucket_size):
    rng = Random(distance)
    fingerprints = [2**64 - 1, 0]
    while len(fingerprints) < 500:
        flipped_bits = rng.sample(range(64), rng.randint(0, 4))
        fingerprints.append(
            rng.choice(fingerprints[:25]) ^ sum(1 << bit for bit in flipped_bits)
        )
    signed_fingerprints = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    hashed_df = create_literal_df(
        spark, enumerate(signed_fingerprints), "id bigint, simhash bigint"
    )
    component_by_hash = dict(
        collect_sorted_rows(
            simhash._find_duplicate_components(hashed_df, distance, bucket_size),
            "simhash",
            "first",
        )
    )
    actual = [
        component_by_hash.get(value, i) for i, value in enumerate(signed_fingerprints)
    ]
    assert actual == reference_component_ids(fingerprints, distance)


def test_buckets_do_not_exceed_max_size(spark):
    similar_hashes_df = spark.range(600).selectExpr("shiftleft(id, 30) AS simhash")
    buckets_df = union_all(simhash._build_candidate_buckets(similar_hashes_df, 2, 300))
    assert_distributed(buckets_df)
    assert 1 < buckets_df.agg(F.max(F.size("members"))).first()[0] <= 300


def test_computes_fingerprints_for_edge_case_rows(odd):
    actual = collect_results_by_text(
        simhash.with_simhash(odd, shingle_words=5), "simhash"
    )
    assert {text: value % 2**64 for text, value in actual.items()} == {
        text: reference_simhash(text, 5) for _, text, _ in EDGE_CASE_ROWS
    }


def test_assigns_components_to_edge_case_rows(odd):
    groups = collect_sorted_rows(
        simhash.near_duplicate_groups(odd), "doc_id", "component_id", "component_rows"
    )
    assert groups[:2] == [(None, None, 1), (None, 3, 4)]
    assert groups[2:6] == [(1, 1, 1), (1, 1, 3), (1, 1, 3), (2, 1, 3)]
    assert groups[6:] == [
        (3, 3, 4),
        (4, 3, 4),
        (5, 3, 4),
        *[(doc_id, doc_id, 1) for doc_id in range(6, 10)],
    ]


def test_deduplication_keeps_one_row_per_group(odd):
    deduplicated_df = simhash.drop_near_duplicates(odd)
    assert deduplicated_df.columns == odd.columns
    rows = collect_sorted_rows(deduplicated_df, "doc_id", "text")
    assert [doc_id for doc_id, _ in rows] == [None, 1, 1, 3, 6, 7, 8, 9]
    assert (1, PLAIN_TEXT) in rows and (9, LONG_TEXT) in rows


def test_handles_empty_input(odd):
    assert simhash.near_duplicate_groups(odd.limit(0)).count() == 0
    assert simhash.drop_near_duplicates(odd.limit(0)).count() == 0
