"""Tests for multi-probe LSH search, validated against brute force."""

from __future__ import annotations

from dataclasses import replace
from itertools import product
from math import inf, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from rollbook.llm import neighbours, queries
from rollbook.llm.corpus import read_table
from rollbook.llm.neighbours import VectorIndex, compute_recall
from rollbook.llm.stable_hashing import HashTables, calibrate
from rollbook.operators.columns import create_literal_df
from tests.comparing import collect_sorted_rows
from tests.llm.odd_rows import with_conflicting_columns

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"
SAMPLE_FILTER = "vec_id % 20 = 0"


def brute_force_neighbours(vectors: dict[int, list[float]], k: int) -> list[tuple]:
    ids = list(vectors)
    matrix = np.array(list(vectors.values()))
    rows = []
    for query_id in sorted(vec_id for vec_id in ids if vec_id % 20 == 0):
        scores = np.cumsum(matrix * vectors[query_id], axis=1)[:, -1].tolist()
        ranked = sorted(
            (-score, vec_id) for vec_id, score in zip(ids, scores) if vec_id != query_id
        )
        rows += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return rows


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    """Compute recall, counting a pair as a hit only if its score matches exactly."""
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    return len(
        {(q, *rest) for q, _, *rest in actual}
        & {(q, *rest) for q, _, *rest in expected}
    ) / len(expected)


def test_probes_buckets_in_order_of_distance_from_query():
    tables = replace(HashTables.draw(5, 1, 4, 1.5), probes=81)
    point = np.random.default_rng(3).normal(size=(1, 5))
    projection = (point @ tables.directions + tables.shifts).ravel()

    def distance_to_cell(cell: np.ndarray) -> float:
        return np.linalg.norm(np.clip(projection, cell, cell + 1) - projection)

    cells = sorted(
        (np.floor(projection) + offset for offset in product((-1, 0, 1), repeat=4)),
        key=distance_to_cell,
    )
    buckets = (np.array(cells, np.int64) @ tables.multipliers.ravel()).astype(np.int32)
    assert tables.visits(point).ravel().tolist() == buckets.tolist()
    assert tables.buckets(point).item() == buckets[0]


def test_high_recall_with_few_candidates_on_clustered_points():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(100, 1, 32)) + 0.2 * rng.normal(size=(100, 11, 32))
    non_neighbours = np.roll(points[:, 1:], 1, axis=0)
    tables = calibrate(
        points[:50, 0], points[:50, 1:], non_neighbours[:50], 10**6, 8, 0.96
    )
    probed_buckets = tables.visits(points[50:, 0])[:, :, None, :]

    def collision_rate(vectors: np.ndarray) -> float:
        buckets = tables.buckets(vectors.reshape(-1, 32)).reshape(8, 50, 10, 1)
        return (buckets == probed_buckets).any(axis=(0, 3)).mean()

    assert (
        collision_rate(points[50:, 1:]) > 0.9
        and collision_rate(non_neighbours[50:]) < 0.05
    )


def test_query_meets_recall_target(spark, larger_data):
    vectors = dict(
        collect_sorted_rows(
            read_table(spark, larger_data, "embeddings"), "vec_id", "embedding"
        )
    )
    actual = collect_sorted_rows(queries.nearest_neighbours(spark, larger_data))
    assert recall(actual, brute_force_neighbours(vectors, 20)) >= 0.9


def test_handles_varying_norms_and_many_duplicates_with_small_slices(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(900, 8)) * rng.uniform(0.2, 3, (900, 1))
    matrix[::3] = 5 * matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    index = VectorIndex(
        create_literal_df(spark, vectors.items(), VECTORS_SCHEMA), slice_values=2000
    )
    expected = brute_force_neighbours(vectors, 10)
    exact_df = index.exact_search(F.expr(SAMPLE_FILTER), 10)
    approx_df = index.search(F.expr(SAMPLE_FILTER), 10)
    assert collect_sorted_rows(exact_df) == expected
    assert recall(collect_sorted_rows(approx_df), expected) == pytest.approx(
        compute_recall(approx_df, exact_df)
    )
    assert recall(collect_sorted_rows(approx_df), expected) >= 0.9


def test_deduplicates_identical_vectors_before_search(
    spark, no_broadcasts, monkeypatch
):
    vectors = {vec_id: [3.0, 4.0] for vec_id in range(2000)} | {
        2000: [0.0, 1.0],
        2001: [9.0, 0.0],
    }
    row_counts = []
    original_run = neighbours._LshSearch.run

    def spy_run(search, query_df, indexed_df, slice_values):
        row_counts.append((query_df.count(), indexed_df.count()))
        return original_run(search, query_df, indexed_df, slice_values)

    monkeypatch.setattr(neighbours._LshSearch, "run", spy_run)
    index = VectorIndex(create_literal_df(spark, vectors.items(), VECTORS_SCHEMA))
    assert collect_sorted_rows(
        index.exact_search(F.expr(SAMPLE_FILTER), 25)
    ) == brute_force_neighbours(vectors, 25)
    assert row_counts == [(2, 26 + 2)]


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [2.0]),
        (2, [2.0, 5.0]),
        (3, [-9.0, 1.0]),
        (20, [0.0, 1.0]),
    ]
    duplicate_id_rows = [(2, [2.0, 5.0]), (2, [1.0, 7.0])]
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [nan, 1.0], [inf, 1.0]]
    rows = [
        *valid_rows,
        *duplicate_id_rows,
        (None, [9.0, 9.0]),
        *zip(range(40, 999, 20), invalid_vectors),
    ]
    index = VectorIndex(
        with_conflicting_columns(create_literal_df(spark, rows, VECTORS_SCHEMA))
    )
    expected = brute_force_neighbours(dict(valid_rows) | {1: [2.0, 0.0]}, 20)
    assert (
        collect_sorted_rows(index.search(F.expr(SAMPLE_FILTER), recall=0.1)) == expected
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])], [(1, [1.0]), (2, [1.0])]])
def test_returns_no_rows_without_queries_or_candidates(spark, rows):
    index = VectorIndex(create_literal_df(spark, rows, VECTORS_SCHEMA))
    assert index.search(F.expr(SAMPLE_FILTER)).collect() == []
