"""Approximate nearest neighbours by inner product, using multiprobe p-stable LSH.

Adding one coordinate gives all vectors the same norm, which reduces maximum inner product search
to Euclidean nearest neighbour search (Neyshabur and Srebro, 2015). Every vector is indexed in
several hash tables. Buckets are partitioned into cells, and each query is routed to the cells whose
buckets it probes. Candidates are scored exactly within each cell, using the original vectors, and
the top results from all tables are merged and ranked. Candidate pairs are never shuffled.

Query vectors are deduplicated and share their results, which avoids a quadratic self-join on large
groups of duplicates. To bound task memory, a cell with too many vectors or queries is salted into
slices on the oversized side, and each slice is paired with every slice of the other side.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rollbook.functions.cells import column
from rollbook.llm.arrays import to_list_array, concat_ranges, find_run_offsets
from rollbook.llm.stable_hashing import HashTables, calibrate
from rollbook.llm.tasks import with_arrow_columns, map_batches
from rollbook.operators.joins import anti_join, lookup, semi_join
from rollbook.sources.scratch import ScratchTable, materialize

log = logging.getLogger(__name__)

NUM_NEIGHBOURS = 20
NUM_HASH_TABLES = 8
TARGET_RECALL = 0.96
SAMPLE_QUERIES = 128

# Target number of values (vector components plus bucket ids) per slice of a cell.
SLICE_VALUES = 2**22

_MATCHES_SCHEMA = "query_id bigint, vec_id bigint, score double"
_QUERY_BATCH_SIZE = 128


def _to_padded_matrix(
    vectors: pa.Array | pa.ChunkedArray, dimensions: int
) -> np.ndarray:
    """Convert vectors to the rows of a float64 matrix, zero-padding shorter ones."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), dimensions))
    matrix[np.arange(dimensions) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix


@dataclass(frozen=True)
class _UnitSphereTransform:
    """Maps indexed vectors and query vectors onto the unit sphere."""

    dimensions: int
    longest: float

    def stored(self, vectors) -> np.ndarray:
        scaled = _to_padded_matrix(vectors, self.dimensions) / self.longest
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )

    def asked(self, vectors) -> np.ndarray:
        matrix = _to_padded_matrix(vectors, self.dimensions + 1)
        return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


@dataclass(frozen=True)
class _LshSearch:
    """A top-k search over the given hash tables, each partitioned into ``parts`` cells."""

    space: _UnitSphereTransform
    tables: HashTables
    parts: int
    count: int

    def _cells(self, buckets: np.ndarray) -> np.ndarray:
        return (buckets.T % self.parts + np.arange(len(buckets)) * self.parts).T

    def _entries(self, vectors: pa.Array) -> list:
        buckets = self.tables.buckets(self.space.stored(vectors))
        columns = [self._cells(buckets).T.ravel(), buckets.T.ravel()]
        entries = pa.StructArray.from_arrays(columns, ["cell", "bucket"])
        return [to_list_array(np.arange(len(vectors) + 1) * len(buckets), entries)]

    def _probes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        """Emit one row per query and cell, listing the buckets to probe in that cell."""
        for batch in batches:
            for start in range(0, len(batch), _QUERY_BATCH_SIZE):
                queries = batch.slice(start, _QUERY_BATCH_SIZE)
                probe_buckets = self.tables.visits(self.space.asked(queries["vector"]))
                cells = self._cells(probe_buckets)
                order = np.argsort(cells, axis=2, kind="stable")
                cells = np.take_along_axis(cells, order, 2).ravel()
                buckets = np.take_along_axis(probe_buckets, order, 2).ravel()
                query_indices = np.broadcast_to(
                    np.arange(len(queries))[:, None], probe_buckets.shape
                ).ravel()
                offsets = find_run_offsets(query_indices, cells)
                rows = queries.take(query_indices[offsets[:-1]])
                yield [
                    rows["id"],
                    rows["vector"],
                    cells[offsets[:-1]],
                    to_list_array(offsets, buckets),
                ]

    def _best_in_cell(self, probes: pa.Table, entries: pa.Table) -> pa.Table:
        entries = entries.sort_by("bucket")
        ids = entries["id"].to_numpy()
        buckets = entries["bucket"].to_numpy()
        vectors = _to_padded_matrix(entries["vector"], self.space.dimensions)
        queries = _to_padded_matrix(probes["vector"], self.space.dimensions)
        matches = [(ids[:0], ids[:0], np.zeros(0))]
        for query_id, query, probe_buckets in zip(
            probes["id"].to_numpy(), queries, probes["buckets"]
        ):
            probe_buckets = np.unique(probe_buckets.values.to_numpy())
            starts = np.searchsorted(buckets, probe_buckets)
            candidates = concat_ranges(
                starts, np.searchsorted(buckets, probe_buckets, "right") - starts
            )
            if len(candidates) > self.count:
                approx_scores = vectors.take(candidates, axis=0) @ query
                tolerance = 1e-11 * self.space.longest * np.linalg.norm(query)
                kth_score = np.partition(approx_scores, -self.count)[-self.count]
                candidates = candidates[approx_scores >= kth_score - tolerance]
            # Sum left to right so that a pair gets an identical score in every table.
            scores = np.cumsum(vectors[candidates] * query, axis=1)[:, -1]
            top_k = np.lexsort([ids[candidates], -scores])[: self.count]
            matches.append(
                (np.full(len(top_k), query_id), ids[candidates[top_k]], scores[top_k])
            )
        return pa.table(
            list(map(np.concatenate, zip(*matches))), ["query_id", "vec_id", "score"]
        )

    def run(
        self, queries: DataFrame, vectors: DataFrame, slice_values: int
    ) -> DataFrame:
        """Return ``(id, nearest)`` per query, including self-matches.

        Both inputs have the columns ``(id, vector)``.
        """
        entry_schema = "entries array<struct<cell: bigint, bucket: int>>"
        entries = materialize(
            with_arrow_columns(vectors, entry_schema, self._entries, F.col("vector"))
        )
        entries = entries.select("id", "vector", F.inline("entries"))
        vector_type = dict(queries.dtypes)["vector"]
        probe_schema = (
            f"id bigint, vector {vector_type}, cell bigint, buckets array<int>"
        )
        probes = materialize(map_batches(queries, probe_schema, self._probes))

        def count_slices(
            rows: DataFrame, num_buckets: Column, output_col: str
        ) -> DataFrame:
            total_values = F.sum(num_buckets + self.space.dimensions)
            return rows.groupBy("cell").agg(
                F.ceil(total_values / slice_values).alias(output_col)
            )

        slice_counts = count_slices(entries, F.lit(1), "entry_slice")
        slice_counts = materialize(
            slice_counts.join(
                count_slices(probes, F.size("buckets"), "probe_slice"), "cell"
            )
        )

        def salt_and_group(rows: DataFrame, salt_col: str, replica_col: str):
            with_counts = lookup(rows, slice_counts, ["cell"])
            salted = with_counts.withColumn(
                salt_col, F.pmod(F.xxhash64("id"), F.col(salt_col))
            )
            replicated = salted.withColumn(
                replica_col, F.explode(F.sequence(F.lit(0), F.col(replica_col) - 1))
            )
            return replicated.groupBy("cell", "entry_slice", "probe_slice")

        cogrouped = salt_and_group(probes, "probe_slice", "entry_slice").cogroup(
            salt_and_group(entries, "entry_slice", "probe_slice")
        )
        matches = cogrouped.applyInArrow(
            lambda left, right: self._best_in_cell(left, right), _MATCHES_SCHEMA
        )
        rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        ranked = matches.withColumn("rank", F.dense_rank().over(rank_window))
        nearest = F.array_sort(F.collect_set(F.struct("rank", "vec_id", "score")))
        top_k = ranked.where(F.col("rank") <= self.count).groupBy("query_id")
        return top_k.agg(nearest).toDF("id", "nearest")


def _deduplicate_queries(queries: DataFrame) -> DataFrame:
    """Deduplicate queries by vector, keeping the smallest id."""
    return materialize(queries.groupBy("vector").agg(F.min("id").alias("id")))


def _rank_neighbours(results: DataFrame, count: int) -> DataFrame:
    """Explode ``(id, nearest)`` into ``(query_id, rank, vec_id, score)``, dropping self-matches."""
    neighbours = F.filter(
        "nearest", lambda neighbour: neighbour["vec_id"] != F.col("id")
    )
    pairs = results.select(
        "id", F.posexplode(F.slice(neighbours, 1, count)).alias("place", "near")
    )
    return pairs.selectExpr(
        "id AS query_id", "place + 1 AS rank", "near.vec_id", "near.score"
    )


def _expand_to_duplicate_queries(
    queries: DataFrame, unique_queries: DataFrame, results: DataFrame
) -> DataFrame:
    """Join each deduplicated query's ``nearest`` back to all queries with the same vector."""
    return lookup(
        queries, materialize(unique_queries.join(results, "id").drop("id")), ["vector"]
    )


class VectorIndex:
    """An index for nearest neighbour search among the vectors of one table.

    Rows are dropped if the integer key is null, or if the vector is null, zero, or has a null or
    non-finite component. Duplicate keys are resolved by keeping the lexicographically greatest
    vector. Shorter vectors are zero-padded. Other columns are ignored.

    Searches select their queries with a predicate on the key, such as ``col("vec_id") % 20 == 0``.
    They return ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the inner product in
    double precision. Self-matches are excluded, and ties are broken by the smaller key.
    """

    def __init__(
        self,
        rows: DataFrame,
        *,
        key: str = "vec_id",
        vector: str = "embedding",
        slice_values: int = SLICE_VALUES,
    ):
        rows = rows.select(
            column(key).cast("bigint").alias("id"), column(vector).alias("vector")
        )
        norm = F.sqrt(
            F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
        )
        valid_rows = rows.where(
            F.col("id").isNotNull() & (norm > 0) & (norm < math.inf)
        )
        table = ScratchTable(
            valid_rows.groupBy("id").agg(F.max("vector").alias("vector")),
            size=F.count("*"),
            dimensions=F.max(F.size("vector")),
            longest=F.max(norm),
        )
        self._vectors = table.rows
        self._key = key
        self._slice_values = slice_values
        self.size: int = table.totals["size"]
        self._space = _UnitSphereTransform(
            table.totals["dimensions"] or 1, table.totals["longest"] or 1.0
        )

    def _queries(self, condition: Column) -> DataFrame:
        return (
            self._vectors.toDF(self._key, "vector")
            .where(condition)
            .toDF("id", "vector")
        )

    def _findable(self, count: int) -> DataFrame:
        """Return the vectors, pruning duplicates that cannot appear in the top ``count``.

        Duplicate vectors score equally and ties are broken by the smaller id, so only the smallest
        ``count`` ids per vector are needed, plus one to allow for dropping the self-match.
        """
        hashed = self._vectors.withColumn("hash", F.xxhash64("vector"))
        hot_hashes = hashed.groupBy("hash").count().where(F.col("count") > count + 1)
        hot_hashes = ScratchTable(hot_hashes, rows=F.count("*"))
        if not hot_hashes.totals.get("rows"):
            return self._vectors
        # Spark pushes the row number limit down into each task, before the shuffle.
        row_number = F.row_number().over(
            Window.partitionBy("hash", "vector").orderBy("id")
        )
        duplicates = semi_join(hashed, hot_hashes.rows, ["hash"]).withColumn(
            "number", row_number
        )
        capped = duplicates.where(F.col("number") <= count + 1).drop("number")
        return materialize(
            anti_join(hashed, hot_hashes.rows, ["hash"]).union(capped).drop("hash")
        )

    def _exact(self, queries: DataFrame, vectors: DataFrame, count: int) -> DataFrame:
        single_bucket = HashTables.draw(self._space.dimensions + 1, 1, 0, 1.0)
        search = _LshSearch(self._space, single_bucket, 1, count + 1)
        return search.run(queries, vectors, self._slice_values)

    def exact_search(self, queries: Column, count: int = NUM_NEIGHBOURS) -> DataFrame:
        """Return the exact nearest neighbours using a blockwise brute-force search."""
        all_queries = self._queries(queries)
        unique_queries = _deduplicate_queries(all_queries)
        results = self._exact(unique_queries, self._findable(count), count)
        return _rank_neighbours(
            _expand_to_duplicate_queries(all_queries, unique_queries, results), count
        )

    def _calibrated(
        self,
        sample: DataFrame,
        vectors: DataFrame,
        count: int,
        num_tables: int,
        recall: float,
    ) -> HashTables:
        ground_truth = _rank_neighbours(self._exact(sample, vectors, count), count)
        ground_truth = ground_truth.withColumnRenamed("vec_id", "id")
        ground_truth = vectors.join(F.broadcast(ground_truth), "id").toArrow()
        if not len(ground_truth):
            return HashTables.draw(self._space.dimensions + 1, 1, 0, 1.0)
        ground_truth = ground_truth.sort_by(
            [("query_id", "ascending"), ("rank", "ascending")]
        )
        queries = self._space.asked(sample.toArrow().sort_by("id")["vector"])
        neighbours = self._space.stored(ground_truth["vector"]).reshape(
            len(queries), -1, queries.shape[1]
        )
        random_rows = (
            vectors.orderBy(F.hash("id"), "id").limit(len(ground_truth)).toArrow()
        )
        random_vectors = np.resize(
            self._space.stored(random_rows["vector"]), neighbours.shape
        )
        return calibrate(
            queries, neighbours, random_vectors, self.size, num_tables, recall
        )

    def search(
        self,
        queries: Column,
        count: int = NUM_NEIGHBOURS,
        *,
        tables: int = NUM_HASH_TABLES,
        recall: float = TARGET_RECALL,
        sample_size: int = SAMPLE_QUERIES,
    ) -> DataFrame:
        """Return ``count`` approximate neighbours per query, or all other vectors if fewer exist.

        The hash grid and the number of probes are calibrated to reach the target ``recall`` on a
        sample of at most ``sample_size`` queries. Queries whose probes return too few candidates
        fall back to exact search.
        """
        all_queries = self._queries(queries)
        vectors = self._findable(count)
        unique_queries = _deduplicate_queries(all_queries)
        sample = materialize(
            unique_queries.orderBy(F.xxhash64("id")).limit(sample_size)
        )
        hash_tables = self._calibrated(sample, vectors, count, tables, recall)
        log.info(
            "probing %d buckets in each table of %s",
            hash_tables.probes,
            hash_tables.directions.shape,
        )
        cells_per_table = max(
            math.ceil(2 * self.size * self._space.dimensions / self._slice_values), 1
        )
        search = _LshSearch(self._space, hash_tables, cells_per_table, count + 1)
        results = search.run(unique_queries, vectors, self._slice_values)
        results = materialize(
            results.where(F.size("nearest") == min(count + 1, self.size))
        )

        fallback_queries = ScratchTable(
            unique_queries.join(results, "id", "left_anti"), rows=F.count("*")
        )
        if fallback_queries.totals.get("rows"):
            results = results.union(self._exact(fallback_queries.rows, vectors, count))
        return _rank_neighbours(
            _expand_to_duplicate_queries(all_queries, unique_queries, results), count
        )


def compute_recall(results: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of ``ground_truth`` pairs in ``results``, or 1 if it has no pairs."""
    hits = results.select("query_id", "vec_id", F.lit(1.0).alias("hit"))
    joined = ground_truth.join(hits, ["query_id", "vec_id"], "left")
    return joined.selectExpr("coalesce(avg(coalesce(hit, 0D)), 1D)").first()[0]
