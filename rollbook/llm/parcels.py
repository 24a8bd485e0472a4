"""Route the columns of integer matrices to their shards through a Spark shuffle.

A *packet* holds matrix columns that belong to the same shard, as one array per matrix row. Each
packet passes through a regular shuffle as a ``(shard, parcel)`` row.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rollbook.llm.arrays import (
    to_list_array,
    lengths_to_offsets,
    hash_columns,
    find_run_offsets,
)
from rollbook.llm.tasks import batch_by_size

PACKET_SCHEMA = "shard int, parcel array<array<bigint>>"
COLUMNS_PER_BATCH = 2**18

# Limits the Spark row size when a matrix is skewed towards one shard.
_COLUMNS_PER_PACKET = 2**13


def pack_by_shard(shard_ids: np.ndarray, matrix: np.ndarray) -> list[pa.Array]:
    """Group matrix columns by shard into ``PACKET_SCHEMA`` arrays. Runs inside a task."""
    # With any other memory layout, ``take`` would copy the whole matrix for each packet.
    matrix = np.ascontiguousarray(matrix)
    order = np.argsort(
        shard_ids.astype(np.min_scalar_type(shard_ids.max(initial=0))), kind="stable"
    )
    bounds = np.union1d(
        find_run_offsets(shard_ids.take(order)),
        np.arange(0, len(order), _COLUMNS_PER_PACKET),
    )
    values = np.empty(matrix.size, np.int64)
    for start, end in pairwise(bounds.tolist()):
        packet = values[start * len(matrix) : end * len(matrix)].reshape(
            len(matrix), -1
        )
        matrix.take(order[start:end], axis=1, out=packet, mode="clip")
    rows = to_list_array(
        lengths_to_offsets(np.repeat(np.diff(bounds), len(matrix))), values
    )
    return [
        pa.array(shard_ids[order[bounds[:-1]]], pa.int32()),
        to_list_array(np.arange(len(bounds)) * len(matrix), rows),
    ]


def pack_by_hash(
    keys: np.ndarray, num_shards: int, matrix: np.ndarray
) -> list[pa.Array]:
    """Hash-partition matrix columns by the columns of ``keys``, then apply ``pack_by_shard``."""
    return pack_by_shard((hash_columns(keys) % num_shards).astype(np.int64), matrix)


def _packet_to_matrix(parcel: pa.ListScalar) -> np.ndarray:
    return parcel.values.flatten().to_numpy().reshape(len(parcel), -1)


def unpack_matrices(packets: pa.Table | pa.RecordBatch) -> Iterator[np.ndarray]:
    """Decode the ``parcel`` column into matrices, skipping nulls."""
    return map(_packet_to_matrix, packets["parcel"].drop_null())


def rebatch_matrices(
    matrices: Iterable[np.ndarray], batch_size: int = COLUMNS_PER_BATCH
) -> Iterator[np.ndarray]:
    """Concatenate matrices horizontally into batches of roughly ``batch_size`` columns."""
    return map(
        np.hstack, batch_by_size(matrices, lambda matrix: matrix.shape[1], batch_size)
    )


def shuffle_by_shard(packets_df: DataFrame) -> DataFrame:
    """Partition and sort packets by shard, splitting skewed shards across tasks."""
    return packets_df.hint("rebalance", "shard").sortWithinPartitions("shard")


def unpack_by_shard(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator]]:
    """Yield each shard in a task with its rebatched matrices. Packets must be sorted by shard."""
    rows = (
        row
        for batch in batches
        for row in zip(batch["shard"].to_pylist(), batch["parcel"])
    )
    for shard, shard_rows in groupby(rows, key=lambda row: row[0]):
        yield shard, rebatch_matrices(
            _packet_to_matrix(packet) for _, packet in shard_rows
        )
