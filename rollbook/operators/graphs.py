"""Graph algorithms over linked ids, with iteration counts logarithmic in the longest chain.

Each iteration is checkpointed to truncate lineage, so a lost executor costs at most one iteration.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.functions.cells import column
from rollbook.operators.columns import LINE_ID
from rollbook.operators.duplicates import find_duplicate_keys
from rollbook.operators.joins import lookup
from rollbook.sources.scratch import ScratchTable, materialize


def resolve_links(links: DataFrame) -> DataFrame:
    """Resolve each ``source`` to its terminal id. Each source must have a single ``target``.

    Returns ``source``, ``final`` (the first id reached with no outgoing link) and ``hops``. The
    last two are null for a source that is in a cycle or leads into one.

    Uses pointer jumping: each iteration points every unresolved source at its target's target,
    doubling the distance covered. Distances to the end of a chain are consecutive, so once an
    iteration resolves nothing, only cycles remain.
    """
    state = links.selectExpr("source", "target", "1L AS hops", "false AS settled")
    prev_checkpoint = None
    while True:
        successors = state.toDF("target", "next_target", "next_hops", "next_settled")
        updated = lookup(state.where("NOT settled"), successors, ["target"]).selectExpr(
            "source",
            "coalesce(next_target, target) AS target",
            "hops + coalesce(next_hops, 0) AS hops",
            "coalesce(next_settled, true) AS settled",
            "true AS moved",
        )
        checkpoint = ScratchTable(
            updated.unionByName(
                state.where("settled").withColumn("moved", F.lit(False))
            ),
            settled=F.expr("count_if(moved AND settled)"),
            open=F.expr("count_if(NOT settled)"),
        )
        if prev_checkpoint:
            prev_checkpoint.discard()
        prev_checkpoint = checkpoint
        state = checkpoint.rows.drop("moved")
        if not (checkpoint.totals["settled"] and checkpoint.totals["open"]):
            return state.selectExpr(
                "source",
                "if(settled, target, null) AS final",
                "if(settled, hops, null) AS hops",
            )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` endpoint with that node's smallest lower neighbour, if any."""
    min_neighbours = edges.groupBy(F.col("high").alias("node")).agg(
        F.min("low").alias("least")
    )
    joined = lookup(edges, min_neighbours.withColumnRenamed("node", "low"), ["low"])
    return joined.selectExpr(
        "high", "coalesce(least, low) AS low", "least IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Relink each node and its other lower neighbours to its smallest lower neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    joined = lookup(edges.distinct(), min_neighbours, ["high"], key_source=edges)
    return joined.selectExpr(
        "if(low = least, high, low) AS high", "least AS low", "low != least AS moved"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for edges ``(high, low)``, labelled by the smallest node.

    That root node has no row of its own. The large-star and small-star steps of Kiveris et al.,
    "Connected Components in MapReduce and Beyond" (2014), alternate until every component is a
    star centred on its root. Neither step increases the edge count or collects adjacency lists.
    """
    prev_checkpoint, unchanged_steps = None, 0
    while True:
        for star_step in (_large_star, _small_star):
            checkpoint = ScratchTable(star_step(edges), moved=F.count_if("moved"))
            if prev_checkpoint:
                prev_checkpoint.discard()
            prev_checkpoint = checkpoint
            edges = checkpoint.rows.drop("moved")
            unchanged_steps = 0 if checkpoint.totals["moved"] else unchanged_steps + 1
            if unchanged_steps == 2:
                return edges.toDF("node", "component")


def linked_clusters(rows: DataFrame, match_cols: Sequence[str]) -> DataFrame:
    """Cluster rows linked, directly or transitively, by a non-null value in any of ``match_cols``.

    Returns one row per member of a cluster of two or more: ``line_id``, ``cluster_id`` (the
    cluster's lowest ``line_id``) and ``cluster_rows``. Each duplicate value is represented by its
    first row, so a value in millions of rows is a single node, and only rows that connect two
    different values become edges.
    """
    linked = rows
    first_id_cols = [f"_first_{i}" for i in range(len(match_cols))]
    for match_col, first_id_col in zip(match_cols, first_id_cols):
        non_null = rows.where(column(match_col).isNotNull())
        duplicates = find_duplicate_keys(
            non_null, [match_col], F.min(LINE_ID).alias(first_id_col)
        ).drop("occurrences")
        linked = lookup(linked, duplicates, [match_col], key_source=rows)
    nodes = F.array(*first_id_cols)
    members = materialize(
        linked.select(
            LINE_ID, F.array_min(nodes).alias("node"), nodes.alias("nodes")
        ).dropna()
    )
    edges = members.select(F.explode("nodes").alias("high"), F.col("node").alias("low"))
    components = connected_components(edges.where("high > low").distinct())
    clustered = lookup(members, components, ["node"]).select(
        LINE_ID, F.coalesce("component", "node").alias("cluster_id")
    )
    clustered = materialize(clustered)
    cluster_sizes = clustered.groupBy("cluster_id").agg(
        F.count("*").alias("cluster_rows")
    )
    return lookup(clustered, cluster_sizes, ["cluster_id"])
