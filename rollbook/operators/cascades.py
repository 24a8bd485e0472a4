"""Delete parent rows and update primary keys while enforcing referential integrity.

Each operation has two phases. ``plan_*`` validates the requests against the tables, and
``apply_*`` returns the tables affected by the accepted requests. Materialize the plan between
the two phases, because every affected table reads it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollbook.operators.columns import union_all
from rollbook.operators.constraints import Tables, TableSpec
from rollbook.operators.duplicates import keep_first
from rollbook.operators.joins import anti_join, lookup


def get_primary_key_column(schema: Sequence[TableSpec], parent: str) -> str:
    """Return the name of the parent table's single primary key column."""
    (key,) = next(table.primary_key for table in schema if table.name == parent)
    return key


def _get_child_tables(
    schema: Sequence[TableSpec], parent: str, on_delete: str | None = None
) -> list[str]:
    return [
        table.name
        for table in schema
        for foreign_key in table.foreign_keys
        if foreign_key.parent == parent and on_delete in (None, foreign_key.on_delete)
    ]


def plan_deletes(
    schema: Sequence[TableSpec], tables: Tables, parent: str, requests: DataFrame
) -> DataFrame:
    """Validate the deletion of each distinct non-null key in ``requests`` independently.

    Output columns: the parent's key, ``status``, ``blocking_rows`` and ``rows_deleted``. The
    status is ``unknown`` if the key is not in the parent, ``refused`` if rows reference it
    through an ON DELETE RESTRICT foreign key, and ``deleted`` otherwise.
    """
    key = get_primary_key_column(schema, parent)
    requested_keys = requests.select(key).dropna()

    def tag_keys(df: DataFrame, parent_count: int, blocking_count: int) -> DataFrame:
        return df.select(
            key,
            F.lit(parent_count).alias("own"),
            F.lit(blocking_count).alias("blocking"),
        )

    blocking_dfs = [
        tag_keys(tables[name], 0, 1)
        for name in _get_child_tables(schema, parent, "restrict")
    ]
    counts = (
        union_all(
            [
                tag_keys(requested_keys, 0, 0),
                tag_keys(tables[parent], 1, 0),
                *blocking_dfs,
            ]
        )
        .groupBy(key)
        .agg(F.sum("own").alias("own"), F.sum("blocking").alias("blocking_rows"))
    )
    status = (
        F.when(F.col("own") == 0, "unknown")
        .when(F.col("blocking_rows") > 0, "refused")
        .otherwise("deleted")
    )
    return counts.join(requested_keys.distinct(), key, "left_semi").select(
        key,
        status.alias("status"),
        "blocking_rows",
        F.when(status == "deleted", F.col("own")).otherwise(0).alias("rows_deleted"),
    )


def apply_deletes(
    schema: Sequence[TableSpec], tables: Tables, parent: str, plan_df: DataFrame
) -> dict[str, DataFrame]:
    """Return the parent and its ON DELETE CASCADE children with the deleted keys' rows removed."""
    deleted_keys = plan_df.where("status = 'deleted'")
    affected_tables = [parent, *_get_child_tables(schema, parent, "cascade")]
    return {
        name: anti_join(
            tables[name], deleted_keys, [get_primary_key_column(schema, parent)]
        )
        for name in affected_tables
    }


def plan_key_updates(
    schema: Sequence[TableSpec], tables: Tables, parent: str, requests: DataFrame
) -> DataFrame:
    """Validate ``(change_id, old_id, new_id)`` requests, adding ``refusal`` (null if accepted).

    Only the first complete request for each old id is eligible. It is accepted if the old id
    exists in the parent, the new id does not, and no other eligible request targets the new id.
    All requests are validated against the current parent, so chained updates are not resolved.
    """
    parent_ids = (
        tables[parent]
        .select(F.col(get_primary_key_column(schema, parent)).alias("id"))
        .dropna()
    )
    eligible_df = keep_first(
        requests.dropna(subset=["old_id", "new_id"]), ["old_id"], "change_id"
    )
    id_sources = [
        parent_ids.selectExpr(
            "id", "true AS held", "0 AS claims", "bigint(null) AS first_change"
        ),
        eligible_df.selectExpr("new_id", "false", "1", "null"),
        eligible_df.selectExpr("old_id", "false", "0", "change_id"),
    ]
    id_stats = (
        union_all(df.toDF(*id_sources[0].columns) for df in id_sources)
        .groupBy("id")
        .agg(F.max("held"), F.sum("claims"), F.min("first_change"))
    )
    old_id_stats = id_stats.toDF("old_id", "old_held", "old_claims", "old_first_change")
    new_id_stats = id_stats.toDF("new_id", "new_held", "new_claims", "new_first_change")
    joined_df = lookup(
        lookup(requests, old_id_stats, ["old_id"]),
        new_id_stats,
        ["new_id"],
        key_source=requests,
    )
    rejection_reason = (
        F.when(F.expr("old_id IS NULL OR new_id IS NULL"), "id missing")
        .when(
            F.expr("change_id > old_first_change"), "not the first request for this id"
        )
        .when(F.expr("NOT old_held"), "unknown id")
        .when(F.expr("new_held"), "new id in use")
        .when(F.expr("new_claims > 1"), "new id requested twice")
    )
    return joined_df.select(*requests.columns, rejection_reason.alias("refusal"))


def apply_key_updates(
    schema: Sequence[TableSpec], tables: Tables, parent: str, plan_df: DataFrame
) -> dict[str, DataFrame]:
    """Apply accepted updates to the parent and all its children; ``old_id`` marks updated rows."""
    key = get_primary_key_column(schema, parent)
    key_mapping = plan_df.where("refusal IS NULL").selectExpr(
        f"old_id AS {key}", "old_id", "new_id"
    )
    return {
        name: lookup(tables[name], key_mapping, [key])
        .withColumn(key, F.coalesce("new_id", key))
        .drop("new_id")
        for name in [parent, *_get_child_tables(schema, parent)]
    }
