"""Apply delete and key update requests to the registry, and generate integer surrogate keys.

A request has a ``change_id``, a ``kind`` of ``delete`` or ``rekey``, an id such as
``student_id`` and, for key updates, ``new_student_id``. The updated tables are written to a
different database from the source, so an interrupted job can safely be rerun.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from rollbook.operators import cascades
from rollbook.operators.columns import LINE_ID
from rollbook.operators.constraints import Tables
from rollbook.operators.duplicates import keep_first
from rollbook.operators.graphs import resolve_links
from rollbook.operators.joins import lookup
from rollbook.operators.ordering import build_surrogate_keys
from rollbook.plans.normalise import marks_table
from rollbook.plans.registry import SCHEMA
from rollbook.session import run_concurrently
from rollbook.sources.catalog import Database
from rollbook.sources.scratch import materialize


@dataclass(frozen=True)
class KeyChange:
    """The result of a job: the request ``decisions`` and the potentially affected ``tables``."""

    decisions: DataFrame
    tables: dict[str, DataFrame]


def run_deletes(
    tables: Tables, requests: DataFrame, parent: str, target: Database
) -> KeyChange:
    """Delete the requested ``parent`` rows, following the schema's cascade and restrict rules."""
    deletes_df = requests.where("kind = 'delete'")
    decisions_df = materialize(
        cascades.plan_deletes(SCHEMA, tables, parent, deletes_df)
    )
    updated_tables = cascades.apply_deletes(SCHEMA, tables, parent, decisions_df)
    return KeyChange(decisions_df, target.replace_all(updated_tables))


def get_renumbering_requests(requests: DataFrame, parent: str) -> DataFrame:
    """Return ``(change_id, old_id, new_id)`` for each key update request on ``parent``."""
    key_col = cascades.get_primary_key_column(SCHEMA, parent)
    rekeys_df = requests.where("kind = 'rekey'").select(
        "change_id", key_col, f"new_{key_col}"
    )
    return rekeys_df.toDF("change_id", "old_id", "new_id").dropna(
        "all", subset=["old_id", "new_id"]
    )


def run_renumbering(
    tables: Tables, requests: DataFrame, parent: str, target: Database
) -> KeyChange:
    """Update the requested primary keys in ``parent`` and cascade to all its child tables.

    Rejected requests are written with their reason to ``<parent>_refused_changes``. The returned
    tables match the written ones, plus an ``old_id`` column that is populated for updated rows.
    """
    rekeys_df = get_renumbering_requests(requests, parent)
    decisions_df = materialize(
        cascades.plan_key_updates(SCHEMA, tables, parent, rekeys_df)
    )
    rekeyed_tables = cascades.apply_key_updates(SCHEMA, tables, parent, decisions_df)
    steps = {name: partial(materialize, df) for name, df in rekeyed_tables.items()}
    updated_tables = run_concurrently(target.spark, steps)
    rejected = {f"{parent}_refused_changes": decisions_df.where("refusal IS NOT NULL")}
    target.replace_all(
        {name: df.drop("old_id") for name, df in updated_tables.items()} | rejected
    )
    return KeyChange(decisions_df, updated_tables)


def resolve_chains(requests: DataFrame, parent: str) -> DataFrame:
    """Resolve chained key updates to each id's ``final_id`` and the number of ``hops`` to it.

    Only the first request that changes an id is used. ``status`` is ``resolved``, or ``loop``
    if the chain leads into a cycle.
    """
    changes_df = get_renumbering_requests(requests, parent).where("old_id != new_id")
    edges_df = keep_first(changes_df, ["old_id"], "change_id").select(
        "old_id", "new_id"
    )
    return resolve_links(edges_df.toDF("source", "target")).selectExpr(
        f"source AS {cascades.get_primary_key_column(SCHEMA, parent)}",
        "final AS final_id",
        "hops",
        "if(final IS NULL, 'loop', 'resolved') AS status",
    )


def assign_integer_keys(
    performance: DataFrame, students: DataFrame, target: Database
) -> DataFrame:
    """Add the registry's integer surrogate keys to the flat marks and return ``keyed_marks``.

    The id-to-key mappings are written to ``student_keys`` and ``paper_keys``. A null id, or a
    student missing from ``students``, gets a null key.
    """

    def write_key_mapping(df: DataFrame, entity: str) -> DataFrame:
        return target.replace(
            f"{entity}_keys", build_surrogate_keys(df, f"{entity}_id", f"{entity}_key")
        )

    steps = {
        "student_id": partial(write_key_mapping, students, "student"),
        "paper_id": partial(write_key_mapping, performance, "paper"),
    }
    marks_df = marks_table(performance)
    for natural_key, mapping_df in run_concurrently(target.spark, steps).items():
        marks_df = lookup(marks_df, mapping_df, [natural_key], key_source=performance)
    keyed_df = marks_df.select(LINE_ID, "student_key", "paper_key", "mark", "hours")
    return target.replace("keyed_marks", keyed_df)
