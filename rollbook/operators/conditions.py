"""Validation conditions for row-level violations, duplicate keys and orphaned foreign keys.

Row checks, cell audits and schema constraints report these conditions differently, but all
evaluate them here. Row-level conditions share a single scan. Key conditions are evaluated on the
key columns only, and the invalid keys are then joined back to the rows, with one join covering a
key and all the foreign keys it contains. For large tables, only the candidate rows selected by a
``BloomPrefilter`` go through these steps.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from rollbook.functions.cells import nan_as_null, column, is_floating, quote_identifier
from rollbook.functions.text import collation_key
from rollbook.operators.columns import has_columns, require_fields, source_fields
from rollbook.operators.joins import (
    KEY_ROWS,
    fits_broadcast,
    lookup,
    materialize_unless_small,
)
from rollbook.operators.sieves import BloomPrefilter, should_prefilter
from rollbook.sources.scratch import materialize


@dataclass(frozen=True)
class Condition:
    """A predicate on the given ``columns`` of a table, or on all source columns if empty."""

    columns: tuple[str, ...]

    def applies_to(self, table: DataFrame) -> bool:
        """Return whether all required columns and tables are available."""
        return has_columns(table, *self.columns)

    def fields(self, table: DataFrame) -> list[StructField]:
        """Resolve the condition's columns against the table's schema."""
        return (
            require_fields(table, *self.columns)
            if self.columns
            else source_fields(table)
        )

    def flag(self, rows: DataFrame, table: DataFrame, name: str) -> DataFrame:
        """Add the non-null boolean column ``name`` to ``rows`` (``table`` plus earlier flags)."""
        raise NotImplementedError

    def sieve(self, table: DataFrame) -> BloomPrefilter | None:
        """Return a prefilter matching all invalid rows, or None if ``flag`` needs no shuffle."""
        return None


@dataclass(frozen=True)
class RowCondition(Condition):
    """A row-level violation. ``test`` receives the fields and must never evaluate to null."""

    test: Callable[..., Column]

    def holds(self, table: DataFrame) -> Column:
        """Return a boolean column that is true for the invalid rows of ``table``."""
        return self.test(*self.fields(table))

    def flag(self, rows: DataFrame, table: DataFrame, name: str) -> DataFrame:
        return rows.withColumn(name, self.holds(table))


@dataclass(frozen=True)
class DuplicateKey(Condition):
    """Matches every row with a duplicate key. Null keys pass if ``nulls_equal`` is false.

    If ``collated`` is true, strings are compared by ``collation_key``.
    """

    nulls_equal: bool = True
    collated: bool = False

    def with_keys(
        self, rows: DataFrame, table: DataFrame
    ) -> tuple[DataFrame, list[str]]:
        """Add normalized key columns where needed, and return the rows and key column names."""
        key_cols = []
        for index, field in enumerate(self.fields(table)):
            use_collation = self.collated and isinstance(field.dataType, StringType)
            key_cols.append(
                f"_key_{index}" if use_collation or is_floating(field) else field.name
            )
            if key_cols[-1] != field.name:
                value = nan_as_null(field)
                rows = rows.withColumn(
                    key_cols[-1], collation_key(value) if use_collation else value
                )
        return rows, key_cols

    def _counted(
        self, table: DataFrame, group_cols: Sequence[str] = ()
    ) -> tuple[DataFrame, Column]:
        """Return the row count (``KEY_ROWS``) per key and a predicate that selects duplicates."""
        keyed_df, keys = self.with_keys(table, table)
        counts = keyed_df.groupBy(*group_cols, *map(quote_identifier, keys)).agg(
            F.count("*").alias(KEY_ROWS)
        )
        is_exempt = (
            F.lit(False)
            if self.nulls_equal
            else any_of(column(key).isNull() for key in keys)
        )
        return counts, (F.col(KEY_ROWS) > 1) & ~is_exempt

    def offending_keys(
        self, table: DataFrame, group_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Return the duplicate keys in each ``group_cols`` group, with their ``occurrences``."""
        counts, is_duplicate = self._counted(table, group_cols)
        return counts.where(is_duplicate).withColumnRenamed(KEY_ROWS, "occurrences")

    def sieve(self, table: DataFrame) -> BloomPrefilter:
        if self.collated:
            # Recomputing the collation key on each pass would cost more than the shuffle.
            return BloomPrefilter()
        return BloomPrefilter.of_repeats(
            table, [nan_as_null(field) for field in self.fields(table)]
        )

    def includes(self, other: Condition, table: DataFrame) -> bool:
        """Return whether ``other`` checks a foreign key column that this key uses unmodified."""
        if not isinstance(other, MissingParent):
            return False
        return other.fields(table)[0].name in self.with_keys(table, table)[1]

    def flag(
        self,
        rows: DataFrame,
        table: DataFrame,
        name: str,
        **fk_conditions: MissingParent,
    ) -> DataFrame:
        """Add the duplicate flag, plus a keyword-named flag per condition this key ``includes``."""
        counts, is_duplicate = self._counted(table)
        if fk_conditions and not all(
            fits_broadcast(fk.parent) for fk in fk_conditions.values()
        ):
            counts = materialize(counts)
        flagged_keys = counts.withColumn(name, is_duplicate)
        for fk_flag, fk_condition in fk_conditions.items():
            flagged_keys = fk_condition.flag(
                flagged_keys, counts.drop(KEY_ROWS), fk_flag
            )
        flags = [name, *fk_conditions]
        invalid_keys = materialize_unless_small(
            flagged_keys.where(any_of(map(F.col, flags)))
        )
        keyed_df, keys = self.with_keys(rows, table)
        joined_df = lookup(
            keyed_df,
            invalid_keys.drop(KEY_ROWS),
            keys,
            null_safe=True,
            key_source=invalid_keys,
        )
        flag_exprs = [F.coalesce(flag, F.lit(False)).alias(flag) for flag in flags]
        return joined_df.select(*map(quote_identifier, rows.columns), *flag_exprs)


@dataclass(frozen=True)
class MissingParent(Condition):
    """Matches rows whose foreign key is null or not found in ``parent``.

    ``key`` builds the join key from its field. ``excused`` is an optional predicate for keys
    that are exempt from the check.
    """

    parent: DataFrame | None
    parent_column: str
    key: Callable[[StructField], Column] = nan_as_null
    excused: Callable[[Column], Column] | None = None

    def applies_to(self, table: DataFrame) -> bool:
        return super().applies_to(table) and has_columns(
            self.parent, self.parent_column
        )

    def _flag_keys(
        self, keyed_df: DataFrame, source_df: DataFrame, name: str
    ) -> DataFrame:
        (field,) = require_fields(self.parent, self.parent_column)
        parent_keys = (
            self.parent.select(nan_as_null(field).alias("_key")).dropna().distinct()
        )
        joined_df = lookup(
            keyed_df,
            parent_keys.withColumn(name, F.lit(True)),
            ["_key"],
            key_source=source_df,
        )
        is_orphan = F.isnull(name)
        if self.excused is not None:
            is_orphan &= ~self.excused(F.col("_key"))
        return joined_df.withColumn(name, is_orphan)

    def offending_keys(
        self, table: DataFrame, group_cols: Sequence[str] = ()
    ) -> DataFrame:
        """Return the orphaned keys in each ``group_cols`` group, with their ``occurrences``."""
        keyed_df = table.withColumn("_key", self.key(*self.fields(table)))
        counts = keyed_df.groupBy(*group_cols, "_key").agg(
            F.count("*").alias("occurrences")
        )
        return self._flag_keys(counts, keyed_df, "_orphan").where("_orphan")

    def sieve(self, table: DataFrame) -> BloomPrefilter | None:
        if fits_broadcast(self.parent.select(quote_identifier(self.parent_column))):
            return None
        return BloomPrefilter.of(
            self.offending_keys(table).select("_key"), [self.key(*self.fields(table))]
        )

    def flag(self, rows: DataFrame, table: DataFrame, name: str) -> DataFrame:
        join_key = self.key(*self.fields(table))
        keyed_df = rows.withColumn("_key", join_key)
        source_df = table.withColumn("_key", join_key)
        return self._flag_keys(keyed_df, source_df, name).drop("_key")


def _with_flags(
    table: DataFrame, conditions_by_flag: Mapping[str, Condition]
) -> DataFrame:
    df = table
    pending = {
        n: c for n, c in conditions_by_flag.items() if not isinstance(c, DuplicateKey)
    }
    for name, key_condition in conditions_by_flag.items():
        if isinstance(key_condition, DuplicateKey):
            fk_flags = [
                flag for flag in pending if key_condition.includes(pending[flag], table)
            ]
            df = key_condition.flag(
                df, table, name, **{flag: pending.pop(flag) for flag in fk_flags}
            )
    for name, condition in pending.items():
        df = condition.flag(df, table, name)
    return df


def flag_rows(
    table: DataFrame, conditions: Iterable[Condition]
) -> tuple[DataFrame, list[Column]]:
    """Return the table with one boolean flag per condition, and the flags in the same order."""
    conditions_by_flag = {
        f"_flag_{index}": condition for index, condition in enumerate(conditions)
    }
    flags = [F.col(name) for name in conditions_by_flag]
    flagged_df, prefilter_flags = table, []
    if should_prefilter(table):
        for name, condition in conditions_by_flag.items():
            if prefilter := condition.sieve(table):
                flagged_df = prefilter.flag(flagged_df, name)
                prefilter_flags.append(name)
    if not prefilter_flags:
        return _with_flags(table, conditions_by_flag), flags
    # Every row with a duplicate key is a candidate, so counting only the candidates is exact.
    is_candidate = any_of(map(F.col, prefilter_flags))
    candidates_df = _with_flags(
        flagged_df.where(is_candidate).drop(*prefilter_flags), conditions_by_flag
    )
    remaining = {
        name: condition
        for name, condition in conditions_by_flag.items()
        if name not in prefilter_flags
    }
    return (
        candidates_df.unionByName(
            _with_flags(flagged_df.where(~is_candidate), remaining)
        ),
        flags,
    )


def any_of(flags: Iterable[Column]) -> Column:
    """Return the logical OR of the flags, or a false literal if there are none."""
    return reduce(operator.or_, flags, F.lit(False))


def explode_flags(
    rows: DataFrame, flags: Sequence[Column], labels: Sequence[Column], name: str
) -> DataFrame:
    """Return each row once per true flag, with that flag's label in column ``name``."""
    label_array = F.array(*[F.when(flag, label) for flag, label in zip(flags, labels)])
    return (
        rows.where(any_of(flags))
        .withColumn(name, F.explode(label_array))
        .where(F.isnotnull(name))
    )


def drop_invalid_rows(
    table: DataFrame, conditions: Iterable[RowCondition]
) -> DataFrame:
    """Drop rows that match any condition, skipping conditions that do not apply to the table."""
    violations = [
        condition.holds(table)
        for condition in conditions
        if condition.applies_to(table)
    ]
    return table.where(~any_of(violations))
