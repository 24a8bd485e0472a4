"""Equi-joins that handle skewed join keys.

The right side is broadcast if its estimated size is within
``spark.sql.autoBroadcastJoinThreshold``. Otherwise the join is salted where needed: one pass over
the key columns counts the rows in a fixed number of hash buckets, rows in skewed buckets are
salted, and matching rows on the other side are replicated for every salt value. The salt is a
hash of the row, so it is deterministic across task retries.

``keys`` are column names present on both sides. ``key_source`` is an optional DataFrame that is
cheaper to scan than the left side and has the same hot keys, such as the raw table it was cleaned
from, or just the keys with their row counts in a ``KEY_ROWS`` column. It is only used to detect
skew and cannot change the result.
"""

from __future__ import annotations

import math
import operator
import re
from collections.abc import Sequence
from functools import reduce
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.functions.cells import column, quote_identifier
from rollbook.operators.columns import (
    LINE_ID,
    has_columns,
    create_literal_df,
    rename_columns,
)
from rollbook.operators.sieves import BloomPrefilter, should_prefilter
from rollbook.session import (
    get_broadcast_threshold,
    estimate_size_in_bytes,
    get_shuffle_partitions,
)
from rollbook.sources.scratch import materialize

KEY_ROWS = "_key_rows"
KEY_BUCKETS = 8192
SALTS_PER_PARTITION = 8
MIN_SLICE_ROWS = 500

# Salt counts of skewed buckets, cached per live DataFrame and join key to avoid repeated scans.
_skew_cache: WeakKeyDictionary[DataFrame, dict[str, dict[int, int]]] = (
    WeakKeyDictionary()
)


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table's estimated size is within the session's broadcast threshold."""
    threshold = get_broadcast_threshold(table.sparkSession)
    return threshold >= 0 and estimate_size_in_bytes(table) <= threshold


def materialize_unless_small(table: DataFrame) -> DataFrame:
    """Materialize a table too large to broadcast, for cheap reuse and accurate size statistics."""
    return table if fits_broadcast(table) else materialize(table)


def _key_hash(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> str:
    """Build SQL that hashes the join key, cast to a common type so both sides hash identically."""
    quoted_keys = [quote_identifier(key) for key in keys]
    common_types = left.select(*quoted_keys).union(right.select(*quoted_keys)).dtypes
    return f"xxhash64({', '.join(f'CAST({quote_identifier(key)} AS {dtype})' for key, dtype in common_types)})"


def _bucket(key_hash: str) -> str:
    return f"pmod({key_hash}, {KEY_BUCKETS})"


def _compute_salt_counts(rows: DataFrame, key_hash: str) -> dict[int, int]:
    """Return the number of salt values for each hash bucket that exceeds the target row count."""
    cache = _skew_cache.setdefault(rows, {})
    if key_hash not in cache:
        size_expr = F.sum(KEY_ROWS) if has_columns(rows, KEY_ROWS) else F.count("*")
        bucket_sizes = dict(
            rows.groupBy(F.expr(_bucket(key_hash))).agg(size_expr).collect()
        )
        num_splits = min(
            SALTS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession),
            KEY_BUCKETS // 2,
        )
        target_size = max(sum(bucket_sizes.values()) / num_splits, MIN_SLICE_ROWS)
        cache[key_hash] = {
            b: math.ceil(size / target_size)
            for b, size in bucket_sizes.items()
            if size > target_size
        }
    return cache[key_hash]


def _add_salt(
    skewed_side: DataFrame,
    other_side: DataFrame,
    salt_counts: dict[int, int],
    key_hash: str,
    name: str,
) -> tuple[DataFrame, DataFrame]:
    """Add the salt column ``name`` to both sides, replicating ``other_side`` once per salt."""
    salt_counts_df = create_literal_df(
        skewed_side.sparkSession, salt_counts.items(), "_bucket bigint, _slices bigint"
    )

    def with_salt(rows: DataFrame, salt: Column) -> DataFrame:
        with_counts = rows.join(
            F.broadcast(salt_counts_df),
            F.expr(f"_bucket = {_bucket(key_hash)}"),
            "left",
        )
        return with_counts.withColumn(name, salt).drop("_bucket", "_slices")

    num_salts = F.coalesce("_slices", F.lit(1))
    hashable_cols = [
        name
        for name, dtype in skewed_side.dtypes
        if not re.search(r"map<|\bvariant\b", dtype)
    ]
    row_id_cols = (
        [LINE_ID]
        if has_columns(skewed_side, LINE_ID)
        else map(quote_identifier, hashable_cols)
    )
    return (
        with_salt(
            skewed_side, F.pmod(F.xxhash64(F.lit(name), *row_id_cols), num_salts)
        ),
        with_salt(other_side, F.explode(F.sequence(F.lit(0), num_salts - 1))),
    )


def _equi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str, null_safe: bool
) -> DataFrame:
    """Join on ``keys``, returning the left columns in order, then the right non-key columns."""
    right_aliases = {key: f"_right_key_{i}" for i, key in enumerate(keys)}
    equal = F.equal_null if null_safe else operator.eq
    conditions = [
        equal(column(key), column(alias)) for key, alias in right_aliases.items()
    ]
    joined = left.join(
        rename_columns(right, right_aliases), reduce(operator.and_, conditions), how
    )
    return joined.drop(*right_aliases.values())


def _join_to_unique(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    null_safe: bool,
    key_source: DataFrame | None,
) -> DataFrame:
    """Perform a many-to-one join, in which only the left side can be skewed."""
    if fits_broadcast(table):
        return _equi_join(rows, F.broadcast(table), keys, how, null_safe)
    if how != "left":
        table = table.distinct()
    key_hash = _key_hash(rows, table, keys)
    salt_counts = _compute_salt_counts(
        rows if key_source is None else key_source, key_hash
    )
    if not salt_counts:
        return _equi_join(rows, table, keys, how, null_safe)
    rows, table = _add_salt(rows, table, salt_counts, key_hash, "_slice")
    return _equi_join(rows, table, [*keys, "_slice"], how, null_safe).drop("_slice")


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    *,
    null_safe: bool = False,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Left join to a table with one row per key. Null keys match only if ``null_safe``."""
    return _join_to_unique(rows, table, keys, "left", null_safe, key_source)


def build_lookup_clause(spark: SparkSession, child: str, parent: str, key: str) -> str:
    """Build the SQL ``FROM`` clause of a ``lookup`` between two catalog tables, for use in a view.

    The two sides are aliased ``child`` and ``parent``. Any salting is based on the current key
    distribution, but the result stays correct if the data changes.
    """
    child_df = spark.table(child)
    parent_df = spark.table(parent)
    key_hash = _key_hash(child_df, parent_df, [key])
    salt_counts = (
        {} if fits_broadcast(parent_df) else _compute_salt_counts(child_df, key_hash)
    )
    if not salt_counts:
        return f"{child} AS child LEFT JOIN {parent} AS parent USING ({key})"
    map_entries = ", ".join(
        f"{bucket}L, {count}" for bucket, count in salt_counts.items()
    )
    num_salts = f"coalesce(try_element_at(map({map_entries}), {_bucket(key_hash)}), 1)"
    return f"""
        (SELECT *, pmod(xxhash64({LINE_ID}), {num_salts}) AS _slice FROM {child}) AS child
        LEFT JOIN (SELECT *, explode(sequence(0L, {num_salts} - 1)) AS _slice FROM {parent}) AS parent
        USING ({key}, _slice)"""


def semi_join(
    rows: DataFrame,
    parent: DataFrame,
    keys: Sequence[str],
    *,
    null_safe: bool = False,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Return the rows whose key exists in ``parent``. Duplicate parent keys do not add rows."""
    parent_keys = parent.select(*map(quote_identifier, keys))
    return _join_to_unique(rows, parent_keys, keys, "left_semi", null_safe, key_source)


def anti_join(
    rows: DataFrame,
    parent: DataFrame,
    keys: Sequence[str],
    *,
    null_safe: bool = False,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Return the rows that ``semi_join`` excludes, including those with an unmatched null key."""
    parent_keys = parent.select(*map(quote_identifier, keys))
    return _join_to_unique(rows, parent_keys, keys, "left_anti", null_safe, key_source)


def split_by_parent(
    rows: DataFrame, parent: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the ``semi_join`` and ``anti_join`` results, optimised for when most rows match.

    If both tables are large, the missing keys are found first and used to prefilter the joins.
    """
    prefilter = BloomPrefilter()
    parent_keys = parent.select(*map(quote_identifier, keys))
    if not fits_broadcast(parent_keys) and should_prefilter(rows):
        child_keys = rows.select(*map(quote_identifier, keys)).distinct()
        prefilter = BloomPrefilter.of(
            _equi_join(child_keys, parent_keys.distinct(), keys, "left_anti", False),
            keys,
        )
    possible_orphans, matched = prefilter.split(rows)
    return matched.union(semi_join(possible_orphans, parent, keys)), anti_join(
        possible_orphans, parent, keys
    )


def build_shared_key_filter(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> BloomPrefilter:
    """Build a Bloom prefilter for the rows on either side that may match in a selective join.

    All rows pass if the join is already cheap. Key types must be the same on both sides.
    """
    if fits_broadcast(right) or not (should_prefilter(left) or should_prefilter(right)):
        return BloomPrefilter()
    if fits_broadcast(left):
        return BloomPrefilter.of(left.select(*map(quote_identifier, keys)), keys)
    return BloomPrefilter.of_shared(left, right, keys)


def prefilter_by_keys(
    table: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Prefilter ``table`` for a join with ``rows``, keeping at least every matching row.

    If only the keys of ``rows`` are small enough to broadcast, they filter the table during the
    scan. This avoids shuffling a large table to look up a small batch.
    """
    if fits_broadcast(table) or not fits_broadcast(
        rows.select(*map(quote_identifier, keys))
    ):
        return table
    return semi_join(table, rows, keys, null_safe=True)


def join_many_to_many(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    *,
    keep_unmatched: bool = False,
    null_safe: bool = False,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Inner join, or left join if ``keep_unmatched``, handling key skew on both sides."""
    how = "left" if keep_unmatched else "inner"
    if fits_broadcast(right):
        return _equi_join(left, F.broadcast(right), keys, how, null_safe)

    key_hash = _key_hash(left, right, keys)
    left_salt_counts = _compute_salt_counts(
        left if key_source is None else key_source, key_hash
    )
    right_salt_counts = _compute_salt_counts(right, key_hash)
    salted_left = left
    salted_right = right
    salt_cols = []
    if left_salt_counts:
        salted_left, salted_right = _add_salt(
            salted_left, salted_right, left_salt_counts, key_hash, "_left_slice"
        )
        salt_cols.append("_left_slice")
    if not right_salt_counts:
        return _equi_join(
            salted_left, salted_right, [*keys, *salt_cols], how, null_safe
        ).drop(*salt_cols)

    salted_right, salted_left = _add_salt(
        salted_right, salted_left, right_salt_counts, key_hash, "_right_slice"
    )
    salt_cols.append("_right_slice")
    matched = _equi_join(
        salted_left, salted_right, [*keys, *salt_cols], "inner", null_safe
    ).drop(*salt_cols)
    if not keep_unmatched:
        return matched
    # Find unmatched rows separately: a replicated left row may match for only some of its salts.
    unmatched = anti_join(left, right, keys, null_safe=null_safe, key_source=key_source)
    return matched.unionByName(unmatched, allowMissingColumns=True)


def suffix_conflicting_columns(
    right: DataFrame, left: DataFrame, keys: Sequence[str], suffix: str
) -> DataFrame:
    """Append ``suffix`` to each non-key column of ``right`` that also exists in ``left``."""
    key_names = {key.lower() for key in keys}
    conflicts = [name for name in right.columns if has_columns(left, name)]
    return rename_columns(
        right,
        {name: name + suffix for name in conflicts if name.lower() not in key_names},
    )


def left_join_suffixed(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    suffix: str,
    *,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Perform a null-safe many-to-many left join, suffixing conflicting right column names."""
    right = suffix_conflicting_columns(right, left, keys, suffix)
    return join_many_to_many(
        left, right, keys, keep_unmatched=True, null_safe=True, key_source=key_source
    )
