"""Tests that broadcast and salted joins return the same rows and that salting reduces skew."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from rollbook.operators import joins
from tests.comparing import assert_same_rows, create_df_with_line_id

LEFT_KEYS = ["a"] * 60 + [None] * 30 + ["z"] * 30 + list("bcdy")
RIGHT_KEYS = ["a"] * 25 + ["b"] * 25 + [None] * 10 + list("cx")


@pytest.fixture(params=["broadcast", "salted"])
def sides(request, spark):
    if request.param == "salted":
        request.getfixturevalue("no_broadcasts")
    return create_df_with_line_id(
        spark, LEFT_KEYS, "key string"
    ), create_df_with_line_id(spark, RIGHT_KEYS, "key string")


def _find_matching_line_ids(key, null_safe):
    return [
        line_id
        for line_id, right_key in enumerate(RIGHT_KEYS)
        if key == right_key and (null_safe or key)
    ]


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("keep_unmatched", [False, True])
def test_many_to_many_join(sides, keep_unmatched, null_safe):
    left_df = sides[0]
    right_df = sides[1].withColumnRenamed("line_id", "partner")
    joined_df = joins.join_many_to_many(
        left_df, right_df, ["key"], keep_unmatched=keep_unmatched, null_safe=null_safe
    )
    expected = [
        (line_id, key, right_line_id)
        for line_id, key in enumerate(LEFT_KEYS)
        for right_line_id in _find_matching_line_ids(key, null_safe)
        or [None] * keep_unmatched
    ]
    assert_same_rows(joined_df, expected)


@pytest.mark.parametrize("null_safe", [False, True])
def test_semi_anti_and_lookup_joins(sides, null_safe):
    left_df, right_df = sides
    match_counts = [
        (line_id, key, len(_find_matching_line_ids(key, null_safe)) or None)
        for line_id, key in enumerate(LEFT_KEYS)
    ]
    joined_df = joins.lookup(
        left_df, right_df.groupBy("key").count(), ["key"], null_safe=null_safe
    )
    assert_same_rows(joined_df, match_counts)
    matched_df = joins.semi_join(left_df, right_df, ["key"], null_safe=null_safe)
    assert_same_rows(
        matched_df, [(line_id, key) for line_id, key, count in match_counts if count]
    )
    unmatched_df = joins.anti_join(left_df, right_df, ["key"], null_safe=null_safe)
    assert_same_rows(
        unmatched_df,
        [(line_id, key) for line_id, key, count in match_counts if not count],
    )


def test_left_join_suffixes_conflicting_columns_and_matches_null_keys(sides):
    joined_df = joins.left_join_suffixed(*sides, ["KEY"], "_right")
    assert joined_df.columns == ["line_id", "key", "line_id_right"]
    assert joined_df.where("key IS NULL AND line_id_right IS NOT NULL").count() == 300


def test_lookup_view_stays_correct_after_source_table_changes(spark, sides, database):
    left_df, right_df = sides
    database.replace_all({"rows": left_df, "counts": right_df.groupBy("key").count()})
    clause = joins.build_lookup_clause(
        spark, *map(database.qualified, ["rows", "counts"]), "key"
    )
    database.define_view("both", f"SELECT line_id, key, count FROM {clause}")
    for keys, df in ((LEFT_KEYS, left_df), (RIGHT_KEYS, right_df)):
        database.replace("rows", df)
        expected = [
            (line_id, key, len(_find_matching_line_ids(key, False)) or None)
            for line_id, key in enumerate(keys)
        ]
        assert_same_rows(database.read("both"), expected)


def test_salted_join_matches_keys_of_different_types(spark, no_broadcasts):
    left_df = create_df_with_line_id(spark, [7] * 50, "key int")
    right_df = create_df_with_line_id(spark, [7], "key bigint")
    assert joins.semi_join(left_df, right_df, ["key"]).count() == 50


def test_unrepresentative_key_source_does_not_change_result(spark, sides):
    unrelated_df = create_df_with_line_id(spark, ["c"] * 99, "key string")
    assert joins.semi_join(*sides, ["key"], key_source=unrelated_df).count() == 62


def test_fits_broadcast_respects_session_threshold(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "1MB"})
    assert joins.fits_broadcast(spark.range(1000))
    assert not joins.fits_broadcast(spark.range(10**18))


@pytest.mark.parametrize("crowded_side", ["left", "right"])
def test_salting_spreads_skewed_key_across_partitions(
    spark, no_broadcasts, settings, crowded_side
):
    settings(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"}
    )
    skewed_df = spark.range(90_000).selectExpr(
        "id AS line_id", "if(id % 3 = 0, 0, id) AS key"
    )
    keys_df = spark.range(90_000).toDF("key")
    joined_df = joins.join_many_to_many(
        *((skewed_df, keys_df) if crowded_side == "left" else (keys_df, skewed_df)),
        ["key"],
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 90_000
    assert max(partition_sizes) < 2 * 90_000 / 16
