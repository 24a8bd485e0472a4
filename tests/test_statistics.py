"""Test statistics, samples and sketches against NumPy or exact counts."""

from __future__ import annotations

from collections import Counter
from math import inf, nan

import numpy as np
import pytest

from rollbook.operators import sketches, statistics
from rollbook.queries import analysis, diagnostics
from rollbook.queries.shared_sql import MARKS_CTES
from tests.comparing import (
    assert_same_rows,
    connect_duckdb,
    create_df_with_line_id,
    collect_sorted_rows,
)

DATA_FIXTURES = ["larger_data", "awkward_data", "empty_data"]


def _compute_summary_stats(values) -> tuple:
    stddev = float(np.std(values, ddof=1)) if len(values) > 1 else None
    quartiles = map(float, np.quantile(values, [0, 0.25, 0.5, 0.75, 1]))
    return (len(values), float(np.mean(values)), stddev, *quartiles)


def _run_sql(folder: str, query: str) -> list[tuple]:
    with connect_duckdb(folder) as connection:
        return connection.sql(query).fetchall()


def test_quartiles_interpolate_and_ignore_non_finite_values(spark):
    df = create_df_with_line_id(spark, [1.0, 2.0, 3.0, 4.0, None, nan, inf], "x double")
    (row,) = statistics.describe(df, ["x"]).collect()
    assert (row.value_count, row.mean, row.p25, row.p50, row.p75) == (
        4,
        2.5,
        1.75,
        2.5,
        3.25,
    )


@pytest.mark.parametrize("values_per_task", [10**6, 100])
def test_describe_is_exact_regardless_of_partitioning(
    spark, monkeypatch, values_per_task
):
    monkeypatch.setattr(statistics, "VALUES_PER_TASK", values_per_task)
    rng = np.random.default_rng(0)
    groups = {
        "continuous": rng.normal(size=901),
        None: 1e6 + rng.random(200),
        "mostly one value": [5.0] * 300 + [1.0, 9.0],
        "single": [7.0],
    }
    rows = [(key, float(x)) for key, values in groups.items() for x in values] + [
        ("none", nan)
    ]
    stats_df = statistics.describe(
        create_df_with_line_id(spark, rows, "key string, x double"), ["x"], ["key"]
    )
    expected = [
        (key, "x", *_compute_summary_stats(values)) for key, values in groups.items()
    ]
    assert_same_rows(stats_df, [*expected, ("none", "x", 0, *[None] * 7)])


def test_grid_cells_include_lower_bounds(spark):
    df = create_df_with_line_id(
        spark, [(0.5, 9.9), (0.9, 0.0), (1.0, 10.0), (inf, 1.0)], "x double, y double"
    )
    assert collect_sorted_rows(statistics.grid_counts(df, "x", "y", 0.5, 10)) == [
        (0.5, 0, 2),
        (1.0, 10, 1),
    ]


def test_sample_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(5000)
    sample = collect_sorted_rows(statistics.uniform_sample(df, ["id"], 100))
    assert len(set(sample)) == 100
    assert sample == collect_sorted_rows(
        statistics.uniform_sample(df.repartition(7), ["id"], 100)
    )
    assert sample != collect_sorted_rows(
        statistics.uniform_sample(df, ["id"], 100, seed=1)
    )


@pytest.mark.parametrize("data", DATA_FIXTURES)
def test_scatter_sample_matches_fact_table_distribution(request, spark, data):
    folder = request.getfixturevalue(data)
    points_sql = f"WITH {MARKS_CTES} SELECT line_id, student_line_id, effort_hours, marks FROM fact"
    fact_rows = _run_sql(folder, points_sql)
    sample = collect_sorted_rows(analysis.scatter_sample(spark, folder))
    assert len(set(sample)) == min(2000, len(fact_rows)) and set(sample) <= set(
        fact_rows
    )
    for sample_values, population in zip(
        map(np.sort, zip(*sample)), map(np.sort, zip(*fact_rows))
    ):
        cdfs = [
            np.searchsorted(values, population, "right") / len(values)
            for values in (sample_values, population)
        ]
        assert np.abs(cdfs[0] - cdfs[1]).max() < 0.06


@pytest.mark.parametrize("data", DATA_FIXTURES)
def test_approx_quartiles_are_within_one_percent_rank_error(request, spark, data):
    folder = request.getfixturevalue(data)
    groups = _run_sql(
        folder,
        f"""WITH {MARKS_CTES} SELECT department_admission, list(marks), list(effort_hours)
            FROM fact WHERE isfinite(effort_hours) GROUP BY ALL""",
    )
    exact = {
        (key, name): np.array(values)
        for key, *columns in groups
        for name, values in zip(("marks", "effort_hours"), columns)
    }
    estimated = {
        row[:2]: row for row in analysis.describe_approx(spark, folder).collect()
    }
    assert estimated.keys() == exact.keys()
    for key, row in estimated.items():
        values = exact[key]
        assert row.value_count == len(values)
        assert (row.minimum, row.maximum) == (min(values), max(values))
        for name, probability in statistics.QUARTILES.items():
            assert row[name] in values
            assert (values < row[name]).sum() <= (probability + 0.01) * len(values) + 1
            assert (values <= row[name]).sum() >= (probability - 0.01) * len(values) - 1


@pytest.mark.parametrize("data", DATA_FIXTURES)
def test_approx_distinct_key_counts_are_within_five_percent(request, spark, data):
    folder = request.getfixturevalue(data)
    estimates = {
        r[0]: r[1:] for r in diagnostics.key_uniqueness_approx(spark, folder).collect()
    }
    for table_name, key_columns in diagnostics.EXPECTED_UNIQUE_KEYS.items():
        keys = _run_sql(folder, f"SELECT {', '.join(key_columns)} FROM {table_name}")
        non_null_keys = [key for key in keys if None not in key]
        expected_distinct = pytest.approx(len(set(non_null_keys)), rel=0.05, abs=2)
        assert estimates[table_name] == (
            len(keys),
            len(keys) - len(non_null_keys),
            expected_distinct,
        )


def _assert_frequent_items(frequent_items, values) -> None:
    counts = Counter(value for value in values if value is not None)
    total = len(values)
    reported = {row.key_value: row for row in frequent_items}
    assert {
        value for value, count in counts.items() if count >= total / 100
    } <= reported.keys()
    for value, row in reported.items():
        assert counts[value] >= total / 200 and row.total_rows == total
        assert abs(row.estimated_rows - counts[value]) <= total / 200


@pytest.mark.parametrize("data", DATA_FIXTURES)
def test_reports_all_frequent_keys_and_no_rare_keys(request, spark, data):
    folder = request.getfixturevalue(data)
    frequent_items = diagnostics.frequent_keys_approx(spark, folder).collect()
    for column in ("student_id", "paper_id"):
        values = [
            value
            for (value,) in _run_sql(
                folder, f"SELECT {column} FROM student_performance"
            )
        ]
        _assert_frequent_items(
            [row for row in frequent_items if row.column_name == column], values
        )


def test_detects_value_at_frequency_threshold_among_many_rare_values(spark):
    key_expr = "CASE WHEN id % 100 = 0 THEN -1 WHEN id % 201 = 1 THEN -2 WHEN id % 3 > 0 THEN id END"
    df = spark.range(0, 200_000, 1, 13).selectExpr(f"string({key_expr}) AS key")
    frequent_items = sketches.frequent_values(df, "key").collect()
    _assert_frequent_items(frequent_items, df.toArrow()["key"].to_pylist())


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    key_filter = sketches.KeyFilter.of(spark.range(0, 100_000, 2), "id")
    absent_df = key_filter.surely_absent(
        spark.range(100_000).selectExpr("int(id)"), "id"
    )
    false_negatives, absent_count = absent_df.selectExpr(
        "count_if(id % 2 = 0)", "count(*)"
    ).first()
    assert false_negatives == 0 and absent_count > 0.999 * 50_000
    assert key_filter.table.count() * 8 * sketches.WORDS_PER_BLOCK < 3 * 50_000


@pytest.mark.parametrize("data", DATA_FIXTURES)
def test_orphan_screen_reports_only_true_orphans(request, spark, data):
    folder = request.getfixturevalue(data)
    orphans = _run_sql(
        folder,
        """SELECT student_id, count(*), min(line_id) FROM reg_marks
           ANTI JOIN reg_students USING (student_id) WHERE student_id IS NOT NULL GROUP BY ALL""",
    )
    detected = collect_sorted_rows(diagnostics.orphan_screen_approx(spark, folder))
    assert set(detected) <= set(orphans) and len(detected) >= len(orphans) - max(
        1, len(orphans) / 20
    )


def test_empty_key_filter_reports_all_keys_absent(spark):
    empty_filter = sketches.KeyFilter.of(spark.range(0), "id")
    assert empty_filter.surely_absent(spark.range(9), "id").count() == 9
