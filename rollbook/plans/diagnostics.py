"""Diagnostics for cleaning the raw marks: which rows are dropped, why, and where joins fan out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollbook.functions.text import strip
from rollbook.operators import audits
from rollbook.operators.checks import not_null
from rollbook.operators.columns import LINE_ID, nans_to_nulls
from rollbook.operators.conditions import any_of
from rollbook.operators.duplicates import keep_first, find_duplicate_keys
from rollbook.operators.joins import lookup
from rollbook.plans.quarantine import (
    clean_departments,
    clean_students,
    measure_checks,
    filter_valid_marks,
)
from rollbook.plans.records import MEASURES, STUDENT_PAPER_KEY

STUDENT = "student_id"

# Maps each stage from raw marks to fact table to the SQL for a student's row count after it.
FUNNEL_STAGES = {
    "raw": "raw_rows",
    "marks in range": "in_range_rows",
    "hours not negative": "valid_rows",
    "first per pair": "valid_pairs",
    "known student": "if(counseling_rows > 0, valid_pairs, 0)",
    "joined": "valid_pairs * counseling_rows",
}


def _invalid_measure_flags(performance: DataFrame) -> list[Column]:
    """Return the quarantine check failure flags for marks and hours, in that order."""
    return [check.condition.holds(performance) for check in measure_checks()]


def _count_complete_rows_per_student(students: DataFrame) -> DataFrame:
    return (
        clean_students(students)
        .groupBy(STUDENT)
        .agg(F.count("*").alias("counseling_rows"))
    )


def _summarise_students(students: DataFrame) -> DataFrame:
    """Return, per student, whether any row is ``complete`` and the first row's ``admission``."""
    return students.groupBy(STUDENT).agg(
        F.bool_or(~not_null().condition.holds(students)).alias("complete"),
        F.min_by("department_admission", LINE_ID).alias("admission"),
    )


def cleaning_funnel(performance: DataFrame, students: DataFrame) -> DataFrame:
    """Count rows and students after each of the ``FUNNEL_STAGES``, scanning each input once."""
    invalid_marks, invalid_hours = _invalid_measure_flags(performance)
    pairs_df = performance.groupBy(*STUDENT_PAPER_KEY).agg(
        F.count("*").alias("raw_rows"),
        F.count_if(~invalid_marks).alias("in_range_rows"),
        F.count_if(~invalid_marks & ~invalid_hours).alias("valid_rows"),
    )
    per_student_df = pairs_df.groupBy(STUDENT).agg(
        *[
            F.sum(name).alias(name)
            for name in ("raw_rows", "in_range_rows", "valid_rows")
        ],
        F.count_if(F.col("valid_rows") > 0).alias("valid_pairs"),
    )
    stages, prev_total = [], None
    for stage_no, (stage, count_sql) in enumerate(FUNNEL_STAGES.items()):
        total = F.expr(f"coalesce(sum({count_sql}), 0)")
        stages.append(
            F.struct(
                F.lit(stage_no).alias("stage_no"),
                F.lit(stage).alias("stage"),
                total.alias("row_count"),
                (total - (total if prev_total is None else prev_total)).alias(
                    "row_change"
                ),
                F.expr(f"count({STUDENT}) FILTER (WHERE {count_sql} > 0)").alias(
                    "students"
                ),
            )
        )
        prev_total = total
    counts_df = per_student_df.join(
        _count_complete_rows_per_student(students), STUDENT, "left"
    )
    return counts_df.agg(F.array(*stages).alias("stages")).select(F.inline("stages"))


def rule_set_disagreement(performance: DataFrame, students: DataFrame) -> DataFrame:
    """Return rows ``kept_by`` quarantine or audit but not both, with the rejection ``cause``."""
    valid_df = filter_valid_marks(performance)
    first_lines_df = find_duplicate_keys(
        valid_df, STUDENT_PAPER_KEY, F.min(LINE_ID).alias("first_line_id")
    ).drop("occurrences")
    joined_df = lookup(valid_df, first_lines_df, STUDENT_PAPER_KEY, null_safe=True)
    joined_df = lookup(
        joined_df,
        _count_complete_rows_per_student(students),
        [STUDENT],
        key_source=performance,
    )

    is_duplicate = F.col(LINE_ID) > F.col("first_line_id")
    is_orphan = F.isnull("counseling_rows")
    is_incomplete = audits.incomplete_row().condition.holds(valid_df)
    is_fractional = audits.whole_and_not_negative("effort_hours").condition.holds(
        valid_df
    )
    causes_df = joined_df.withColumns(
        {
            "quarantine": F.when(is_duplicate, "repeated pair").when(
                is_orphan, "unknown student"
            ),
            "audit": F.when(is_incomplete, "missing value").when(
                is_fractional, "hours not whole"
            ),
        }
    )
    return causes_df.where("isnull(quarantine) != isnull(audit)").selectExpr(
        LINE_ID,
        *STUDENT_PAPER_KEY,
        "if(quarantine IS NULL, 'quarantine', 'audit') AS kept_by",
        "coalesce(quarantine, audit) AS cause",
    )


def orphan_causes(performance: DataFrame, students: DataFrame) -> DataFrame:
    """Return each student id in the marks that has no complete counseling row, with the ``cause``.

    The cause is ``incomplete student``, ``spelling`` or ``unknown``. ``spelling`` means the id
    differs from a complete row's id (``suggested_id``) only in case or surrounding whitespace.
    """
    by_student = performance.where(F.isnotnull(STUDENT)).groupBy(STUDENT)
    ids_df = by_student.agg(
        F.count("*").alias("mark_rows"), F.min(LINE_ID).alias("first_line_id")
    )
    orphans_df = ids_df.join(_summarise_students(students), STUDENT, "left").where(
        "complete IS NOT TRUE"
    )

    normalised_id = F.upper(strip(F.col(STUDENT))).alias("tidy_id")
    known_ids_df = clean_students(students).select(
        LINE_ID, normalised_id, F.col(STUDENT).alias("known_id")
    )
    id_lookup_df = keep_first(known_ids_df, ["tidy_id"]).drop(LINE_ID)
    joined_df = orphans_df.select("*", normalised_id).join(
        id_lookup_df, "tidy_id", "left"
    )
    cause = (
        F.when(F.isnotnull("complete"), "incomplete student")
        .when(F.isnotnull("known_id"), "spelling")
        .otherwise("unknown")
    )
    suggested_id = F.when(cause == "spelling", F.col("known_id")).alias("suggested_id")
    return joined_df.select(*ids_df.columns, cause.alias("cause"), suggested_id)


def join_fanout(
    performance: DataFrame, students: DataFrame, departments: DataFrame
) -> DataFrame:
    """Find students with a fan-out ``factor`` above 1, without running the fact table joins."""
    department_counts_df = (
        clean_departments(departments).groupBy("department_id").count()
    )
    admission_lookup_df = department_counts_df.toDF("department_admission", "names")
    weighted_df = lookup(
        clean_students(students), admission_lookup_df, ["department_admission"]
    )
    factors_df = weighted_df.groupBy(STUDENT).agg(
        F.count("*").alias("counseling_rows"),
        F.expr("sum(coalesce(names, 1))").alias("factor"),
    )
    pairs_df = filter_valid_marks(performance).select(*STUDENT_PAPER_KEY).distinct()
    mark_counts_df = pairs_df.groupBy(STUDENT).agg(F.count("*").alias("clean_rows"))
    fanout_df = mark_counts_df.join(factors_df.where("factor > 1"), STUDENT)
    return fanout_df.withColumn("surplus_rows", F.expr("clean_rows * (factor - 1)"))


def duplicate_pair_conflicts(performance: DataFrame) -> DataFrame:
    """Classify each duplicate pair as a ``copy`` or ``conflict``, with the row cleaning keeps."""
    versions_df = (
        nans_to_nulls(performance)
        .groupBy(*STUDENT_PAPER_KEY, *MEASURES)
        .agg(F.count("*").alias("copies"), F.min(LINE_ID).alias(LINE_ID))
    )
    is_valid = ~any_of(_invalid_measure_flags(versions_df))
    valid_mark = F.when(is_valid, F.col("marks"))
    pairs_df = versions_df.groupBy(*STUDENT_PAPER_KEY).agg(
        F.min(LINE_ID).alias("first_line_id"),
        F.sum("copies").alias("row_count"),
        F.count("*").alias("versions"),
        F.when(F.count("*") == 1, "copy").otherwise("conflict").alias("kind"),
        F.sum(F.when(is_valid, F.col("copies")).otherwise(0)).alias("valid_rows"),
        F.min(F.when(is_valid, F.col(LINE_ID))).alias("first_valid_line_id"),
        (F.max(valid_mark) - F.min(valid_mark)).alias("mark_spread"),
    )
    return pairs_df.where("row_count > 1").select(
        "first_line_id", *STUDENT_PAPER_KEY, *pairs_df.columns[3:]
    )


def exception_rates_by_department(
    performance: DataFrame, students: DataFrame
) -> DataFrame:
    """Count failures per quarantine check, by the admission department in a student's first row.

    Marks with no department are grouped under ``(none)``. Counts are pre-aggregated per pair and
    per student, so both sides of the join have one row per student.
    """
    invalid_marks, invalid_hours = _invalid_measure_flags(performance)
    pairs_df = performance.groupBy(*STUDENT_PAPER_KEY).agg(
        F.count("*").alias("mark_rows"),
        F.count_if(invalid_marks).alias("bad_marks"),
        F.count_if(invalid_hours).alias("bad_hours"),
        F.expr("if(count(*) > 1, count(*), 0)").alias("repeated_rows"),
        F.count_if(invalid_marks | invalid_hours).alias("bad_rows"),
    )
    sum_exprs = [
        F.sum(name).alias(name)
        for name in pairs_df.drop(*STUDENT_PAPER_KEY, "bad_rows").columns
    ]
    failure_count = F.sum(F.greatest("repeated_rows", "bad_rows")).alias("failing_rows")
    per_student_df = pairs_df.groupBy(STUDENT).agg(*sum_exprs, failure_count)
    per_department_df = (
        per_student_df.join(_summarise_students(students), STUDENT, "left")
        .groupBy(F.coalesce("admission", F.lit("(none)")).alias("department_id"))
        .agg(
            *sum_exprs,
            F.expr("sum(if(complete, 0, mark_rows))").alias("orphan_rows"),
            F.expr("sum(if(complete, failing_rows, mark_rows))").alias("failing_rows"),
        )
    )
    return per_department_df.withColumn(
        "failing_share", F.expr("failing_rows / mark_rows")
    )
