"""Command-line interface. Run with ``python -m rollbook <job> ...`` or via ``spark-submit``."""

from __future__ import annotations

import argparse
import logging
import os
from collections.abc import Iterable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rollbook.functions.dates import ANY_FORMAT, ISO, MONTH_FIRST
from rollbook.operators.columns import MissingColumnError
from rollbook.operators.ordering import LineIdError
from rollbook.plans import (
    analysis,
    audit,
    ingest,
    loading,
    normalise,
    quarantine,
    sql_registry,
    student_files,
)
from rollbook.plans.records import DATASETS, FILE_NAMES
from rollbook.plans.registry import TABLE_NAMES
from rollbook.session import build_session
from rollbook.sources.catalog import Database
from rollbook.sources.inputs import MissingInputError
from rollbook.sources.jdbc import SqlDatabase

SOURCE_HELP = "a CSV file or folder, a path ending in .parquet, or table:NAME"
CATALOG_HELP = "a database in Spark's catalog"
DATABASE_HELP = f"{CATALOG_HELP}, or the JDBC URL of an SQL database"


def _show(df: DataFrame) -> None:
    df.show(20, truncate=False)


def _get_jdbc_credentials() -> dict[str, str]:
    """Read JDBC credentials from the environment to avoid exposing them on the command line."""
    env_vars = {"user": "ROLLBOOK_JDBC_USER", "password": "ROLLBOOK_JDBC_PASSWORD"}
    return {
        key: os.environ[name] for key, name in env_vars.items() if name in os.environ
    }


def _resolve_database(
    spark: SparkSession, args: argparse.Namespace
) -> str | SqlDatabase:
    is_url = args.database.startswith("jdbc:")
    return (
        SqlDatabase(spark, args.database, _get_jdbc_credentials())
        if is_url
        else args.database
    )


def _resolve_flat_sources(args: argparse.Namespace) -> dict[str, str | None]:
    defaults = {
        name: args.input and f"{args.input}/{file}" for name, file in FILE_NAMES.items()
    }
    return {name: getattr(args, name) or defaults[name] for name in DATASETS}


def _run_quarantine(spark: SparkSession, args: argparse.Namespace) -> None:
    result = quarantine.run_quarantine(
        spark,
        _resolve_flat_sources(args),
        args.output,
        args.database,
        schemas=dict(args.schema),
        keep_order=not args.any_order,
        single_file=args.single_file,
        publish_to=args.publish_to
        and SqlDatabase(spark, args.publish_to, _get_jdbc_credentials()),
        department_key=args.department_key,
        strict=args.strict,
        single_match=args.single_match,
    )
    if args.status:
        _show(result.rules.status())


def _run_normalise(spark: SparkSession, args: argparse.Namespace) -> None:
    result = normalise.run_normaliser(
        spark,
        _resolve_flat_sources(args),
        _resolve_database(spark, args),
        schemas=dict(args.schema),
        audit_folder=args.audit_output,
        date_pattern=args.date_pattern,
        founding_years=args.founding_years,
    )
    if result:
        _show(result.summary)


def _run_audit(spark: SparkSession, args: argparse.Namespace) -> None:
    database = _resolve_database(spark, args)
    if isinstance(database, str) and not any(
        map(Database(spark, database).has, audit.AUDITED)
    ):
        normalise.reopen(Database(spark, database))
    write_options = {"keep_order": not args.any_order, "single_file": args.single_file}
    _show(audit.run_audit(spark, database, args.output, **write_options).summary)


def _run_load(spark: SparkSession, args: argparse.Namespace) -> None:
    sources = {name: getattr(args, name) for name in TABLE_NAMES}
    database = _resolve_database(spark, args)
    if isinstance(database, SqlDatabase):
        loader = partial(sql_registry.run_keyed_load, strict=not args.keep_going)
    else:
        loader = (
            loading.run_load_with_rejects
            if args.keep_going
            else loading.run_strict_load
        )
    result = loader(
        spark, sources, database, date_pattern=args.date_pattern, collated=args.collated
    )
    _show(result.integrity)
    if isinstance(result, loading.LenientLoad):
        _show(
            result.rejects.groupBy("table_name", "reason")
            .count()
            .orderBy("table_name", "reason")
        )
        return
    _show(result.counts)
    if not result.accepted:
        raise SystemExit("nothing was loaded: the inputs have bad rows")


def _run_analyse(spark: SparkSession, args: argparse.Namespace) -> None:
    result = analysis.run_analysis(
        spark, args.fact, args.output, candidates=args.students, hours=args.hours
    )
    _show(result.statistics)
    _show(result.predictions)


def _run_stage(spark: SparkSession, args: argparse.Namespace) -> None:
    log_df = ingest.stage_uploads(spark.read.parquet(args.uploads), args.database)
    _show(
        log_df.groupBy("dataset", "status")
        .sum("rows_stored")
        .orderBy("status", "dataset")
    )


def _run_load_students(spark: SparkSession, args: argparse.Namespace) -> None:
    student_files.load_student_files(spark.read.parquet(args.uploads), args.database)


def _add_source_args(
    parser: argparse.ArgumentParser, names: Iterable[str], required: bool
) -> None:
    for name in names:
        option = f"--{name.replace('_', '-')}"
        parser.add_argument(
            option, metavar="SOURCE", required=required, help=SOURCE_HELP
        )


def _add_flat_source_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--input", help="a folder with the four CSV files under their usual names"
    )
    _add_source_args(parser, DATASETS, required=False)
    parser.add_argument(
        "--schema",
        nargs=2,
        action="append",
        default=[],
        metavar=("DATASET", "COLUMNS"),
        help="column types, such as: performance 'Marks double, Effort_Hours int'",
    )


def _add_date_pattern_arg(parser: argparse.ArgumentParser, default: str) -> None:
    parser.add_argument(
        "--date-pattern",
        type=lambda pattern: None if pattern == "guess" else pattern,
        default=default,
        help="a Spark date pattern (default %(default)s), 'guess' to go by a column's first value,"
        f" or '{ANY_FORMAT}' to read each value in whichever common form it has",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rollbook", description="Jobs for university records."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_job(
        name: str,
        handler,
        description: str,
        db_help: str | None,
        *,
        output: bool = False,
    ):
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(run=handler)
        if db_help:
            subparser.add_argument("--database", required=True, help=db_help)
        if output:
            subparser.add_argument(
                "--output", required=True, help="the folder for the CSV outputs"
            )
        return subparser

    def add_flag(subparser: argparse.ArgumentParser, name: str, help_text: str) -> None:
        subparser.add_argument(name, action="store_true", help=help_text)

    def add_output_flags(subparser: argparse.ArgumentParser) -> None:
        add_flag(
            subparser,
            "--any-order",
            "save the sort that puts the large CSV in input order",
        )
        add_flag(
            subparser, "--single-file", "write each report as one file, from one task"
        )

    description = "report bad rows and build the fact table"
    subparser = add_job(
        "quarantine", _run_quarantine, description, CATALOG_HELP, output=True
    )
    _add_flat_source_args(subparser)
    subparser.add_argument(
        "--department-key", default="Department_ID", help="the students' department"
    )
    add_flag(
        subparser,
        "--single-match",
        "do not let repeated students or departments multiply rows",
    )
    add_flag(subparser, "--strict", "stop at a mark or hours value that is no number")
    add_output_flags(subparser)
    subparser.add_argument(
        "--publish-to", metavar="URL", help="a JDBC database for the fact table too"
    )
    add_flag(
        subparser, "--status", "also count and show the offending rows of each check"
    )

    description = "split the flat files into entity tables and views"
    subparser = add_job("normalise", _run_normalise, description, DATABASE_HELP)
    _add_flat_source_args(subparser)
    _add_date_pattern_arg(subparser, MONTH_FIRST)
    add_flag(
        subparser,
        "--founding-years",
        "accept a bare year as a department's founding date",
    )
    subparser.add_argument(
        "--audit-output", help="also audit the views, writing to this folder"
    )

    description = "list findings by row and store cleaned marks"
    add_output_flags(
        add_job("audit", _run_audit, description, DATABASE_HELP, output=True)
    )

    description = "validate six normalised inputs and load the registry"
    subparser = add_job("load", _run_load, description, DATABASE_HELP)
    _add_source_args(subparser, TABLE_NAMES, required=True)
    _add_date_pattern_arg(subparser, ISO)
    add_flag(
        subparser,
        "--keep-going",
        "set bad rows aside instead of refusing the whole load",
    )
    add_flag(
        subparser,
        "--collated",
        "let names that differ only in case or accents count as equal",
    )

    description = "describe the fact table and predict marks"
    subparser = add_job("analyse", _run_analyse, description, None, output=True)
    _add_source_args(subparser, ["fact"], required=True)
    subparser.add_argument(
        "--students", nargs="+", metavar="ID", help="whom to predict (default all)"
    )
    subparser.add_argument(
        "--hours", type=float, default=analysis.TARGET_HOURS, help="hours of effort"
    )

    for name, handler, description in (
        (
            "stage",
            _run_stage,
            "stage uploaded CSV files into one raw table per dataset",
        ),
        (
            "load-students",
            _run_load_students,
            "load uploaded student files, whatever their date form",
        ),
    ):
        subparser = add_job(name, handler, description, CATALOG_HELP)
        subparser.add_argument(
            "--uploads", required=True, help="a Parquet table with one row per file"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("rollbook").setLevel(logging.INFO)
    try:
        args.run(build_session(), args)
    except (LineIdError, MissingInputError, MissingColumnError) as error:
        raise SystemExit(f"error: {error}") from error
