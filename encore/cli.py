"""Command-line interface. See `python -m encore --help`."""

from __future__ import annotations

import argparse
import json
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from pathlib import Path

from pyspark.sql import SparkSession

from encore.errors import InputError
from encore.plans.loading import load_sources
from encore.plans.propensity import (
    check_drift,
    score_with_stored_model,
    train_and_score,
)
from encore.queries import by_name
from encore.session import start_session
from encore.settings import DEFAULT_SETTINGS, QUICK_SETTINGS, Settings
from encore.sources.folder import SourceFolder
from encore.sources.quarantine import Quarantine
from encore.storage.locations import Location


def _read_settings(path: Path) -> Settings:
    try:
        return Settings.from_dict(json.loads(path.read_text()))
    except (OSError, json.JSONDecodeError) as error:
        raise InputError(f"cannot read settings from {path}: {error}") from error


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build features, train the ensemble and write a score for every request."""
    settings = _read_settings(args.settings) if args.settings else DEFAULT_SETTINGS
    if args.quick:
        settings = replace(settings, boosting=QUICK_SETTINGS.boosting)
    result = train_and_score(spark, args.input, args.output, settings, args.single_file)
    print(json.dumps({"submission": result.submission.path, **result.report}, indent=2))


def _score(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score the input's requests with the model that an earlier run left in the output folder."""
    print(
        score_with_stored_model(
            spark, args.input, args.output, args.single_file, args.fresh
        )
    )


def _report_drift(spark: SparkSession, args: argparse.Namespace) -> None:
    """Say how far each feature of the input has moved since the stored model was trained."""
    report = check_drift(spark, args.input, args.output)
    rows = report.orderBy(report.distance.desc(), "feature").collect()
    print(json.dumps([row.asDict() for row in rows], indent=2))


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store the CSV sources as cleaned tables, which can then serve as an input folder."""
    output = Location(spark, args.output)
    quarantine = Quarantine(output / "quarantine", args.max_bad_records)
    tables = load_sources(
        SourceFolder(spark, args.input, args.single_line, quarantine), output
    )
    quarantine_counts = quarantine.counts()
    for name, df in tables.items():
        print(f"{name}: {df.count()} rows, {quarantine_counts.get(name, 0)} set aside")


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write a named query's result as Parquet to a folder that does not exist yet."""
    by_name()[args.name](spark, args.input).write.parquet(args.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="encore", description="Score patrons on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, action: Callable) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        command.set_defaults(action=action)
        return command

    run = add_command("run", _run)
    score = add_command("score", _score)
    drift = add_command("drift", _report_drift)
    load = add_command("load", _load)
    query = add_command("query", _run_query)
    query.add_argument(
        "name", choices=sorted(by_name()), metavar="name", help="%(choices)s"
    )
    for command in (run, score, drift, load, query):
        command.add_argument("input", help="folder with the source tables")
        command.add_argument("output", help="folder for the results")
    run.add_argument(
        "--settings", type=Path, help="JSON file with settings to override"
    )
    run.add_argument("--quick", action="store_true", help="boost on the short schedule")
    score.add_argument(
        "--fresh", action="store_true", help="build features from the input"
    )
    load.add_argument(
        "--single-line",
        nargs="+",
        default=(),
        help="sources with no line break in any cell",
    )
    load.add_argument(
        "--max-bad-records",
        type=int,
        default=0,
        help="malformed records that a source may have",
    )
    for command in (run, score):
        command.add_argument(
            "--single-file", action="store_true", help="write one CSV file"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    try:
        args.action(start_session(), args)
    except InputError as error:
        print(f"encore: {error}", file=sys.stderr)
        return 2
    return 0
