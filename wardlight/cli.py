"""The command line: load a release, check and report on a warehouse, and run ready-made jobs."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from typing import get_args

from pyspark.sql import DataFrame, SparkSession

from wardlight.analytics import (
    distributions,
    identity,
    index,
    peers,
    reporting,
    variation,
)
from wardlight.jobs import analytics, build, files, loads, merges, quality, reports
from wardlight.model.geography import build_census_geography
from wardlight.plans.conform import MissingColumnsError
from wardlight.plans.incremental import merge_release
from wardlight.plans.landing import land_extracts
from wardlight.plans.recovery import replay_rejects
from wardlight.plans.refresh import read_csv_extracts, refresh_from_csv
from wardlight.plans.release import Release
from wardlight.quality.constraints import violations
from wardlight.quality.profiling import profile_columns
from wardlight.reports.publishing import ALL_REPORTS, publish_reports
from wardlight.reports.slicers import Slicers
from wardlight.session import get_session
from wardlight.sources.csv_files import AmbiguousHeaderError
from wardlight.sources.csv_records import MalformedCsvError
from wardlight.sources.database import (
    SETTINGS_PREFIX,
    Database,
    create_schema,
    load_database,
)
from wardlight.sources.scratch import checkpoint
from wardlight.sources.warehouse_store import open_warehouse

# These set a hospital against all others, so hospital slicers may only choose among their rows.
_NATIONAL_ANALYTICS = (
    distributions.measure_percentile_ranks,
    identity.hospital_site_groups,
    index.direction_adjusted_index,
    index.mix_adjusted_composite,
    peers.hospital_peer_groups,
    peers.similar_hospitals,
)
_ANALYTICS = (
    *_NATIONAL_ANALYTICS,
    distributions.approx_score_quantiles,
    distributions.measure_benchmarks,
    index.measure_correlations,
    reporting.latest_score_change,
    reporting.reporting_coverage,
    reporting.reporting_gaps,
    variation.geographic_variation,
)
REPORTS = {report.__name__: report for report in (*ALL_REPORTS, *_ANALYTICS)}
JOBS = {
    name: job
    for module in (analytics, build, files, loads, merges, quality, reports)
    for name, job in inspect.getmembers(module, inspect.isfunction)
    if job.__module__ == module.__name__ and not name.startswith("_")
}

_INPUT_ERRORS = (
    FileNotFoundError,
    AmbiguousHeaderError,
    MalformedCsvError,
    MissingColumnsError,
)

# A command returns a message if it failed; it becomes the process's error output and exit status.
Command = Callable[[SparkSession, argparse.Namespace], str | None]


def _refresh(spark: SparkSession, args: argparse.Namespace) -> str | None:
    """Replace the warehouse from a folder of the five CSV extracts."""
    report = refresh_from_csv(
        spark, args.input, args.rejects, args.warehouse, strict=args.strict
    )
    if not report.published:
        return f"Nothing was published; see {args.rejects}/violations"
    return None


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a folder of the five CSV extracts into the warehouse, and keep its other rows."""
    release = Release.of_extracts(
        read_csv_extracts(spark, args.input), build_census_geography(spark)
    )
    merge_release(release, args.rejects, args.warehouse)


def _replay_rejects(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load the rejected facts that the warehouse's hospitals and measures now allow."""
    replay_rejects(spark, args.rejects, args.warehouse)


def _land(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy a folder of the five CSV extracts into Parquet tables of text."""
    land_extracts(spark, args.input, args.landing)


def _profile(spark: SparkSession, args: argparse.Namespace) -> None:
    """Describe every column of a folder of the five CSV extracts."""
    profile = profile_columns(read_csv_extracts(spark, args.input))
    _save_or_show(profile.orderBy("source", "position"), args)


def _check(spark: SparkSession, args: argparse.Namespace) -> str | None:
    """List what breaks a declared constraint in a warehouse, and fail if anything does."""
    found = checkpoint(violations(open_warehouse(spark, args.warehouse)))
    _save_or_show(found, args)
    return None if found.isEmpty() else "The warehouse breaks declared constraints"


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one report on a warehouse, or on the slice of it that the options choose."""
    slicers = Slicers(
        **{field.name: getattr(args, field.name) for field in fields(Slicers)}
    )
    report = REPORTS[args.name]
    warehouse = open_warehouse(spark, args.warehouse)
    if "slicers" in inspect.signature(report).parameters:
        _save_or_show(report(warehouse, slicers=slicers), args)
    elif report in _NATIONAL_ANALYTICS:
        everyone = report(slicers.apply_nationally(warehouse))
        _save_or_show(slicers.of_chosen_hospitals(everyone, warehouse), args)
    else:
        _save_or_show(report(slicers.apply(warehouse)), args)


def _publish_reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the six analysis reports of a warehouse, in place of the previous ones."""
    publish_reports(open_warehouse(spark, args.warehouse), args.reports)


def _load_database(spark: SparkSession, args: argparse.Namespace) -> str | None:
    """Copy a warehouse into the relational database that the Spark settings name."""
    database = Database.configured(spark)
    if database is None:
        return f"Set {SETTINGS_PREFIX}url to the database's JDBC URL"
    warehouse = open_warehouse(spark, args.warehouse)
    if args.create_schema:
        create_schema(spark, database)
    load_database(warehouse, database, send_fact_ids=not args.identity)
    return None


def _job(spark: SparkSession, args: argparse.Namespace) -> str | None:
    """Run a ready-made job on a data folder of Parquet tables."""
    job = JOBS[args.name]
    options = {"output_dir": args.output_dir} if args.output_dir else {}
    if options and "output_dir" not in inspect.signature(job).parameters:
        return f"{args.name} writes nothing by itself; use --save to keep its result"
    _save_or_show(job(spark, args.data, **options), args)
    return None


def _save_or_show(rows: DataFrame, args: argparse.Namespace) -> None:
    if args.save:
        rows.write.parquet(args.save)
    else:
        rows.show(args.show, truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wardlight", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        run: Command, *folders: str, shows_rows: bool = False
    ) -> argparse.ArgumentParser:
        name = run.__name__.strip("_").replace("_", "-")
        command = commands.add_parser(name, help=run.__doc__, description=run.__doc__)
        command.set_defaults(run=run)
        for folder in folders:
            command.add_argument(f"--{folder}", required=True, metavar="FOLDER")
        if shows_rows:
            command.add_argument(
                "--show", type=int, default=60, metavar="N", help="rows to print"
            )
            command.add_argument(
                "--save", metavar="FOLDER", help="write all rows to a new folder"
            )
        return command

    refresh = add(_refresh, "input", "rejects", "warehouse")
    refresh.add_argument(
        "--strict", action="store_true", help="publish nothing if a row is unfit"
    )
    add(_merge, "input", "rejects", "warehouse")
    add(_replay_rejects, "rejects", "warehouse")
    add(_land, "input", "landing")
    add(_profile, "input", shows_rows=True)
    add(_check, "warehouse", shows_rows=True)
    report = add(_report, "warehouse", shows_rows=True)
    report.add_argument(
        "name", choices=REPORTS, metavar="NAME", help="one of: %(choices)s"
    )
    for field in fields(Slicers):
        option, (value_type,) = f"--{field.name.replace('_', '-')}", get_args(
            field.type
        )
        report.add_argument(
            option, type=value_type, action="append", default=[], help="repeatable"
        )
    add(_publish_reports, "warehouse", "reports")
    load = add(_load_database, "warehouse").add_mutually_exclusive_group()
    load.add_argument(
        "--create-schema", action="store_true", help="with constraints and indexes"
    )
    load.add_argument(
        "--identity", action="store_true", help="the database numbers the facts"
    )
    job = add(_job, "data", shows_rows=True)
    job.add_argument("name", choices=JOBS, metavar="NAME", help="one of: %(choices)s")
    job.add_argument("--output-dir", metavar="FOLDER", help="keep what the job writes")
    return parser


def main(argv: Sequence[str] | None = None) -> str | None:
    """Run one command. Returns what went wrong, if anything, for `sys.exit`."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wardlight").setLevel(logging.INFO)
    try:
        return args.run(SparkSession.getActiveSession() or get_session(), args)
    except _INPUT_ERRORS as error:
        return str(error)
