"""Command-line interface: ``python -m sectorwatch <command>``."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.errors import SparkRuntimeException
from pyspark.sql import SparkSession
from pyspark.sql.functions import col

from sectorwatch.config import DEFAULTS, Settings
from sectorwatch.filesystem import HadoopPath
from sectorwatch.jobs import STREAMING_JOBS, discover_table_jobs
from sectorwatch.operators.worklist import compare_worklists
from sectorwatch.plans.weekly import (
    MissingColumnsError,
    NoReportsError,
    control_totals,
    run_weekly,
)
from sectorwatch.quality import files
from sectorwatch.session import build_session
from sectorwatch.sinks.export_folder import (
    ExportFolder,
    IncompleteResultError,
    check_run_date,
)
from sectorwatch.sinks.publishing import write_table
from sectorwatch.sources.import_folder import ImportFolder

log = logging.getLogger("sectorwatch")


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, job in discover_table_jobs().items():
            print(f"{name:<30}{inspect.getdoc(job).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    settings = (
        Settings.from_dict(json.loads(args.settings.read_bytes()))
        if args.settings
        else DEFAULTS
    )
    try:
        return args.run(build_session(args.master, dict(args.conf)), settings, args)
    except (NoReportsError, MissingColumnsError, IncompleteResultError) as error:
        log.error("%s", error)
    except SparkRuntimeException as error:
        if error.getCondition() != "USER_RAISED_EXCEPTION":
            raise
        log.error(
            "strict settings refuse the input: %s",
            error.getMessageParameters()["errorMessage"],
        )
    return 1


def _run_weekly(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> int:
    """Run the weekly job: read the report files and export the dated reports."""
    export = run_weekly(
        spark, args.import_dir, args.export_dir, args.run_date, settings, args.guarded
    )
    if args.single_file:
        export.write_worklist_file(export.read_worklist(args.run_date), args.run_date)
    if args.control_totals:
        control_totals(export, args.run_date, settings).orderBy("tech").show()
    return 0


def _run_changes(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> int:
    """Report which sectors entered, stayed on or left the worklist between two runs."""
    export = ExportFolder(spark, args.export_dir)
    changes = compare_worklists(
        export.read_worklist(args.earlier), export.read_worklist(args.later)
    )
    output_path = export.root / f"{args.later}__changes_since_{args.earlier}"
    write_table(changes, output_path).groupBy("status").count().orderBy("status").show()
    return 0


def _run_check_files(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> int:
    """Check report files for invalid headers, malformed lines and overlap; fail on an invalid header."""
    import_folder = ImportFolder(spark, args.import_dir, settings)
    output_dir = HadoopPath(spark, args.output_dir)
    header_checks = write_table(
        files.check_headers(import_folder), output_dir / "headers"
    )
    write_table(files.build_file_lineage(import_folder), output_dir / "lineage")
    files.quarantine_ragged_lines(import_folder, output_dir / "ragged_lines")
    num_failed = header_checks.filter(~col("passed")).count()
    if num_failed:
        log.error(
            "%d report files have an unusable header, see %s",
            num_failed,
            (output_dir / "headers").path,
        )
    return 1 if num_failed else 0


def _run_job(spark: SparkSession, settings: Settings, args: argparse.Namespace) -> int:
    """Run a batch job on the landed tables and write its result."""
    job = discover_table_jobs()[args.name]
    writes_own_output = "work_dir" in inspect.signature(job).parameters
    if writes_own_output:
        result = job(spark, args.data_dir, settings, work_dir=args.output_dir)
    else:
        output_path = HadoopPath(spark, args.output_dir) / args.name
        result = write_table(job(spark, args.data_dir, settings), output_path)
    result.show()
    return 0


def _run_stream(
    spark: SparkSession, settings: Settings, args: argparse.Namespace
) -> int:
    """Start or resume a streaming job."""
    job = STREAMING_JOBS[args.name](spark, args.source_dir, args.state_dir, settings)
    job.start(args.interval, args.files_per_batch).awaitTermination()
    return 0


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="sectorwatch")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    parser.add_argument(
        "--conf",
        type=_parse_key_value,
        action="append",
        default=[],
        help="a Spark setting, as KEY=VALUE",
    )
    parser.add_argument(
        "--settings", type=Path, help="a JSON file that overrides default settings"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable[..., int], *dir_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in dir_options:
            subparser.add_argument(option, required=True)
        return subparser

    weekly = add_command("weekly", _run_weekly, "--import-dir", "--export-dir")
    weekly.add_argument(
        "--run-date", type=check_run_date, default=f"{date.today():%Y%m%d}"
    )
    weekly.add_argument(
        "--guarded",
        action="store_true",
        help="publish nothing if a needed column is absent",
    )
    weekly.add_argument(
        "--single-file", action="store_true", help="also write the worklist as one file"
    )
    weekly.add_argument(
        "--control-totals", action="store_true", help="count the written rows"
    )

    changes = add_command("changes", _run_changes, "--export-dir")
    changes.add_argument("earlier", type=check_run_date)
    changes.add_argument("later", type=check_run_date)

    add_command("check-files", _run_check_files, "--import-dir", "--output-dir")

    subparsers.add_parser("list", help="List the jobs over the landed tables.")
    job = add_command("job", _run_job, "--data-dir", "--output-dir")
    job.add_argument("name", choices=discover_table_jobs(), metavar="name")

    stream = add_command("stream", _run_stream, "--source-dir", "--state-dir")
    stream.add_argument("name", choices=STREAMING_JOBS)
    stream.add_argument(
        "--interval", help="like '5 minutes'; without it, catch up and end"
    )
    stream.add_argument("--files-per-batch", type=int)
    return parser
