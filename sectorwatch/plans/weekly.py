"""Weekly pipeline: ingest report files, store per-feed results, and write the merged report and worklist."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    col,
    collect_set,
    count,
    explode,
    flatten,
    inline_outer,
    lit,
    sort_array,
    split,
    when,
)

from sectorwatch.columns import MEASURE_COLUMNS, unknown_headers
from sectorwatch.config import DEFAULTS, Settings
from sectorwatch.filesystem import HadoopPath
from sectorwatch.functions.constants import constant_array
from sectorwatch.functions.extras import unpack_extras
from sectorwatch.functions.text import join_labels
from sectorwatch.operators.alerts import has_alert
from sectorwatch.operators.shaping import merge_results, create_empty_df, union_reports
from sectorwatch.operators.validation import find_invalid_rows
from sectorwatch.operators.worklist import collapse_to_sectors, filter_actionable
from sectorwatch.plans.analysis import SectorAnalysis
from sectorwatch.session import meanwhile, run_concurrently
from sectorwatch.sinks.export_folder import ExportFolder, check_run_date
from sectorwatch.sinks.publishing import write_table
from sectorwatch.sources.exports import read_export
from sectorwatch.sources.import_folder import ImportFolder
from sectorwatch.sources.report_files import ReportParser

log = logging.getLogger(__name__)

# Maximum number of files listed in log and error messages; the header error table contains all of them.
MAX_REPORTED_HEADER_ERRORS = 200


class NoReportsError(FileNotFoundError):
    """Raised when the import folder contains no report files for any feed."""


class MissingColumnsError(ValueError):
    """Raised when a guarded or strict run finds report files with missing required columns."""


def run_weekly(
    spark: SparkSession,
    import_dir: str,
    export_dir: str,
    run_date: str,
    settings: Settings = DEFAULTS,
    guarded: bool = False,
) -> ExportFolder:
    """Analyse every feed with report files, then write the merged report and worklist from all stored results.

    Feeds without files keep their previous result, so each technology can be refreshed independently.
    To resume an interrupted run, rerun with the same arguments: completed results are kept and the
    rest are recomputed.

    A renamed header can make every healthy sector look like an outage. Files missing a required column
    are therefore logged and recorded, and a ``guarded`` or strict run fails before changing any result
    or report.

    Raises:
        NoReportsError: If no feed has a report file.
        MissingColumnsError: If the run is guarded or strict and a file is missing a required column.
        IncompleteResultError: If a feed without files has a partially written result.
    """
    check_run_date(run_date)
    import_folder = ImportFolder(spark, import_dir, settings)
    export = ExportFolder(spark, export_dir)
    if not import_folder.techs:
        raise NoReportsError(
            f"no *.csv file in any of {', '.join(settings.techs)} in {import_dir}"
        )
    _check_headers(
        import_folder,
        export.header_faults_location(run_date),
        refuse=guarded or settings.strict,
    )
    store_results(import_folder, export, run_date)
    merged_df = write_merged_report(export, run_date, settings)
    export.write_worklist(
        collapse_to_sectors(filter_actionable(merged_df, settings)), run_date
    )
    log.info("wrote %s", export.worklist_location(run_date).path)
    return export


def store_results(
    import_folder: ImportFolder, export: ExportFolder, run_date: str
) -> None:
    """Overwrite the stored result of every feed that has report files.

    A feed is skipped only if its result was already committed for this run date with identical files
    and settings. The remaining feeds are read in a single pass, then written and committed independently.
    """
    source_ids = {
        tech: f"{run_date}:{digest}"
        for tech, digest in import_folder.fingerprints().items()
    }
    pending_techs = [
        tech
        for tech, source_id in source_ids.items()
        if export.result_source(tech) != source_id
    ]
    log.info(
        "feeds with report files: %s; to analyse: %s", list(source_ids), pending_techs
    )
    if not pending_techs:
        return

    spark = import_folder.spark
    settings = import_folder.settings
    parser = ReportParser(import_folder.only(*pending_techs))
    raw_df, overlong_df = parser.rows_and_overlong_lines()
    if settings.strict:
        # Parse every value up front, so that an error in one feed cannot surface after another is committed.
        SectorAnalysis(raw_df, settings, distinct=True).rows.select(
            *map(count, MEASURE_COLUMNS)
        ).first()
    extra_headers = parser.unknown_headers() if settings.keep_unknown_columns else None

    def write_feed_result(tech: str) -> None:
        df = SectorAnalysis(
            raw_df.filter(col("tech") == tech), settings, distinct=True
        ).detail_by_node()
        version = export.write_version(
            tech,
            (
                df
                if extra_headers is None
                else unpack_extras(df, extra_headers.get(tech, ()))
            ),
        )
        feed_rejects = rejects_future.result().get(tech)
        export.commit_result(tech, version, source_ids[tech], feed_rejects)
        if feed_rejects is not None:
            log.warning(
                "%s has unusable input, see %s",
                tech,
                export.set_aside_location(tech).path,
            )

    export.expect_results(pending_techs)
    with meanwhile(
        spark, lambda: export.draft_set_aside(_set_aside(parser, raw_df, overlong_df))
    ) as rejects_future:
        run_concurrently(
            spark, *(partial(write_feed_result, tech) for tech in pending_techs)
        )


def write_merged_report(
    export: ExportFolder, run_date: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge all stored results, write the report for ``run_date`` and return it as read back from storage."""
    export.write_merged(merge_results([export.read_results(settings.techs)]), run_date)
    return export.read_merged(run_date)


def control_totals(
    export: ExportFolder, run_date: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count rows per technology in each written output, to verify that none were dropped or duplicated."""
    row_marker = lit(1)
    worklist_df = read_export(export.worklist_location(run_date))
    input_dfs = [
        export.spark.range(1).select(explode(lit(settings.techs)).alias("tech")),
        export.read_results(settings.techs).select(
            "tech", "year_week", row_marker.alias("result_rows")
        ),
        export.read_merged(run_date).select(
            "tech",
            row_marker.alias("merged_rows"),
            when(has_alert(), row_marker).alias("alert_rows"),
        ),
        worklist_df.select("tech", row_marker.alias("worklist_rows")),
    ]
    count_columns = ("result_rows", "merged_rows", "alert_rows", "worklist_rows")
    return (
        union_reports(input_dfs)
        .groupBy("tech")
        .agg(
            F.max("year_week").alias("latest_week"),
            *(count(name).alias(name) for name in count_columns),
        )
    )


def summarize_header_errors(
    export: ExportFolder, run_date: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize recorded header errors per technology, along with its row counts in the export folder.

    This also works after a run that failed header validation and therefore wrote no worklist.
    """
    spark, row_marker = export.spark, lit(1)
    errors_path = export.header_faults_location(run_date)
    worklist_path = export.worklist_location(run_date)
    input_dfs = [
        spark.range(1).select(explode(lit(settings.techs)).alias("tech")),
        create_empty_df(
            spark, "path string, missing_columns string, worklist_rows int"
        ),
        export.read_results(settings.techs).select(
            "tech", row_marker.alias("result_rows")
        ),
    ]
    if errors_path.exists():
        input_dfs.append(spark.read.parquet(errors_path.pattern))
    if worklist_path.exists():
        input_dfs.append(
            read_export(worklist_path).select("tech", row_marker.alias("worklist_rows"))
        )
    missing_columns = array_distinct(
        flatten(collect_set(split("missing_columns", r"\|")))
    )
    return (
        union_reports(input_dfs)
        .groupBy("tech")
        .agg(
            count("path").alias("faulty_files"),
            join_labels(sort_array(missing_columns)).alias("missing_columns"),
            *(count(name).alias(name) for name in ("result_rows", "worklist_rows")),
        )
    )


def unpivot_unknown_columns(report_df: DataFrame) -> DataFrame:
    """Unpivot a report's unknown columns into one row per ``header`` and non-null ``value``.

    Rows with no such value are kept, with nulls in both columns.
    """
    headers = unknown_headers(report_df.columns)
    entries = arrays_zip(
        constant_array(headers.values()).alias("header"),
        array(*headers).cast("array<string>").alias("value"),
    )
    non_null_entries = F.filter(entries, lambda entry: entry["value"].isNotNull())
    return report_df.select(
        *report_df.drop(*headers).columns, inline_outer(non_null_entries)
    )


def _check_headers(
    import_folder: ImportFolder, errors_path: HadoopPath, refuse: bool
) -> None:
    errors_df = ReportParser(import_folder).faulty_files()
    messages = [
        f"{row.path} lacks {row.missing_columns}"
        for row in errors_df.orderBy("path").take(MAX_REPORTED_HEADER_ERRORS)
    ]
    if messages or errors_path.exists():
        write_table(errors_df, errors_path)
    for message in messages:
        log.warning("%s, see %s", message, errors_path.path)
    if messages and refuse:
        raise MissingColumnsError(
            f"nothing was published, because {'; '.join(messages)}. See {errors_path.path}"
        )


def _set_aside(
    parser: ReportParser, raw_df: DataFrame, overlong_df: DataFrame
) -> DataFrame:
    """Return the input to quarantine, labelled by ``problem``.

    Covers overlong lines, rows with an invalid week or unparseable number, and files with missing columns.
    """
    return union_reports(
        [
            overlong_df.select(
                "tech", lit("overlong_line").alias("problem"), "path", "line_no", "line"
            ),
            find_invalid_rows(raw_df, parser.settings),
            parser.faulty_files().withColumn("problem", lit("missing_columns")),
        ]
    )
