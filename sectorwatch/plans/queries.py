"""Job entry points for each stage of the core analysis, run over the landed tables in ``data_dir``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    collect_set,
    count,
    lit,
    max_by,
    size,
)

from sectorwatch.columns import (
    BASELINE_COLUMNS,
    CELL_KEYS,
    CELL_ROW_COLUMNS,
    DELTA_COLUMNS,
    DETAIL_ROW_COLUMNS,
    TOTALS_ROW_COLUMNS,
    WORKLIST_ROW_COLUMNS,
)
from sectorwatch.config import DEFAULTS, Settings
from sectorwatch.functions.sectors import is_partner_site
from sectorwatch.functions.weeks import week_index
from sectorwatch.operators import worklist
from sectorwatch.operators.alerts import join_sector_totals
from sectorwatch.operators.baselines import count_rows_by_week, compute_sector_baseline
from sectorwatch.operators.exclusions import mark_excluded_by_table
from sectorwatch.operators.ranking import distinct_with_rank
from sectorwatch.operators.shaping import DETAIL_ORDER
from sectorwatch.plans.analysis import SectorAnalysis
from sectorwatch.plans.backfill import WeeklyRunHistory
from sectorwatch.session import resolve_output_folder
from sectorwatch.sinks.export_folder import ExportFolder
from sectorwatch.sinks.publishing import write_table
from sectorwatch.sinks.reports import header_line, format_csv_record
from sectorwatch.sources.tables import read_cell_reports, read_exclusion_rules


def cell_weeks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return typed, deduplicated cell rows in normalized units, dropping rows with an invalid week."""
    return SectorAnalysis.load(spark, data_dir, settings).cells.select(
        *CELL_ROW_COLUMNS
    )


def cell_sector_map(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each cell's physical sector, partner flag, and the range and count of its reported weeks."""
    parsed_df = SectorAnalysis.load(spark, data_dir, settings).rows
    keys = (*CELL_KEYS, "sector", "sector_key")
    cells_df = parsed_df.groupBy(*keys).agg(collect_set("year_week").alias("reported"))
    return cells_df.select(
        *keys,
        is_partner_site(col("node")).alias("partner"),
        array_min("reported").alias("first_week"),
        array_max("reported").alias("last_week"),
        size("reported").cast("bigint").alias("weeks"),
    )


def latest_week(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the week evaluated for each feed, its landed row count and its lag behind the most recent feed."""
    weekly_counts_df = count_rows_by_week(
        SectorAnalysis.load(spark, data_dir, settings).texts
    )
    feeds_df = weekly_counts_df.groupBy("tech").agg(
        F.max("year_week").alias("latest_week"),
        max_by("report_rows", "year_week").alias("report_rows"),
        (count("*") - 1).alias("history_weeks"),
    )
    latest_week_index = week_index(col("latest_week"))
    return feeds_df.withColumn(
        "weeks_behind",
        feeds_df.select(F.max(latest_week_index)).scalar() - latest_week_index,
    )


def sector_week_totals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each physical sector's weekly data volume, voice traffic and mean availability."""
    return SectorAnalysis.load(spark, data_dir, settings).totals


def sector_baselines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each sector's baseline load and availability: the median over the weeks before the latest."""
    analysis = SectorAnalysis.load(spark, data_dir, settings)
    return compute_sector_baseline(analysis.dated(analysis.totals), settings.rule)


def sector_week_deltas(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each sector-week's deltas from the sector baseline, with alerts for the latest week."""
    deltas_df = SectorAnalysis.load(spark, data_dir, settings).deltas
    return deltas_df.select(
        *TOTALS_ROW_COLUMNS, *BASELINE_COLUMNS, *DELTA_COLUMNS, "alert"
    )


def sector_detail(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    work_dir: str | None = None,
) -> DataFrame:
    """Write every cell row with its sector's analysis results to a table partitioned by technology."""
    detail_df = SectorAnalysis.load(spark, data_dir, settings).detail
    return write_table(
        detail_df, resolve_output_folder(spark, work_dir) / "sector_detail", ["tech"]
    )


def ordered_detail(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the rows of a merged report over the landed history, each with its ``position`` in that report."""
    analysis = SectorAnalysis.load(spark, data_dir, settings)
    # Analysis results depend only on a row's sector and week, so they can be joined after ranking.
    ranked_df = distinct_with_rank(
        analysis.rows.select(*CELL_ROW_COLUMNS, "sector_key"), DETAIL_ORDER
    )
    return join_sector_totals(ranked_df, analysis.deltas).select(
        "position", *DETAIL_ROW_COLUMNS
    )


def alert_worklist(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the ranked sectors to inspect: those still available but with load far below their baseline."""
    return SectorAnalysis.load(spark, data_dir, settings).worklist()


def worklist_with_rule_table(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the worklist using exclusions from the ``exclusion_rules`` table instead of the settings."""
    analysis = SectorAnalysis.load(spark, data_dir, settings)
    locations_df = mark_excluded_by_table(
        analysis.latest_places, read_exclusion_rules(spark, data_dir)
    )
    return worklist.build_alert_worklist(
        join_sector_totals(locations_df, analysis.latest_deltas), settings
    )


def worklist_backfill(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    work_dir: str | None = None,
) -> DataFrame:
    """Write the dated worklist of every past weekly run, using only the rows received before that run."""
    export_folder = ExportFolder(spark, resolve_output_folder(spark, work_dir).path)
    return WeeklyRunHistory(
        read_cell_reports(spark, data_dir), settings
    ).write_worklists(export_folder)


def worklist_report_lines(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    work_dir: str | None = None,
    run_date: str | None = None,
) -> DataFrame:
    """Export the worklist as a single spreadsheet-ready CSV file and return its records.

    The file is named after ``run_date``, which defaults to today. The header has position 0.
    """
    worklist_df = alert_worklist(spark, data_dir, settings)
    export_folder = ExportFolder(spark, resolve_output_folder(spark, work_dir).path)
    export_folder.write_worklist_file(worklist_df, run_date or f"{date.today():%Y%m%d}")
    header_df = (
        spark.range(1)
        .toDF("position")
        .withColumn("line", lit(header_line(WORKLIST_ROW_COLUMNS)))
    )
    return header_df.unionByName(
        worklist_df.select(
            "position", format_csv_record(WORKLIST_ROW_COLUMNS).alias("line")
        )
    )
