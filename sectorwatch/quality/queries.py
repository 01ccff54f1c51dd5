"""Entry points that run the data quality checks on the raw tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sectorwatch.config import DEFAULTS, Settings
from sectorwatch.plans.analysis import SectorAnalysis
from sectorwatch.quality import coverage, names, repeats, values
from sectorwatch.session import resolve_output_folder
from sectorwatch.sinks.publishing import write_table
from sectorwatch.sources.tables import read_cell_reports


def invalid_report_values(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    work_dir: str | None = None,
) -> DataFrame:
    """Quarantine invalid weeks, unparseable numbers and out-of-range values, each with its source line."""
    invalid_df = values.find_invalid_values(
        read_cell_reports(spark, data_dir), settings
    )
    return write_table(
        invalid_df, resolve_output_folder(spark, work_dir) / "invalid_report_values"
    )


def delivery_validation(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    work_dir: str | None = None,
) -> DataFrame:
    """Publish the deliveries in which every line parses, and quarantine the others in full."""
    output_folder = resolve_output_folder(spark, work_dir)
    validation_df = values.load_deliveries(
        read_cell_reports(spark, data_dir), output_folder / "deliveries", settings
    )
    return write_table(validation_df, output_folder / "delivery_validation")


def number_shapes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile each feed's number formats to detect format drift before it corrupts results."""
    return values.profile_number_formats(
        SectorAnalysis.load(spark, data_dir, settings).texts, settings
    )


def feed_completeness(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the cells that reported, appeared and disappeared per feed and week."""
    return coverage.feed_completeness(
        SectorAnalysis.load(spark, data_dir, settings).rows
    )


def reporting_gaps(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find each sector's gaps of one or more missing weeks between two reported weeks."""
    return coverage.reporting_gaps(
        SectorAnalysis.load(spark, data_dir, settings).totals
    )


def frozen_counters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find cells whose counters report identical load for three or more consecutive weeks."""
    return coverage.frozen_counters(SectorAnalysis.load(spark, data_dir, settings))


def repeated_row_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the raw rows that are load retries, resent lines, formatting variants and restatements."""
    return repeats.repeated_row_audit(SectorAnalysis.load(spark, data_dir, settings))


def restated_cell_weeks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find cell-weeks with multiple versions, which the sector totals count more than once."""
    return repeats.restated_cell_weeks(
        SectorAnalysis.load(spark, data_dir, settings).cells
    )


def unmapped_cell_endings(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the cell name suffixes that map to no sector, with their total load."""
    return names.unmapped_cell_endings(
        SectorAnalysis.load(spark, data_dir, settings).cells
    )


def sector_place_conflicts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find sectors whose cells have conflicting station or location values in the latest week."""
    return names.sector_place_conflicts(SectorAnalysis.load(spark, data_dir, settings))


def approx_oversized_nodes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find shared or missing node names with so many rows that their totals mask any single fault."""
    return names.find_oversized_nodes(read_cell_reports(spark, data_dir), settings)


def node_lineage_groups(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group node names that are linked by renames and moved cells."""
    return names.node_lineage_groups(
        SectorAnalysis.load(spark, data_dir, settings).rows
    )
