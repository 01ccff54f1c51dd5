"""Entry points that build the summary reports from the raw tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sectorwatch.config import DEFAULTS, Settings
from sectorwatch.plans.analysis import SectorAnalysis
from sectorwatch.reporting import alerts, availability, load


def top_losses_per_area(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the top five actionable sectors by lost data volume for each area's field team."""
    return alerts.top_losses_per_area(SectorAnalysis.load(spark, data_dir, settings))


def station_visit_plan(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank the stations to visit by the total lost volume of their actionable sectors."""
    return alerts.build_station_visit_plan(
        SectorAnalysis.load(spark, data_dir, settings)
    )


def alert_geography_rollup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count reporting, alerted and actionable sectors at municipality, area, region and network level."""
    return alerts.alert_geography_rollup(SectorAnalysis.load(spark, data_dir, settings))


def technologies_side_by_side(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Pivot measures by technology into one row per station and week."""
    cells_df = SectorAnalysis.load(spark, data_dir, settings).cells
    return load.technologies_side_by_side(cells_df, settings.techs)


def network_weekly_trend(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate weekly load per region and technology, with week-over-week change and volume share."""
    return load.network_weekly_trend(
        SectorAnalysis.load(spark, data_dir, settings).cells
    )


def approx_active_cells(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate how many cells carried data in each region, per week and over a rolling four-week window."""
    return load.approx_active_cells(
        SectorAnalysis.load(spark, data_dir, settings).cells
    )


def approx_cell_load_quantiles(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of weekly cell volume per technology and band."""
    return load.approx_cell_load_quantiles(
        SectorAnalysis.load(spark, data_dir, settings).cells
    )


def municipality_availability(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the weeks with availability below target per municipality and technology."""
    return availability.municipality_availability(
        SectorAnalysis.load(spark, data_dir, settings)
    )


def low_availability_spells(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find nodes whose availability was below target for two or more consecutive weeks."""
    return availability.low_availability_spells(
        SectorAnalysis.load(spark, data_dir, settings)
    )
