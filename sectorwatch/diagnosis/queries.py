"""Job entry points that run the diagnostics on the landed tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sectorwatch.config import DEFAULTS, Settings
from sectorwatch.diagnosis import blind_spots, common_causes, load_shifts
from sectorwatch.plans.analysis import SectorAnalysis


def silent_sectors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find sectors with no data in the latest week, which the alert rule cannot detect."""
    return blind_spots.silent_sectors(SectorAnalysis.load(spark, data_dir, settings))


def outage_drops(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find load drops with low availability and compute the loss not explained by downtime."""
    return blind_spots.outage_drops(SectorAnalysis.load(spark, data_dir, settings))


def load_surges(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find available sectors whose latest load is far above their baseline."""
    return blind_spots.load_surges(SectorAnalysis.load(spark, data_dir, settings))


def sleeping_cells(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find available cells whose load drop is masked by the rest of their sector."""
    return blind_spots.sleeping_cells(SectorAnalysis.load(spark, data_dir, settings))


def multi_level_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Apply the alert rule at node, station, municipality and area code level."""
    return blind_spots.multi_level_alerts(
        SectorAnalysis.load(spark, data_dir, settings)
    )


def alert_loss_by_band(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down each volume alert's loss by frequency band."""
    return load_shifts.alert_loss_by_band(
        SectorAnalysis.load(spark, data_dir, settings)
    )


def node_load_shift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """For each volume alert, measure whether the node's other sectors absorbed the load or also dropped."""
    return load_shifts.node_load_shift(
        SectorAnalysis.load(spark, data_dir, settings).latest_deltas
    )


def technology_fallback(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure whether load lost by one technology moved to others at the same station."""
    return load_shifts.technology_fallback(
        SectorAnalysis.load(spark, data_dir, settings)
    )


def swapped_sectors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find sector pairs on a node whose volumes match each other's baselines."""
    return load_shifts.swapped_sectors(
        SectorAnalysis.load(spark, data_dir, settings).latest_deltas
    )


def peer_adjusted_drops(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare each volume alert with its area to separate local faults from general drops in demand."""
    return common_causes.peer_adjusted_drops(
        SectorAnalysis.load(spark, data_dir, settings)
    )


def alert_hotspots(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find combinations of technology, area, urban class and band with an elevated alert rate."""
    analysis = SectorAnalysis.load(spark, data_dir, settings)
    return common_causes.alert_hotspots(analysis.latest_detail)
