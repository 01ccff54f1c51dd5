"""Entry points for the statistical and ML jobs over the landed tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sectorwatch.config import DEFAULTS, Settings
from sectorwatch.models import (
    anomalies,
    faults,
    forecast,
    history,
    imputation,
    level_shifts,
    profiles,
    week_effects,
)
from sectorwatch.plans.analysis import SectorAnalysis
from sectorwatch.sources.tables import read_inspections


def robust_volume_outliers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find sector-weeks whose volume is an outlier relative to the sector's own variability."""
    return history.robust_volume_outliers(
        SectorAnalysis.load(spark, data_dir, settings).totals
    )


def sector_volume_trends(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit a linear trend to each sector's history to detect gradual growth or decline."""
    return history.sector_volume_trends(SectorAnalysis.load(spark, data_dir, settings))


def sector_level_shifts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split each sector's history into segments of stable load to locate level shifts."""
    return level_shifts.sector_level_shifts(
        SectorAnalysis.load(spark, data_dir, settings).totals
    )


def sector_and_week_effects(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Decompose volumes into a per-sector level and a network-wide weekly factor."""
    return week_effects.sector_and_week_effects(
        SectorAnalysis.load(spark, data_dir, settings)
    )


def sector_volume_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast each sector's volume for the latest week from the preceding weeks."""
    return forecast.sector_volume_forecast(
        SectorAnalysis.load(spark, data_dir, settings)
    )


def sector_profile_clusters(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster sectors by load profile, such as steady, holiday peak or term time."""
    return profiles.cluster_sector_profiles(
        SectorAnalysis.load(spark, data_dir, settings)
    )


def fault_likelihood(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict the fault probability of each recent sector-week, trained on past inspection results."""
    analysis = SectorAnalysis.load(spark, data_dir, settings)
    return faults.predict_fault_probability(analysis, read_inspections(spark, data_dir))


def missing_volume_estimates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each cell-week's volume and use the estimate to impute missing values."""
    cells_df = SectorAnalysis.load(spark, data_dir, settings).newest_cells
    return imputation.impute_missing_volumes(cells_df)


def alerts_from_missing_volumes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check whether volume alerts affected by missing values still hold after imputation."""
    return imputation.find_missing_volume_alerts(
        SectorAnalysis.load(spark, data_dir, settings)
    )


def unusual_sector_scores(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank the latest week's sectors by anomaly score across volume, voice traffic and availability."""
    return anomalies.score_sector_anomalies(
        SectorAnalysis.load(spark, data_dir, settings)
    )
