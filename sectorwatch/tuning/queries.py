"""Alert rule tuning jobs that run on the input tables in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sectorwatch.columns import BASELINE_COLUMNS, DELTA_COLUMNS, TOTALS_ROW_COLUMNS
from sectorwatch.config import DEFAULTS, Settings
from sectorwatch.plans.analysis import SectorAnalysis
from sectorwatch.sources.tables import read_exclusion_rules, read_inspections
from sectorwatch.tuning import fault_free, rule_table, thresholds, variants, verdicts


def alert_backtest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest the alert rule on every historical week, using only the preceding weeks as history."""
    backtest = SectorAnalysis.load(spark, data_dir, settings).backtest
    return backtest.select(
        *TOTALS_ROW_COLUMNS, "history_weeks", *BASELINE_COLUMNS, *DELTA_COLUMNS, "alert"
    )


def recent_baseline_worklist(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the worklist with an eight-week lookback, requiring at least four reported weeks per sector."""
    recent_settings = settings.with_rule(lookback_weeks=8, min_history_weeks=4)
    return SectorAnalysis.load(spark, data_dir, recent_settings).worklist()


def week_weighted_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare alerts from an unweighted median of weeks with those from the default weighted median."""
    return variants.week_weighted_alerts(SectorAnalysis.load(spark, data_dir, settings))


def restatement_effect_on_alerts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the alerts that change when only the latest version of each cell-week is used."""
    return variants.compute_restatement_effect(
        SectorAnalysis.load(spark, data_dir, settings)
    )


def alerts_after_rehoming(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute alerts with each cell's history reassigned to its current node."""
    return variants.alerts_after_rehoming(
        SectorAnalysis.load(spark, data_dir, settings)
    )


def threshold_sweep(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count alerted and listed sectors under alternative drop and availability thresholds."""
    return thresholds.threshold_sweep(SectorAnalysis.load(spark, data_dir, settings))


def worklist_funnel(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count all sectors by the first filter that excludes them from the worklist."""
    return thresholds.worklist_funnel(SectorAnalysis.load(spark, data_dir, settings))


def exclusion_rule_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag reversed, repeated, unmatched or lapsed exclusion rules and count the alerts each rule affects."""
    analysis = SectorAnalysis.load(spark, data_dir, settings)
    return rule_table.audit_exclusion_rules(
        analysis, read_exclusion_rules(spark, data_dir)
    )


def fault_free_baselines(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each sector's volume baseline, excluding historical drops."""
    return fault_free.compute_fault_free_baselines(
        SectorAnalysis.load(spark, data_dir, settings)
    )


def alert_hit_rate(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the alert rule's precision and recall, using field inspections as ground truth."""
    backtest = SectorAnalysis.load(spark, data_dir, settings).backtest
    return verdicts.alert_hit_rate(backtest, read_inspections(spark, data_dir))


def repair_recovery(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the volume recovery time for each sector with a confirmed fault."""
    analysis = SectorAnalysis.load(spark, data_dir, settings)
    return verdicts.repair_recovery(analysis, read_inspections(spark, data_dir))
