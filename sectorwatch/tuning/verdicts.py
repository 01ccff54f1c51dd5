"""Evaluate the alert rule against field inspection results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_list,
    count_if,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
)

from sectorwatch.columns import SECTOR_KEYS, SECTOR_WEEK_KEYS
from sectorwatch.functions.numbers import round2
from sectorwatch.functions.weeks import week_index
from sectorwatch.functions.windows import window_by, order_keys_by_selectivity
from sectorwatch.operators.alerts import has_alert, evaluate_all_weeks
from sectorwatch.operators.totals import SECTOR_WEEK_PARTS
from sectorwatch.plans.analysis import SectorAnalysis

_INSPECTION_KEYS = order_keys_by_selectivity(*SECTOR_WEEK_PARTS)


def count_inspection_outcomes(inspections: DataFrame) -> DataFrame:
    """Count completed inspections per sector-week that found a fault (``faulty``) or none (``sound``)."""
    fault_found = col("fault_found")
    return (
        inspections.filter(fault_found.isNotNull())
        .groupBy(_INSPECTION_KEYS)
        .agg(
            count_if(fault_found).alias("faulty"), count_if(~fault_found).alias("sound")
        )
    )


def alert_hit_rate(backtest: DataFrame, inspections: DataFrame) -> DataFrame:
    """Compute precision and recall per technology, using the backtest result for each inspection's week.

    Repeat inspections are counted separately. Those with no reported sector-week are ``unmatched``.
    """
    inspection_results = count_inspection_outcomes(inspections).join(
        backtest, _INSPECTION_KEYS, "left"
    )
    is_matched = isnotnull("sector_key")
    matched_without_alert = is_matched & ~has_alert()
    fault_count = col("faulty")
    no_fault_count = col("sound")
    outcomes = {
        "confirmed": when(has_alert(), fault_count),
        "false_alarms": when(has_alert(), no_fault_count),
        "missed": when(matched_without_alert, fault_count),
        "cleared": when(matched_without_alert, no_fault_count),
        "unmatched": when(~is_matched, fault_count + no_fault_count),
    }
    counts = inspection_results.groupBy("tech").agg(
        *(F.sum(count.otherwise(0)).alias(name) for name, count in outcomes.items())
    )
    true_positives = col("confirmed")
    return counts.withColumns(
        {
            "alert_precision": try_divide(
                true_positives, true_positives + col("false_alarms")
            ),
            "alert_recall": try_divide(true_positives, true_positives + col("missed")),
        }
    )


def repair_recovery(
    analysis: SectorAnalysis, inspections: DataFrame, recovery_threshold: float = 0.8
) -> DataFrame:
    """Find the first week after each confirmed fault in which the sector's volume recovered.

    Volume has recovered once its ratio to the fault week's baseline reaches ``recovery_threshold``.
    """
    faults = inspections.filter("fault_found").select(
        "inspection_id", *_INSPECTION_KEYS
    )
    fault_weeks = (
        faults.select(_INSPECTION_KEYS).distinct().withColumn("had_fault", lit(True))
    )
    weeks = evaluate_all_weeks(
        analysis.totals.join(fault_weeks, _INSPECTION_KEYS, "left"), analysis.rule
    )
    volume_series = collect_list(struct("year_week", "volume_sum")).over(
        window_by(*SECTOR_KEYS)
    )
    recovered_weeks = F.filter(
        "series",
        lambda week: (week["year_week"] > col("year_week"))
        & (
            round2(try_divide(week["volume_sum"], "volume_baseline"))
            >= recovery_threshold
        ),
    )
    fault_recoveries = (
        weeks.withColumn("series", volume_series)
        .filter(col("had_fault") & (col("volume_baseline") > 0))
        .withColumn("recovered_week", array_min(recovered_weeks["year_week"]))
    )
    return faults.join(fault_recoveries, _INSPECTION_KEYS).select(
        "inspection_id",
        *SECTOR_WEEK_KEYS,
        "volume_baseline",
        "recovered_week",
        (week_index(col("recovered_week")) - col("week_index")).alias(
            "weeks_to_recover"
        ),
    )
