"""Threshold sensitivity and filter funnel analysis for the alert rule."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    count,
    explode,
    isnull,
    least,
    lit,
    when,
)

from sectorwatch.columns import DELTA_COLUMNS, SECTOR_KEYS
from sectorwatch.functions.numbers import to_hundredths
from sectorwatch.functions.sectors import is_partner_site
from sectorwatch.functions.windows import window_by
from sectorwatch.operators.alerts import has_alert, has_dropped
from sectorwatch.operators.baselines import in_latest_week, get_last_reported_rows
from sectorwatch.operators.worklist import in_inspected_feed, is_actionable
from sectorwatch.plans.analysis import SectorAnalysis


def threshold_sweep(
    analysis: SectorAnalysis,
    drop_percents: Sequence[int] = (30, 40, 50, 60, 70, 80, 90),
    availability_percents: Sequence[int] = (90, 95, 98, 100),
) -> DataFrame:
    """Count alerted and listed sectors for each combination of drop and availability thresholds."""
    # Pre-aggregate sectors by integer percentage so the threshold grid only multiplies histogram rows.
    histogram = _with_excluded(analysis.latest_deltas, analysis).groupBy(
        "tech",
        (-to_hundredths(least(*DELTA_COLUMNS))).alias("drop"),
        to_hundredths(col("availability_mean")).alias("availability"),
        is_actionable(analysis.settings).alias("actionable"),
    )
    meets_thresholds = (col("drop") >= col("drop_percent")) & (
        col("availability") >= col("availability_percent")
    )
    alerted_count = when(meets_thresholds, col("count")).otherwise(0)
    return (
        histogram.count()
        .withColumn("drop_percent", explode(lit(sorted(set(drop_percents)))))
        .withColumn(
            "availability_percent", explode(lit(sorted(set(availability_percents))))
        )
        .groupBy("tech", "drop_percent", "availability_percent")
        .agg(
            F.sum(alerted_count).alias("alerted_sectors"),
            F.sum(when(col("actionable"), alerted_count).otherwise(0)).alias(
                "listed_sectors"
            ),
        )
    )


def worklist_funnel(analysis: SectorAnalysis) -> DataFrame:
    """Count each technology's sectors by the first filter that excludes them from the worklist."""
    outcome = (
        when(~in_latest_week(), "absent")
        .when(isnull("volume_baseline"), "no_history")
        .when(~has_dropped(analysis.rule).eqNullSafe(True), "no_drop")
        .when(~has_alert(), "unavailable")
        .when(~in_inspected_feed(analysis.settings), "legacy")
        .when(is_partner_site(col("node")), "partner")
        .when(col("excluded"), "excluded")
        .otherwise("listed")
    )
    sectors = _with_excluded(get_last_reported_rows(analysis.deltas), analysis)
    counts = sectors.groupBy("tech", outcome.alias("outcome")).agg(
        count("*").alias("sectors")
    )
    total_sectors = F.sum("sectors").over(window_by("tech"))
    return counts.withColumn("share", col("sectors") / total_sectors)


def _with_excluded(sectors: DataFrame, analysis: SectorAnalysis) -> DataFrame:
    """Flag sectors whose cell rows in the latest week are all excluded."""
    exclusion_flags = analysis.latest_rows.groupBy(*SECTOR_KEYS).agg(
        bool_and("excluded").alias("excluded")
    )
    return sectors.join(exclusion_flags, list(SECTOR_KEYS), "left")
