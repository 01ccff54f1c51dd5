"""Detect anomalies in the latest week that the worklist does not cover."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, isnotnull

from sectorwatch.columns import (
    BASELINE_COLUMNS,
    CELL_KEYS,
    DELTA_COLUMNS,
    ANALYSIS_COLUMNS,
    MEASURE_COLUMNS,
    SECTOR_KEYS,
    SECTOR_WEEK_KEYS,
    TOTAL_COLUMNS,
)
from sectorwatch.functions.numbers import round2
from sectorwatch.functions.weeks import week_index
from sectorwatch.functions.windows import window_by
from sectorwatch.operators.alerts import (
    build_alert_label,
    has_alert,
    has_dropped,
    is_available,
    lost_volume,
)
from sectorwatch.operators.baselines import in_latest_week, get_last_reported_rows
from sectorwatch.operators.joins import join_summary
from sectorwatch.operators.locality import SITE_KEY, repartition_by_site
from sectorwatch.operators.ranking import with_rank
from sectorwatch.plans.analysis import SectorAnalysis
from sectorwatch.session import materialize

AGGREGATION_LEVELS = ("node", "station_id", "municipality_code", "area_code")


def silent_sectors(analysis: SectorAnalysis) -> DataFrame:
    """Return sectors that have no row in the latest week and therefore cannot trigger an alert.

    ``node_reporting`` distinguishes a single missing sector from a node that is down, removed or renamed.
    """
    # There is one row per sector at this point, so window partitions stay small even for pooled nodes.
    any_sector_reports = bool_or(in_latest_week()).over(window_by("tech", "node"))
    weeks_silent = week_index(col("latest_week")) - week_index(col("last_week"))
    return (
        get_last_reported_rows(analysis.deltas)
        .withColumn("node_reporting", isnotnull("node") & any_sector_reports)
        .filter(~in_latest_week())
        .select(
            *SECTOR_KEYS,
            "last_week",
            weeks_silent.alias("weeks_silent"),
            col("volume_sum").alias("last_volume_sum"),
            "volume_baseline",
            "traffic_baseline",
            "node_reporting",
        )
    )


def outage_drops(analysis: SectorAnalysis) -> DataFrame:
    """Return load drops that are excluded from the worklist because of low availability.

    ``unexplained_volume`` is the loss in excess of what the week's downtime accounts for.
    """
    rule = analysis.rule
    expected_volume = col("volume_baseline") * col("availability_mean")
    return analysis.latest_deltas.filter(
        ~is_available(rule) & has_dropped(rule)
    ).select(
        *SECTOR_WEEK_KEYS,
        "availability_mean",
        *DELTA_COLUMNS,
        lost_volume().alias("lost_volume"),
        round2(expected_volume - col("volume_sum")).alias("unexplained_volume"),
    )


def load_surges(analysis: SectorAnalysis) -> DataFrame:
    """Return available sectors whose load rose by at least the drop threshold, highest volume first."""
    rule = analysis.rule
    surge_label = build_alert_label(lambda delta: delta >= -rule.max_delta).alias(
        "surge"
    )
    measures = (*TOTAL_COLUMNS, *BASELINE_COLUMNS, *DELTA_COLUMNS)
    available_sectors = analysis.latest_deltas.filter(is_available(rule))
    surges = available_sectors.select(*SECTOR_WEEK_KEYS, *measures, surge_label).dropna(
        subset="surge"
    )
    ranked = with_rank(surges, by=["volume_sum"])
    return ranked.select(*SECTOR_WEEK_KEYS, "position", *measures, "surge").orderBy(
        "position", *SECTOR_KEYS
    )


def sleeping_cells(analysis: SectorAnalysis) -> DataFrame:
    """Return cells that meet the alert rule individually while their sector as a whole does not."""
    keys = (*CELL_KEYS, "sector_key")
    cells = materialize(analysis.cells.select(*keys, "year_week", *MEASURE_COLUMNS))
    # Repartition once so that each cell's weekly totals and baseline share a single shuffle.
    partitioned_cells = repartition_by_site(cells.filter(isnotnull("cell")), keys)
    alerted_cells = analysis.judge_cells(partitioned_cells, (*keys, SITE_KEY)).filter(
        has_alert()
    )
    unalerted_sectors = (
        analysis.judge_cells(cells)
        .filter(~has_alert())
        .select(*SECTOR_KEYS, col("volume_delta").alias("sector_volume_delta"))
    )
    masked_alerts = join_summary(alerted_cells, unalerted_sectors, SECTOR_KEYS, "inner")
    return masked_alerts.select(
        *keys, "year_week", *ANALYSIS_COLUMNS, "sector_volume_delta"
    )


def multi_level_alerts(
    analysis: SectorAnalysis, levels: Sequence[str] = AGGREGATION_LEVELS
) -> DataFrame:
    """Return alerts at aggregation levels above the sector. Each level is a column to group by."""
    unpivoted = analysis.cells.unpivot(
        ["tech", "year_week", *MEASURE_COLUMNS], list(levels), "level", "unit"
    )
    keys = ("level", "tech", "unit")
    alerts = analysis.judge_cells(unpivoted.filter(isnotnull("unit")), keys).filter(
        has_alert()
    )
    return alerts.select(*keys, "year_week", "cell_rows", *ANALYSIS_COLUMNS)
