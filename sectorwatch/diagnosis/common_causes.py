"""Distinguish single-sector faults from causes shared by many sectors."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    grouping,
    isnull,
    struct,
    try_divide,
    when,
)

from sectorwatch.columns import SECTOR_KEYS
from sectorwatch.functions.numbers import relative_change, round2
from sectorwatch.operators.alerts import has_alert, has_volume_alert
from sectorwatch.operators.joins import join_summary
from sectorwatch.operators.statistics import exact_medians, summarize_value_counts
from sectorwatch.plans.analysis import SectorAnalysis
from sectorwatch.session import checkpoint

_AREA_KEYS = ("tech", "area_code")
_ATTRIBUTE_KEYS = ("tech", "area_code", "urban_class", "band")


def peer_adjusted_drops(analysis: SectorAnalysis, min_peers: int = 5) -> DataFrame:
    """Compare each volume alert with the median change of sectors in the same technology and area.

    ``is_local`` is true if the drop still meets the rule after adjusting for the area's change. A
    sector's area is the most frequent area code among its cells in the latest week.
    """
    sector_areas = summarize_value_counts(
        analysis.latest(analysis.cells), SECTOR_KEYS, "area_code"
    )
    sectors = checkpoint(
        analysis.latest_deltas.join(sector_areas, list(SECTOR_KEYS)).select(
            *SECTOR_KEYS,
            col("common_value").alias("area_code"),
            "volume_delta",
            "alert",
        )
    )
    medians = exact_medians(
        sectors.dropna(subset="area_code"), _AREA_KEYS, "volume_delta", sectors.count()
    )
    peer_groups = medians.select(
        *_AREA_KEYS,
        col("values").alias("peers"),
        round2(col("median")).alias("peer_delta"),
    )
    is_comparable = (col("peers") >= min_peers) & (col("peer_delta") > -1)
    adjusted_delta = relative_change(1 + col("volume_delta"), 1 + col("peer_delta"))
    return (
        join_summary(
            sectors.filter(has_volume_alert()).drop("alert"), peer_groups, _AREA_KEYS
        )
        .fillna(0, ["peers"])
        .withColumn("adjusted_delta", when(is_comparable, adjusted_delta))
        .withColumn("is_local", col("adjusted_delta") <= analysis.rule.max_delta)
    )


def alert_hotspots(
    latest_detail: DataFrame, min_alerts: int = 3, min_lift: int = 2
) -> DataFrame:
    """Return combinations of technology, area, urban class and band with an elevated alert rate.

    A null attribute in the output is a wildcard. ``lift`` is the fraction of alerted sectors within the
    combination divided by the network-wide fraction.
    """
    sector = struct(*SECTOR_KEYS).alias("sector")
    attributes = checkpoint(
        latest_detail.select(
            sector, has_alert().alias("alerted"), *_ATTRIBUTE_KEYS
        ).distinct()
    )
    count_exprs = (
        count("*").alias("sectors"),
        count_if("alerted").alias("alerted_sectors"),
    )
    total_sectors, total_alerted = (
        attributes.select("sector", "alerted").distinct().agg(*count_exprs).first()
    )

    grouping_sets = [
        ["sector", "alerted", *group_columns]
        for size in range(1, len(_ATTRIBUTE_KEYS) + 1)
        for group_columns in combinations(_ATTRIBUTE_KEYS, size)
    ]
    has_null_group_key = greatest(
        *((grouping(name) == 0) & isnull(name) for name in _ATTRIBUTE_KEYS)
    )
    sector_groups = (
        attributes.groupingSets(grouping_sets, "sector", "alerted", *_ATTRIBUTE_KEYS)
        .agg(has_null_group_key.alias("fixes_a_null"))
        .filter(~col("fixes_a_null"))
    )
    # Cross-multiply as whole numbers so that rounding cannot exclude a lift exactly at the threshold.
    observed = col("alerted_sectors").cast("decimal(18,0)") * total_sectors
    expected = col("sectors").cast("decimal(18,0)") * total_alerted
    return (
        sector_groups.groupBy(*_ATTRIBUTE_KEYS)
        .agg(*count_exprs)
        .filter(
            (col("alerted_sectors") >= min_alerts) & (observed >= expected * min_lift)
        )
        .withColumn(
            "lift", try_divide(observed.cast("double"), expected.cast("double"))
        )
    )
