"""Analyze how load shifted across bands, sectors and technologies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    get,
    isnotnull,
    lit,
    median,
    rank,
    size,
    sort_array,
    struct,
    try_divide,
    when,
)

from sectorwatch.columns import SECTOR_KEYS, SECTOR_WEEK_KEYS
from sectorwatch.functions.numbers import to_hundredths, relative_change, round2
from sectorwatch.functions.windows import window_by
from sectorwatch.operators.alerts import (
    has_volume_alert,
    evaluate_latest_week,
    lost_volume,
)
from sectorwatch.operators.baselines import in_baseline_period, in_latest_week
from sectorwatch.operators.joins import join_summary
from sectorwatch.operators.totals import (
    combine_partials,
    finish_totals,
    aggregate_partial_totals,
    aggregate_totals,
)
from sectorwatch.plans.analysis import SectorAnalysis
from sectorwatch.session import materialize


def alert_loss_by_band(analysis: SectorAnalysis) -> DataFrame:
    """For each volume alert, compute each frequency band's loss against its own unweighted median."""
    partials = materialize(
        aggregate_partial_totals(analysis.cells, (*SECTOR_WEEK_KEYS, "band"))
    )
    sectors = analysis.judge_totals(
        finish_totals(combine_partials(partials, SECTOR_WEEK_KEYS))
    )
    alerted_keys = sectors.filter(has_volume_alert()).select(*SECTOR_KEYS)
    band_weeks = analysis.dated(
        join_summary(finish_totals(partials), alerted_keys, SECTOR_KEYS, "left_semi")
    )

    volume, zero = col("volume_sum"), lit(0.0)
    baseline = round2(median(when(in_baseline_period(analysis.rule), volume)))
    loss_window = window_by(*SECTOR_KEYS).orderBy(desc("lost_volume"))
    return (
        band_weeks.groupBy(*SECTOR_KEYS, "band")
        .agg(
            bool_or(in_latest_week()).alias("reporting"),
            coalesce(F.max(when(in_latest_week(), volume)), zero).alias("band_volume"),
            coalesce(baseline, zero).alias("band_baseline"),
        )
        .withColumn("lost_volume", round2(col("band_baseline") - col("band_volume")))
        .withColumn("loss_rank", rank().over(loss_window).cast("bigint"))
    )


def node_load_shift(latest_deltas: DataFrame) -> DataFrame:
    """For each volume alert, measure whether the node's other sectors absorbed the load or also dropped.

    An ``absorbed_share`` near 1 means that users were still served; a negative value suggests a
    node-wide fault.
    """
    node_window = window_by("tech", "node")

    def sum_over_siblings(value: Column) -> Column:
        return when(
            isnotnull("node"), F.sum(value).over(node_window) - value
        ).otherwise(0)

    gain_hundredths = to_hundredths(col("volume_sum")) - to_hundredths(
        col("volume_baseline")
    )
    sectors = latest_deltas.filter(isnotnull("volume_baseline")).select(
        *SECTOR_KEYS,
        "node",
        "alert",
        lost_volume().alias("lost_volume"),
        sum_over_siblings(lit(1)).alias("siblings"),
        sum_over_siblings(isnotnull("alert").cast("int")).alias("alerted_siblings"),
        (sum_over_siblings(gain_hundredths) / 100).alias("sibling_gain"),
    )
    absorbed_share = when(
        col("siblings") > 0, try_divide("sibling_gain", "lost_volume")
    )
    return (
        sectors.filter(has_volume_alert())
        .drop("alert")
        .withColumn("absorbed_share", absorbed_share)
    )


def technology_fallback(analysis: SectorAnalysis) -> DataFrame:
    """Measure whether load lost by one technology moved to others with the same coverage area.

    Cells are grouped into layers by technology, station and sector. ``companions`` counts the other
    technologies' layers for the same station, sector and week, even if that is not their latest week.
    """
    layer_keys = ("tech", "station_id", "sector")
    totals = aggregate_totals(
        analysis.cells.dropna(subset=["station_id", "sector"]),
        (*layer_keys, "year_week"),
    )
    layer_weeks = evaluate_latest_week(
        analysis.dated(totals), analysis.rule, layer_keys
    ).filter(
        col("year_week").isin(list(analysis.latest_weeks.values()))
        & isnotnull("volume_baseline")
    )
    coverage_window = window_by("station_id", "sector", "year_week")
    layers = sort_array(
        collect_list(struct("lost_volume", "tech")).over(coverage_window)
    )
    alerted_layers = (
        layer_weeks.withColumn("lost_volume", lost_volume())
        .withColumn("layers", layers)
        .filter(has_volume_alert())
        .withColumn(
            "others", F.filter("layers", lambda layer: layer["tech"] != col("tech"))
        )
    )
    companion_gain = aggregate(
        "others.lost_volume", lit(0.0), lambda acc, loss: acc - loss
    )
    top_gainer = get("others", 0)
    return alerted_layers.select(
        *layer_keys,
        "year_week",
        "lost_volume",
        size("others").cast("bigint").alias("companions"),
        round2(companion_gain).alias("companion_gain"),
        when(top_gainer["lost_volume"] < 0, top_gainer["tech"]).alias("main_taker"),
    )


def swapped_sectors(
    latest_deltas: DataFrame, min_ratio: float = 2.0, tolerance: float = 0.3
) -> DataFrame:
    """Find sector pairs on a node whose volumes match each other's baselines, a sign of crossed cables.

    The busy sector's baseline is at least ``min_ratio`` times the quiet sector's, and each volume is
    within ``tolerance`` of the other sector's baseline. A node has at most five sectors to compare.
    """

    def is_within_tolerance(volume: Column, baseline: Column) -> Column:
        return F.abs(relative_change(volume, baseline)) <= tolerance

    def is_swapped_with(candidate: Column) -> Column:
        return (
            (col("volume_baseline") >= candidate["volume_baseline"] * min_ratio)
            & is_within_tolerance(col("volume_sum"), candidate["volume_baseline"])
            & is_within_tolerance(candidate["volume_sum"], col("volume_baseline"))
        )

    sectors = latest_deltas.dropna(subset=["node", "sector"]).filter(
        col("volume_baseline") > 0
    )
    sector_summary = struct("sector", "volume_baseline", "volume_sum")
    return (
        sectors.withColumn(
            "mates", collect_list(sector_summary).over(window_by("tech", "node"))
        )
        .withColumn("quiet", explode(F.filter("mates", is_swapped_with)))
        .select(
            "tech",
            "node",
            col("sector").alias("busy_sector"),
            col("quiet.sector").alias("quiet_sector"),
            col("volume_baseline").alias("busy_baseline"),
            col("quiet.volume_baseline").alias("quiet_baseline"),
            col("volume_sum").alias("busy_volume"),
            col("quiet.volume_sum").alias("quiet_volume"),
        )
    )
