"""Reports on the latest week's alerts, aggregated by location."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, desc, grouping, when

from sectorwatch.columns import SECTOR_KEYS
from sectorwatch.functions.numbers import to_hundredths
from sectorwatch.functions.windows import window_by
from sectorwatch.operators.alerts import has_alert, has_volume_alert, lost_volume
from sectorwatch.operators.joins import join_summary
from sectorwatch.operators.ranking import with_rank
from sectorwatch.operators.shaping import suffix_columns, union_reports
from sectorwatch.operators.worklist import filter_actionable, is_actionable
from sectorwatch.plans.analysis import SectorAnalysis
from sectorwatch.session import checkpoint

_GEOGRAPHY_COLUMNS = ("region", "area_code", "municipality_code")


def top_losses_per_area(analysis: SectorAnalysis, top_n: int = 5) -> DataFrame:
    """Return each area's ``top_n`` actionable sectors by lost data volume, including ties.

    Spark applies the rank limit within each partition before the shuffle, so large areas stay cheap.
    """
    actionable_df = filter_actionable(analysis.latest_detail, analysis.settings).filter(
        has_volume_alert()
    )
    losses_df = checkpoint(
        actionable_df.select(
            "area_code", *SECTOR_KEYS, lost_volume().alias("lost_volume"), "alert"
        ).distinct()
    )
    rank = F.rank().over(window_by("area_code").orderBy(desc("lost_volume")))
    top_losses_df = losses_df.withColumn("area_rank", rank).filter(
        col("area_rank") <= top_n
    )
    area_counts_df = losses_df.groupBy("area_code").agg(
        count("*").alias("area_sectors")
    )
    return join_summary(top_losses_df, area_counts_df, ["area_code"]).select(
        "area_code",
        *SECTOR_KEYS,
        col("area_rank").cast("bigint"),
        "lost_volume",
        "alert",
        "area_sectors",
    )


def build_station_visit_plan(analysis: SectorAnalysis) -> DataFrame:
    """Rank the stations with actionable sectors by the lost volume that a site visit could recover.

    ``sectors`` and ``lost_volume`` are also pivoted by inspected technology into columns such as
    ``sectors_4g``. A sector that spans several stations is counted at each one with its full loss.
    """
    actionable_df = filter_actionable(analysis.latest_detail, analysis.settings).dropna(
        subset="station_id"
    )
    loss = (
        when(has_volume_alert(), to_hundredths(lost_volume()))
        .otherwise(0.0)
        .alias("loss")
    )
    tech_totals_df = checkpoint(
        actionable_df.select("station_id", *SECTOR_KEYS, loss)
        .distinct()
        .groupBy("station_id", "tech")
        .agg(count("*").alias("sectors"), F.sum("loss").alias("lost_volume"))
    )
    per_tech_dfs = [
        suffix_columns(
            tech_totals_df.filter(col("tech") == feed.tech),
            feed.tech.lower(),
            ("station_id", "tech"),
        )
        for feed in analysis.settings.feeds
        if feed.inspected
    ]
    union_df = union_reports([tech_totals_df, *per_tech_dfs]).drop("tech").fillna(0)
    sum_exprs = [
        (F.sum(name) / 100 if name.startswith("lost_volume") else F.sum(name)).alias(
            name
        )
        for name in union_df.columns[1:]
    ]
    stations_df = union_df.groupBy("station_id").agg(*sum_exprs)
    return with_rank(stations_df, by=["lost_volume", "sectors"]).orderBy(
        "position", "station_id"
    )


def alert_geography_rollup(analysis: SectorAnalysis) -> DataFrame:
    """Count reporting, alerted and actionable sectors at municipality, area, region and network level.

    A sector whose cells span several locations counts once in each location and once in their parent.
    Each sector is therefore rolled up separately first, so the final aggregation only counts rows.
    """
    level = (
        when(grouping("region") == 1, "network")
        .when(grouping("area_code") == 1, "region")
        .when(grouping("municipality_code") == 1, "area")
        .otherwise("municipality")
    )
    cells_df = analysis.latest_detail.withColumn(
        "listed", has_alert() & is_actionable(analysis.settings)
    )
    grouping_sets = [
        [*SECTOR_KEYS, *_GEOGRAPHY_COLUMNS[:depth]]
        for depth in range(len(_GEOGRAPHY_COLUMNS) + 1)
    ]
    sectors_df = cells_df.groupingSets(
        grouping_sets, *SECTOR_KEYS, *_GEOGRAPHY_COLUMNS
    ).agg(
        level.alias("level"),
        bool_or(has_alert()).alias("alerted"),
        bool_or("listed").alias("listed"),
    )
    return sectors_df.groupBy("level", *_GEOGRAPHY_COLUMNS).agg(
        count("*").alias("sectors"),
        count_if("alerted").alias("alerted_sectors"),
        count_if("listed").alias("listed_sectors"),
        (count_if("alerted") / count("*")).alias("alert_rate"),
    )
