"""Completeness checks for missing or stale weekly data from cells and sectors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lag,
    lead,
    lit,
    sequence,
    try_divide,
    when,
)

from sectorwatch.columns import CELL_KEYS, SECTOR_KEYS
from sectorwatch.functions.weeks import week_from_index, week_index
from sectorwatch.functions.windows import window_by
from sectorwatch.operators.series import group_consecutive_weeks
from sectorwatch.plans.analysis import SectorAnalysis


def feed_completeness(df: DataFrame) -> DataFrame:
    """Count the cells that reported, appeared and disappeared per feed and calendar week.

    The alert rule treats a feed's maximum week as the latest, even if most of its data has not arrived
    yet. Such a week has a ``coverage`` (cell count relative to the previous week) well below 1.
    """
    week_idx = col("week_index")
    cell_window = window_by(*CELL_KEYS).orderBy(week_idx)
    weekly_counts_df = (
        df.select(*CELL_KEYS, week_index(col("year_week")).alias("week_index"))
        .distinct()
        .withColumn("stayed", lag(week_idx).over(cell_window).eqNullSafe(week_idx - 1))
        .groupBy("tech", "week_index")
        .agg(count("*").alias("cells"), count_if("stayed").alias("stayed"))
    )

    # Fill calendar gaps by exploding each reported week into itself and the empty weeks that follow it.
    feed_window = window_by("tech").orderBy(week_idx)
    week_offset = col("step")
    calendar_df = (
        weekly_counts_df.withColumn(
            "empty_after",
            coalesce(lead(week_idx).over(feed_window) - week_idx - 1, lit(0)),
        )
        .withColumn("step", explode(sequence(lit(0), "empty_after")))
        .select(
            "tech",
            (week_idx + week_offset).alias("week_index"),
            *(
                when(week_offset == 0, col(name)).otherwise(0).alias(name)
                for name in ("cells", "stayed")
            ),
        )
    )
    prev_cell_count = lag("cells", default=0).over(feed_window)
    return calendar_df.select(
        "tech",
        week_from_index(week_idx).alias("year_week"),
        "cells",
        (col("cells") - col("stayed")).alias("appeared"),
        (prev_cell_count - col("stayed")).alias("vanished"),
        try_divide("cells", prev_cell_count).alias("coverage"),
        lead(week_idx).over(feed_window).isNull().alias("is_latest"),
    )


def reporting_gaps(totals_df: DataFrame) -> DataFrame:
    """Find each sector's gaps of one or more missing weeks between two reported weeks."""
    sector_window = window_by(*SECTOR_KEYS).orderBy("year_week")
    week_idx = col("week_index")
    prev_week_idx = col("index_before")
    lagged_df = totals_df.withColumn(
        "week_index", week_index(col("year_week"))
    ).withColumns(
        {
            "index_before": lag(week_idx).over(sector_window),
            "volume_before": lag("volume_sum").over(sector_window),
        }
    )
    return lagged_df.filter(week_idx - prev_week_idx > 1).select(
        *SECTOR_KEYS,
        week_from_index(prev_week_idx + 1).alias("first_missing"),
        week_from_index(week_idx - 1).alias("last_missing"),
        (week_idx - prev_week_idx - 1).alias("missing_weeks"),
        "volume_before",
        col("volume_sum").alias("volume_after"),
    )


def frozen_counters(analysis: SectorAnalysis, min_weeks: int = 3) -> DataFrame:
    """Find consecutive weeks in which a cell reports identical load, which can mask a real drop."""
    active_cells_df = analysis.newest_cells.dropna(subset=["node", "cell"]).filter(
        col("volume") > 0
    )
    streaks_df = group_consecutive_weeks(
        active_cells_df, (*CELL_KEYS, "volume", "traffic")
    ).filter(col("weeks") >= min_weeks)
    return analysis.dated(streaks_df).select(
        *CELL_KEYS,
        "first_week",
        "last_week",
        "weeks",
        "volume",
        "traffic",
        (col("last_week") == col("latest_week")).alias("ongoing"),
    )
