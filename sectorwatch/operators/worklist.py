"""Build the ranked worklist of sectors to inspect from cell-level detail."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, desc_nulls_last, isnull, when

from sectorwatch.columns import LOCATION_COLUMNS, SECTOR_KEYS, WORKLIST_ROW_COLUMNS
from sectorwatch.config import DEFAULTS, Settings
from sectorwatch.functions.sectors import is_partner_site
from sectorwatch.operators.alerts import has_alert
from sectorwatch.operators.ranking import with_rank

# Prioritize by baseline load rather than by steepest drop: repairing the busiest sector recovers the most.
PRIORITY_COLUMNS = ("volume_baseline", "traffic_baseline")


def in_inspected_feed(settings: Settings = DEFAULTS) -> Column:
    """Return whether field teams inspect the row's technology."""
    return col("tech").isin([feed.tech for feed in settings.feeds if feed.inspected])


def is_actionable(settings: Settings = DEFAULTS) -> Column:
    """Return whether the row is in an inspected feed, is not on a partner site and is not excluded."""
    return (
        in_inspected_feed(settings) & ~is_partner_site(col("node")) & ~col("excluded")
    )


def filter_actionable(detail_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Keep cell rows with an alert, unless they are excluded, on a partner's node or in a retired feed."""
    return detail_df.filter(has_alert() & is_actionable(settings))


def select_worklist_columns(detail_df: DataFrame) -> DataFrame:
    """Select the sector-level columns, dropping the cell-level ones."""
    return detail_df.select(*WORKLIST_ROW_COLUMNS)


def collapse_to_sectors(detail_df: DataFrame) -> DataFrame:
    """Deduplicate to one row per sector, or several if its cells differ in station or location."""
    return select_worklist_columns(detail_df).distinct()


def sort_worklist(sectors_df: DataFrame) -> DataFrame:
    """Sort by priority, breaking ties by sector, station and location for a deterministic order."""
    return sectors_df.orderBy(
        *map(desc_nulls_last, PRIORITY_COLUMNS),
        *SECTOR_KEYS,
        "station_id",
        *LOCATION_COLUMNS,
    )


def rank_worklist(sectors_df: DataFrame) -> DataFrame:
    """Sort by priority and add the rank as ``position``. Ties share a rank."""
    return sort_worklist(with_rank(sectors_df, PRIORITY_COLUMNS))


def build_alert_worklist(
    detail_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the ranked sectors to inspect. A sector is listed if any of its cells has an actionable alert."""
    return rank_worklist(collapse_to_sectors(filter_actionable(detail_df, settings)))


def compare_worklists(earlier_df: DataFrame, later_df: DataFrame) -> DataFrame:
    """Classify each sector on either ranked worklist as ``new``, ``still_listed`` or ``gone``."""

    def select_comparison_columns(worklist_df: DataFrame, prefix: str) -> DataFrame:
        column_mapping = {
            "year_week": f"{prefix}_week",
            "alert": f"{prefix}_alert",
            "position": f"{prefix}_position",
        }
        return (
            worklist_df.select(*SECTOR_KEYS, *column_mapping)
            .distinct()
            .withColumnsRenamed(column_mapping)
        )

    joined_df = select_comparison_columns(earlier_df, "earlier").join(
        select_comparison_columns(later_df, "later"), list(SECTOR_KEYS), "full"
    )
    status = (
        when(isnull("earlier_position"), "new")
        .when(isnull("later_position"), "gone")
        .otherwise("still_listed")
    )
    return joined_df.select(
        *SECTOR_KEYS, status.alias("status"), *joined_df.drop(*SECTOR_KEYS).columns
    )
