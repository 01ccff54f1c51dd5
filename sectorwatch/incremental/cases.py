"""Alert case tracking. A case opens when a sector starts alerting and closes when it stops."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    count,
    datediff,
    desc,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    min_by,
    row_number,
    struct,
    to_date,
    when,
)

from sectorwatch.columns import DELTA_COLUMNS, SECTOR_KEYS, SECTOR_WEEK_KEYS
from sectorwatch.filesystem import HadoopPath
from sectorwatch.functions.weeks import week_end_date
from sectorwatch.functions.windows import window_by
from sectorwatch.operators.alerts import has_alert
from sectorwatch.sinks.versioned import VersionedTable

EVALUATED_WEEK_COLUMNS = (*SECTOR_WEEK_KEYS, *DELTA_COLUMNS, "alert")

_CASE_FIELDS = (
    "case_no",
    "opened_week",
    "last_alert_week",
    "closed_week",
    "alert_weeks",
    "first_alert",
    "worst_volume_delta",
    "worst_traffic_delta",
)


class CaseTable:
    """A persisted table of alert cases, built once from history and then updated weekly.

    Both steps take sector-weeks with the columns in ``EVALUATED_WEEK_COLUMNS``. A week with no data
    for a sector neither closes nor extends its case.
    """

    def __init__(self, root: HadoopPath) -> None:
        self.table = VersionedTable(root, replace=True)

    def rebuild(self, weeks_df: DataFrame) -> None:
        """Overwrite the table with the cases found in ``weeks_df``."""
        self.table.write(find_cases(weeks_df))

    def merge_week(self, week_df: DataFrame) -> None:
        """Open, extend and close cases based on ``week_df``, which must have at most one row per sector."""
        self.table.write(update_cases(self.read(), week_df))

    def read(self) -> DataFrame:
        """Return all cases. ``closed_week`` is null for open cases."""
        return self.table.read()


def find_cases(weeks_df: DataFrame) -> DataFrame:
    """Return one case for each run of consecutive reported weeks in which a sector has an alert."""
    return (
        _with_closing_week(weeks_df)
        .groupBy(*SECTOR_KEYS, "closed_week")
        .agg(
            F.min("year_week").alias("opened_week"),
            F.max("year_week").alias("last_alert_week"),
            count("*").alias("alert_weeks"),
            min_by("alert", "year_week").alias("first_alert"),
            *(F.min(delta).alias(f"worst_{delta}") for delta in DELTA_COLUMNS),
        )
        .withColumn("case_no", _case_number())
        .select(*SECTOR_KEYS, *_CASE_FIELDS)
    )


def update_cases(cases_df: DataFrame, week_df: DataFrame) -> DataFrame:
    """Apply one week of results to ``cases_df``. Reapplying an already processed week is a no-op."""
    latest_case_no = F.max("case_no").over(window_by(*SECTOR_KEYS))
    joined_df = cases_df.withColumn("newest_case", latest_case_no).join(
        week_df.select(*EVALUATED_WEEK_COLUMNS), list(SECTOR_KEYS), "full"
    )

    year_week = col("year_week")
    should_apply = col("case_no").eqNullSafe(col("newest_case")) & (
        year_week > coalesce("closed_week", "last_alert_week", lit(""))
    )
    is_open = isnotnull("case_no") & isnull("closed_week")
    current_fields = {name: col(name) for name in _CASE_FIELDS}
    updated_fields = {
        "last_alert_week": year_week,
        "alert_weeks": col("alert_weeks") + 1,
        **{f"worst_{delta}": least(f"worst_{delta}", delta) for delta in DELTA_COLUMNS},
    }
    new_case_fields = {
        "case_no": coalesce("case_no", lit(0)) + 1,
        "opened_week": year_week,
        "last_alert_week": year_week,
        "closed_week": lit(None),
        "alert_weeks": lit(1),
        "first_alert": col("alert"),
        **{f"worst_{delta}": col(delta) for delta in DELTA_COLUMNS},
    }
    existing_case = (
        when(
            should_apply & is_open & has_alert(),
            _build_case_struct(current_fields | updated_fields),
        )
        .when(
            should_apply & is_open,
            _build_case_struct(current_fields | {"closed_week": year_week}),
        )
        .when(isnotnull("case_no"), _build_case_struct(current_fields))
    )
    new_case = when(
        should_apply & ~is_open & has_alert(), _build_case_struct(new_case_fields)
    )
    return joined_df.select(
        *SECTOR_KEYS, inline(array_compact(array(existing_case, new_case)))
    )


def join_case_inspections(weeks_df: DataFrame, inspections_df: DataFrame) -> DataFrame:
    """Return each case in ``weeks_df`` with a summary of the field inspections for its alerted weeks.

    ``days_to_visit`` is the number of days from the end of the opening week to the first visit. ``fault_found``
    is the latest non-null result, with null timestamps ordered first. ``waiting`` flags open cases with no visit.
    """
    join_keys = ["tech", "node", "sector", "year_week"]
    inspection_result = when(
        isnotnull("fault_found"), struct("visited_at", "inspection_id", "fault_found")
    )
    visits_df = inspections_df.groupBy(join_keys).agg(
        count("*").alias("visits"),
        F.min("visited_at").alias("first_visit"),
        F.max(inspection_result).alias("verdict"),
    )
    cases_df = (
        _with_closing_week(weeks_df)
        .join(visits_df, join_keys, "left")
        .groupBy(*SECTOR_KEYS, "closed_week")
        .agg(
            F.min("year_week").alias("opened_week"),
            coalesce(F.sum("visits"), lit(0)).alias("visits"),
            to_date(F.min("first_visit")).alias("first_visit_day"),
            F.max("verdict")["fault_found"].alias("fault_found"),
        )
    )
    return cases_df.select(
        *SECTOR_KEYS,
        _case_number().alias("case_no"),
        "opened_week",
        "closed_week",
        "visits",
        "first_visit_day",
        datediff("first_visit_day", week_end_date(col("opened_week")))
        .cast("bigint")
        .alias("days_to_visit"),
        "fault_found",
        (isnull("closed_week") & (col("visits") == 0)).alias("waiting"),
    )


def _with_closing_week(weeks_df: DataFrame) -> DataFrame:
    """Return the alerted weeks with ``closed_week``, the sector's next alert-free week, which groups them by case."""
    latest_first_window = window_by(*SECTOR_KEYS).orderBy(desc("year_week"))
    next_alert_free_week = F.min(when(~has_alert(), col("year_week"))).over(
        latest_first_window
    )
    return weeks_df.withColumn("closed_week", next_alert_free_week).filter(has_alert())


def _case_number() -> Column:
    return (
        row_number().over(window_by(*SECTOR_KEYS).orderBy("opened_week")).cast("bigint")
    )


def _build_case_struct(fields: dict[str, Column]) -> Column:
    return struct(*(fields[name].alias(name) for name in _CASE_FIELDS))
