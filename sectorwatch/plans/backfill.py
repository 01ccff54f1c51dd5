"""Point-in-time backfill of past weekly worklists, each using only the rows received before its run.

The cell history is read and aggregated once, grouped by the first run that included each row. Only the
much smaller sector-week sums are then exploded across later runs, within their sector's partition.
The partition count is based on the row count after the explode.
"""

from __future__ import annotations

from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    date_format,
    explode,
    next_day,
    to_date,
    xxhash64,
)

from sectorwatch.columns import (
    ANALYSIS_COLUMNS,
    LOCATION_COLUMNS,
    RAW_ROW_COLUMNS,
    SECTOR_KEYS,
    SECTOR_WEEK_KEYS,
    WORKLIST_ROW_COLUMNS,
)
from sectorwatch.config import DEFAULTS, Settings
from sectorwatch.functions.constants import constant_array, map_lookup
from sectorwatch.functions.sectors import get_cell_sector
from sectorwatch.functions.weeks import parse_week
from sectorwatch.operators.alerts import has_alert, evaluate_latest_week
from sectorwatch.operators.cleaning import clean_text, parse_rows
from sectorwatch.operators.joins import join_summary
from sectorwatch.operators.locality import (
    SITE_KEY,
    repartition_by_site,
    repartition_by_keys,
)
from sectorwatch.operators.ranking import with_rank
from sectorwatch.operators.totals import (
    combine_partials,
    finish_totals,
    aggregate_partial_totals,
)
from sectorwatch.operators.worklist import PRIORITY_COLUMNS, is_actionable
from sectorwatch.session import materialize, run_concurrently
from sectorwatch.sinks.export_folder import ExportFolder


class WeeklyRunHistory:
    """Replays the weekly runs over ``landed_df``: one on each Monday after a week in which rows were received."""

    def __init__(self, landed_df: DataFrame, settings: Settings = DEFAULTS) -> None:
        next_monday = next_day(to_date("received_at"), "Monday")
        self.lines = landed_df.withColumn(
            "first_run", date_format(next_monday, "yyyyMMdd")
        )
        self.settings = settings

    @cached_property
    def latest_weeks(self) -> dict[str, dict[str, str]]:
        """The latest week of each technology as of each run date, in run date order."""
        weeks_by_run, latest_by_tech = {}, {}
        for run_date, tech, week, _ in self._arrivals:
            if week and tech in self.settings.techs:
                latest_by_tech[tech] = max(week, latest_by_tech.get(tech, week))
            weeks_by_run[run_date] = dict(latest_by_tech)
        return weeks_by_run

    def worklists(self) -> DataFrame:
        """Return the rows of all worklists, each with its ``run_date`` and its ``position`` within that run."""
        cleaned_df = repartition_by_site(
            clean_text(self.lines, self.settings), RAW_ROW_COLUMNS
        )
        deduped_df = (
            cleaned_df.groupBy(SITE_KEY, *RAW_ROW_COLUMNS)
            .agg(_min_first_run())
            .drop(SITE_KEY)
        )
        cells_df = parse_rows(deduped_df, self.settings)
        location_groups = cells_df.filter(is_actionable(self.settings)).groupBy(
            *SECTOR_WEEK_KEYS, "node", "station_id", *LOCATION_COLUMNS
        )
        alerted_df = join_summary(
            location_groups.agg(_min_first_run()),
            self._alerts(cells_df),
            SECTOR_WEEK_KEYS,
            "inner",
        )
        sectors_df = alerted_df.filter(col("first_run") <= col("run_date")).select(
            "run_date", *WORKLIST_ROW_COLUMNS
        )

        ranked_df = with_rank(sectors_df, ("run_date", *PRIORITY_COLUMNS))
        first_positions = dict(
            ranked_df.groupBy("run_date").agg(F.min("position")).collect()
        )
        position = (
            col("position") - map_lookup(col("run_date"), first_positions, "bigint") + 1
        )
        return ranked_df.select(
            "run_date", position.alias("position"), *WORKLIST_ROW_COLUMNS
        )

    def write_worklists(self, export_folder: ExportFolder) -> DataFrame:
        """Overwrite the worklist of every run, including empty ones, and return ``worklists``."""
        worklists_df = self.worklists()
        materialized_df = materialize(worklists_df, partition_by=["run_date"])
        worklists_by_run = {
            run_date: materialized_df.filter(col("run_date") == run_date)
            for run_date in self.latest_weeks
        }
        run_concurrently(
            export_folder.spark,
            *(
                partial(export_folder.write_worklist, df, run_date)
                for run_date, df in worklists_by_run.items()
            ),
        )
        return materialized_df.select(worklists_df.columns)

    @cached_property
    def _arrivals(self) -> list[Row]:
        """The latest week and approximate sector-week count received per run and technology, sorted by run."""
        week_label = col("week_label")
        sector_week_hash = xxhash64(
            "node",
            get_cell_sector(col("cell"), self.settings.sector_endings),
            week_label,
        )
        aggregates = (
            F.max(parse_week(week_label)),
            approx_count_distinct(sector_week_hash),
        )
        return sorted(
            self.lines.groupBy("first_run", "tech").agg(*aggregates).collect(),
            key=lambda row: row.first_run,
        )

    def _alerts(self, cells_df: DataFrame) -> DataFrame:
        applicable_runs = F.filter(
            constant_array(self.latest_weeks),
            lambda run_date: run_date >= col("first_run"),
        )
        remaining_run_counts = {
            run_date: count
            for count, run_date in enumerate(reversed(self.latest_weeks), 1)
        }
        exploded_row_count = sum(
            remaining_run_counts[run_date] * sector_week_count
            for run_date, _, _, sector_week_count in self._arrivals
        )
        partials_df = repartition_by_keys(
            aggregate_partial_totals(cells_df, (*SECTOR_WEEK_KEYS, "first_run")),
            SECTOR_KEYS,
            exploded_row_count,
        )
        cumulative_df = combine_partials(
            partials_df.withColumn("run_date", explode(applicable_runs)),
            (*SECTOR_WEEK_KEYS, "run_date"),
        )
        latest_week = map_lookup(
            col("run_date"), self.latest_weeks, "map<string,string>"
        )[col("tech")]
        totals_df = finish_totals(cumulative_df).withColumn("latest_week", latest_week)
        evaluated_df = evaluate_latest_week(
            totals_df, self.settings.rule, (*SECTOR_KEYS, "run_date")
        )
        return evaluated_df.filter(has_alert()).select(
            "run_date", *SECTOR_WEEK_KEYS, *ANALYSIS_COLUMNS
        )


def _min_first_run() -> Column:
    return F.min("first_run").alias("first_run")
