"""Compute each sector's baseline load as the exact median of its earlier weeks.

Baselines are computed over weekly totals, never over cell rows, so each window partition holds one
row per calendar week regardless of how many cells the sector has. The same applies to any other
entity identified by ``keys``, such as a cell or a municipality.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, lit, percentile, when

from sectorwatch.columns import BASELINE_COLUMNS, SECTOR_KEYS, TOTAL_COLUMNS
from sectorwatch.config import DEFAULTS, AlertRule
from sectorwatch.functions.constants import map_lookup
from sectorwatch.functions.numbers import round2
from sectorwatch.functions.weeks import is_iso_week, week_index, week_key
from sectorwatch.functions.windows import window_by


def count_rows_by_week(text_df: DataFrame) -> DataFrame:
    """Count ``report_rows`` per technology and valid ``year_week``."""
    grouped = text_df.withColumn("year_week", week_key(col("week_label"))).groupBy(
        "tech", "year_week"
    )
    # Tying the check to the count prevents predicate pushdown, so it runs once per week, not once per row.
    valid_row_count = when(is_iso_week(col("year_week")), count("*")).alias(
        "report_rows"
    )
    return grouped.agg(valid_row_count).filter(isnotnull("report_rows"))


def with_latest_week(df: DataFrame, latest_weeks: Mapping[str, str]) -> DataFrame:
    """Add each technology's ``latest_week`` from a literal map, avoiding a join."""
    return df.withColumn("latest_week", map_lookup(col("tech"), latest_weeks))


def in_latest_week() -> Column:
    """Check whether a row is in the latest week. Requires the ``latest_week`` column."""
    return col("year_week") == col("latest_week")


def in_baseline_period(rule: AlertRule = DEFAULTS.rule) -> Column:
    """Check whether a row is in the baseline period. Requires the ``latest_week`` column."""
    week = col("year_week")
    latest_week = col("latest_week")
    if rule.lookback_weeks is None:
        return week < latest_week
    return (week_index(latest_week) - week_index(week)).between(1, rule.lookback_weeks)


def filter_baseline_period(df: DataFrame, rule: AlertRule = DEFAULTS.rule) -> DataFrame:
    """Keep only the rows in the baseline period."""
    return df.filter(in_baseline_period(rule))


def with_baseline(
    totals_df: DataFrame,
    rule: AlertRule = DEFAULTS.rule,
    keys: Sequence[str] = SECTOR_KEYS,
) -> DataFrame:
    """Add each entity's ``history_weeks``, three baselines and ``last_week`` to all of its rows.

    ``totals_df`` must have one row per entity and week, and include ``latest_week``. Baselines are
    null for entities with insufficient history. Missing weeks are ignored, not treated as zero.
    """
    entity_window = window_by(*keys)
    baseline_cols = _baseline_columns(entity_window, in_baseline_period(rule), rule)
    return totals_df.withColumns(
        {**baseline_cols, "last_week": F.max("year_week").over(entity_window)}
    )


def with_running_baseline(
    totals_df: DataFrame, rule: AlertRule = DEFAULTS.rule
) -> DataFrame:
    """Add point-in-time baselines to each sector-week, computed from its preceding weeks only."""
    frame_start = (
        Window.unboundedPreceding
        if rule.lookback_weeks is None
        else -rule.lookback_weeks
    )
    history_window = (
        window_by(*SECTOR_KEYS).orderBy("week_index").rangeBetween(frame_start, -1)
    )
    indexed_df = totals_df.withColumn("week_index", week_index(col("year_week")))
    return indexed_df.withColumns(_baseline_columns(history_window, lit(True), rule))


def get_last_reported_rows(baselines_df: DataFrame) -> DataFrame:
    """Return the row for each entity's last reported week from the output of ``with_baseline``."""
    return baselines_df.filter(col("year_week") == col("last_week"))


def compute_sector_baseline(
    totals_df: DataFrame, rule: AlertRule = DEFAULTS.rule
) -> DataFrame:
    """Return the three baselines for each sector with sufficient history, one row per sector."""
    sectors_df = get_last_reported_rows(
        with_baseline(filter_baseline_period(totals_df, rule), rule)
    )
    eligible_df = sectors_df.filter(col("history_weeks") >= rule.min_history_weeks)
    return eligible_df.select(
        *SECTOR_KEYS, "latest_week", "history_weeks", *BASELINE_COLUMNS
    )


def week_weight(rule: AlertRule) -> Column:
    """Return the frequency weight of a weekly total in the median."""
    return col("cell_rows") if rule.weighting == "cell" else lit(1)


def _baseline_columns(
    window: WindowSpec, condition: Column, rule: AlertRule
) -> dict[str, Column]:
    history_weeks = count(when(condition, 1)).over(window)
    columns = {"history_weeks": history_weeks}
    for baseline_col, total_col in zip(BASELINE_COLUMNS, TOTAL_COLUMNS):
        median = percentile(
            when(condition, col(total_col)), 0.5, week_weight(rule)
        ).over(window)
        columns[baseline_col] = when(
            history_weeks >= rule.min_history_weeks, round2(median)
        )
    return columns
