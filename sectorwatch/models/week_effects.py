"""Decompose volumes into sector levels and weekly factors using Tukey's median polish."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    col,
    exp,
    inline,
    log,
    sort_array,
    try_divide,
    zip_with,
)

from sectorwatch.columns import SECTOR_KEYS, SECTOR_WEEK_KEYS
from sectorwatch.functions.arrays import median_of_sorted
from sectorwatch.functions.constants import constant_array
from sectorwatch.operators.series import collect_sector_series
from sectorwatch.operators.statistics import exact_medians
from sectorwatch.plans.analysis import SectorAnalysis
from sectorwatch.session import materialize

MEDIAN_POLISH_ITERATIONS = 10


def sector_and_week_effects(analysis: SectorAnalysis) -> DataFrame:
    """Decompose each positive volume into ``sector_level * week_factor * residual_ratio``.

    The week factor absorbs network-wide effects such as holidays, so the residual is sector-specific.
    Each technology is fitted separately on log volumes.

    The series are collected and materialized once, so each iteration computes sector effects without
    a shuffle. Only the week effects, one per technology and calendar week, carry over between iterations.
    """
    weeks = analysis.weeks
    techs = analysis.settings.techs
    week_idx = array_position(constant_array(weeks), col("year_week")) - 1
    tech_idx = array_position(constant_array(techs), col("tech")) - 1
    # The slot is the index of a (technology, week) pair in the flat list of week effects.
    slot = (tech_idx * len(weeks) + week_idx).cast("int").alias("slot")
    positive_df = analysis.totals.filter(col("volume_sum") > 0)
    series_df = materialize(
        collect_sector_series(
            positive_df, "volume_sum", slot, log("volume_sum").alias("log_volume")
        )
    )
    sector_count = series_df.count()

    week_effects = [0.0] * (len(techs) * len(weeks))
    for _ in range(MEDIAN_POLISH_ITERATIONS):
        fitted_df = _with_sector_effect(series_df, week_effects)
        residuals_df = fitted_df.withColumn(
            "rest", col("log_volume") - col("sector_effect")
        )
        for row in exact_medians(
            residuals_df, ["slot"], "rest", largest_group=sector_count
        ).collect():
            week_effects[row.slot] = row.median

    level = exp("sector_effect")
    factor = exp(constant_array(week_effects, "double")[col("slot")])
    return fitted_df.select(
        *SECTOR_WEEK_KEYS,
        "volume_sum",
        level.alias("sector_level"),
        factor.alias("week_factor"),
        try_divide("volume_sum", level * factor).alias("residual_ratio"),
    )


def _with_sector_effect(
    series_df: DataFrame, week_effects: Sequence[float]
) -> DataFrame:
    """Explode to one row per sector-week, adding the sector's median residual after removing week effects."""
    effects = constant_array(week_effects, "double")
    residuals = zip_with(
        "series.log_volume", "series.slot", lambda value, slot: value - effects[slot]
    )
    return (
        series_df.withColumn("rests", sort_array(residuals))
        .withColumn("sector_effect", median_of_sorted(col("rests")))
        .select(*SECTOR_KEYS, "sector_effect", inline("series"))
    )
