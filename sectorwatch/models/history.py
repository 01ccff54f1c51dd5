"""Outlier detection and trend estimation within each sector's history."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    median,
    regr_intercept,
    regr_r2,
    regr_slope,
    try_divide,
    when,
)

from sectorwatch.columns import SECTOR_KEYS, SECTOR_WEEK_KEYS
from sectorwatch.functions.weeks import week_index
from sectorwatch.functions.windows import window_by
from sectorwatch.models import MIN_WEEKS
from sectorwatch.operators.baselines import filter_baseline_period
from sectorwatch.plans.analysis import SectorAnalysis

# Makes the median absolute deviation comparable to a standard deviation (Iglewicz and Hoaglin).
_NORMAL_QUARTILE = 0.6745


def robust_volume_outliers(totals: DataFrame, max_score: float = 3.5) -> DataFrame:
    """Return the sector-weeks whose volume is a high or low outlier for that sector.

    ``score`` is the modified z-score. A sector whose median absolute deviation is 0 has no outliers.
    """
    sector_window = window_by(*SECTOR_KEYS)
    deviation = col("volume_sum") - col("volume_median")
    return (
        totals.withColumns(
            {
                "weeks": count("*").over(sector_window),
                "volume_median": median("volume_sum").over(sector_window),
            }
        )
        .filter(col("weeks") >= MIN_WEEKS)
        .withColumn("volume_spread", median(F.abs(deviation)).over(sector_window))
        .withColumn("score", try_divide(_NORMAL_QUARTILE * deviation, "volume_spread"))
        .filter(F.abs("score") > max_score)
        .select(
            *SECTOR_WEEK_KEYS,
            "volume_sum",
            "availability_mean",
            "volume_median",
            "volume_spread",
            "score",
        )
    )


def sector_volume_trends(analysis: SectorAnalysis) -> DataFrame:
    """Fit a least-squares trend to each sector's history to detect changes too gradual to trigger an alert.

    ``slope`` is in gigabytes per calendar week, and ``latest_level`` is the fitted value for the
    latest week.
    """
    history = filter_baseline_period(
        analysis.dated(analysis.totals), analysis.rule
    ).withColumn(
        "offset", week_index(col("year_week")) - week_index(col("latest_week"))
    )
    has_variance = F.min("volume_sum") < F.max("volume_sum")
    trends = history.groupBy(*SECTOR_KEYS).agg(
        count("*").alias("history_weeks"),
        when(has_variance, regr_slope("volume_sum", "offset"))
        .otherwise(0.0)
        .alias("slope"),
        regr_intercept("volume_sum", "offset").alias("latest_level"),
        when(has_variance, regr_r2("volume_sum", "offset")).alias("r_squared"),
    )
    return trends.filter(col("history_weeks") >= MIN_WEEKS)
