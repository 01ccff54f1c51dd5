"""Reports on weekly network load by station, region and band."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    try_divide,
    when,
)

from sectorwatch.columns import TOTAL_COLUMNS
from sectorwatch.functions.numbers import to_hundredths, relative_change
from sectorwatch.functions.weeks import week_index
from sectorwatch.functions.windows import window_by
from sectorwatch.operators.totals import aggregate_totals

_REGION_WEEK_KEYS = ("region", "tech", "year_week")

# 2^14 registers give a standard error of 0.8% with a 16 KB sketch.
_SKETCH_BITS = 14
# Bounds the relative rank error of each quantile at 0.05%.
_QUANTILE_ACCURACY = 2000
_QUANTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def technologies_side_by_side(cells_df: DataFrame, techs: Sequence[str]) -> DataFrame:
    """Pivot measures by technology into one row per station and week, with columns such as ``volume_4g``.

    A technology's three columns are null if it has no rows for that station and week.
    """
    group_keys = ("station_id", "year_week")
    totals_df = aggregate_totals(
        cells_df.filter(isnotnull("station_id")), (*group_keys, "tech")
    )
    pivot_exprs = [
        F.max(when(col("tech") == tech, col(total_col))).alias(
            f"{measure}_{tech.lower()}"
        )
        for tech in techs
        for measure, total_col in zip(
            ("volume", "traffic", "availability"), TOTAL_COLUMNS
        )
    ]
    return totals_df.groupBy(*group_keys).agg(*pivot_exprs)


def network_weekly_trend(cells_df: DataFrame) -> DataFrame:
    """Aggregate weekly totals per region and technology, with week-over-week change and volume share.

    The change is relative to the previous calendar week, and is null if that week has no load.
    """
    prev_week_window = _region_tech_window().rangeBetween(-1, -1)

    def week_over_week_change(total_col: str) -> Column:
        return relative_change(col(total_col), F.max(total_col).over(prev_week_window))

    region_volume_hundredths = F.sum(to_hundredths(col("volume_sum"))).over(
        window_by("region", "year_week")
    )
    return aggregate_totals(cells_df, _REGION_WEEK_KEYS).withColumns(
        {
            "volume_change": week_over_week_change("volume_sum"),
            "traffic_change": week_over_week_change("traffic_sum"),
            "volume_share": try_divide("volume_sum", region_volume_hundredths / 100),
        }
    )


def approx_active_cells(cells_df: DataFrame) -> DataFrame:
    """Estimate each region's distinct cells with positive volume, per week and over a rolling four-week window.

    The input is scanned once: the four-week estimate merges the weekly HyperLogLog sketches.
    """
    # Avoid a filter on volume: Spark would push it below the deduplication and parse the column twice.
    active_cell = when(col("volume") > 0, col("cell"))
    weekly_df = (
        cells_df.groupBy(*_REGION_WEEK_KEYS)
        .agg(
            count(active_cell).alias("cell_rows"),
            hll_sketch_agg(active_cell, _SKETCH_BITS).alias("sketch"),
        )
        .filter(col("cell_rows") > 0)
    )
    rolling_sketch = hll_union_agg("sketch").over(
        _region_tech_window().rangeBetween(-3, 0)
    )
    return weekly_df.select(
        *_REGION_WEEK_KEYS,
        "cell_rows",
        hll_sketch_estimate("sketch").alias("cells"),
        hll_sketch_estimate(rolling_sketch).alias("cells_4_weeks"),
    )


def approx_cell_load_quantiles(cells_df: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of cell volume per technology, band and week."""
    quantiles = percentile_approx(
        "volume", list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        cells_df.groupBy("tech", "band", "year_week")
        .agg(
            count("volume").alias("cell_rows"),
            *(quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)),
        )
        .filter(col("cell_rows") > 0)
    )


def _region_tech_window() -> WindowSpec:
    return window_by("region", "tech").orderBy(week_index(col("year_week")))
