"""Detect level shifts in sector volume using binary segmentation."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    explode,
    get,
    lit,
    pandas_udf,
    sequence,
    size,
)

from sectorwatch.columns import SECTOR_KEYS
from sectorwatch.functions.numbers import to_hundredths
from sectorwatch.operators.series import collect_sector_series

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MIN_SEGMENT_WEEKS = 3
MIN_EXPLAINED_SHARE = Fraction("0.3")
MIN_LEVEL_RATIO = Fraction("1.6")


def sector_level_shifts(totals_df: DataFrame) -> DataFrame:
    """Split each sector's reported weeks into segments of stable volume.

    Spark collects each sector's time series, with one value per week. Change points are then found
    in Python, where arbitrary-precision integers keep tie and threshold comparisons exact.
    """

    @pandas_udf("array<int>")
    def segment_bounds_udf(series: pd.Series) -> pd.Series:
        return series.map(_find_bounds_from_hundredths)

    segments_df = (
        collect_sector_series(
            totals_df, to_hundredths(col("volume_sum")).alias("volume")
        )
        .withColumn("bounds", segment_bounds_udf("series.volume"))
        .withColumn("segment_no", explode(sequence(lit(1), size("bounds") - 1)))
    )
    start = get("bounds", col("segment_no") - 1)
    num_weeks = get("bounds", col("segment_no")) - start
    total = aggregate(
        F.slice("series.volume", start + 1, num_weeks), lit(0.0), lambda acc, x: acc + x
    )
    return segments_df.select(
        *SECTOR_KEYS,
        col("segment_no").cast("bigint"),
        get("series.year_week", start).alias("first_week"),
        get("series.year_week", start + num_weeks - 1).alias("last_week"),
        num_weeks.cast("bigint").alias("weeks"),
        (total / num_weeks / 100).alias("mean_volume"),
    )


def find_segment_bounds(values: Sequence[int]) -> list[int]:
    """Return the start index of each segment, followed by ``len(values)``."""
    bounds, pending_segments = [0], [(0, len(values))]
    while pending_segments:
        start, end = pending_segments.pop()
        split = _find_change_point(values[start:end])
        if split is None:
            bounds.append(end)
        else:
            pending_segments += [(start + split, end), (start, start + split)]
    return bounds


def _find_bounds_from_hundredths(volumes: np.ndarray) -> list[int]:
    # Totals that overflow a double cannot be compared, so treat the series as a single segment.
    if not np.isfinite(volumes).all():
        return [0, len(volumes)]
    return find_segment_bounds([int(volume) for volume in volumes.tolist()])


def _find_change_point(values: Sequence[int]) -> int | None:
    """Return the earliest split that minimises squared error, or None if the shift is too small."""
    n = len(values)
    prefix_sums = [0, *accumulate(values)]
    # A split reduces the squared error by gain / (size_product * n).
    best_split = None
    best_gain = 0
    best_size_product = 1
    for split in range(MIN_SEGMENT_WEEKS, n - MIN_SEGMENT_WEEKS + 1):
        gain = (prefix_sums[split] * n - prefix_sums[n] * split) ** 2
        size_product = split * (n - split)
        if gain * best_size_product > best_gain * size_product:
            best_split = split
            best_gain = gain
            best_size_product = size_product
    if best_split is None:
        return None

    low, high = sorted(
        (
            prefix_sums[best_split] * (n - best_split),
            (prefix_sums[n] - prefix_sums[best_split]) * best_split,
        )
    )
    if high <= 0 or high < low * MIN_LEVEL_RATIO:
        return None
    scaled_sse = n * sum(value * value for value in values) - prefix_sums[n] ** 2
    return (
        best_split
        if best_gain >= best_size_product * scaled_sse * MIN_EXPLAINED_SHARE
        else None
    )
