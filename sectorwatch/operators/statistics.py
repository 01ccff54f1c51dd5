"""Exact statistics for groups that may not fit in a single task's memory."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    median,
    percentile_approx,
    struct,
    when,
)

from sectorwatch.operators.joins import join_summary

SMALL_GROUP_ROWS = 100_000


def summarize_value_counts(
    df: DataFrame, keys: Sequence[str], value: str, weight: str | None = None
) -> DataFrame:
    """Summarize the value frequencies of each group without collecting the group in memory.

    ``variants`` counts the distinct values, including null. ``common_value`` is the non-null mode,
    with ties going to the smallest value, and ``other_rows`` counts the rows with any other value.
    For pre-aggregated input, ``weight`` names the column holding the count that each row represents.
    """
    counts_df = df.groupBy(*keys, value).agg(F.sum(weight or lit(1)).alias("count"))
    non_null_count = when(isnotnull(value), col("count"))
    most_frequent = F.min(when(isnotnull(value), struct(-col("count"), value)))
    return counts_df.groupBy(*keys).agg(
        count("*").alias("variants"),
        most_frequent[value].alias("common_value"),
        (F.sum("count") - coalesce(F.max(non_null_count), lit(0))).alias("other_rows"),
    )


def exact_medians(
    df: DataFrame, keys: Sequence[str], value: str, largest_group: int
) -> DataFrame:
    """Return each group's exact ``median`` of ``value`` and its non-null count as ``values``.

    Spark's median holds all of a group's distinct values in one task. To limit memory use, a quantile
    sketch first finds narrow bounds that must contain the median, and values are clamped to them. This
    preserves the median and cuts the number of distinct values to about the square root of the group size.
    ``largest_group`` is an upper bound on the rows per group; if it is small, the sketch is skipped.
    """
    non_null_df = df.filter(isnotnull(value)).select(*keys, value)
    if largest_group > SMALL_GROUP_ROWS:
        non_null_df = _clamp_around_median(
            non_null_df, keys, value, accuracy=math.isqrt(largest_group)
        )
    return non_null_df.groupBy(*keys).agg(
        count("*").alias("values"), median(value).alias("median")
    )


def _clamp_around_median(
    df: DataFrame, keys: Sequence[str], value: str, accuracy: int
) -> DataFrame:
    # The sketch's relative rank error is at most 1/accuracy. In a group of more than `accuracy`
    # rows, a further 2/accuracy covers both middle ranks; smaller groups need no clamping.
    margin = 3 / accuracy
    bounds = percentile_approx(value, [0.5 - margin, 0.5 + margin], accuracy)
    bounds_df = df.groupBy(*keys).agg(
        when(count("*") > accuracy, bounds).alias("_band")
    )
    clamped = greatest(least(col(value), col("_band")[1]), col("_band")[0])
    return join_summary(df, bounds_df, keys).select(*keys, clamped.alias(value))
