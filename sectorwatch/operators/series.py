"""Weekly time series operations. A series has at most one row per calendar week."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, sort_array, struct

from sectorwatch.columns import SECTOR_KEYS
from sectorwatch.functions.weeks import week_index
from sectorwatch.functions.windows import window_by, order_keys_by_selectivity


def collect_sector_series(totals_df: DataFrame, *fields: Column | str) -> DataFrame:
    """Return one row per sector, with a ``series`` array of ``year_week`` and ``fields`` sorted by week."""
    series = sort_array(collect_list(struct("year_week", *fields))).alias("series")
    keys = order_keys_by_selectivity(*SECTOR_KEYS)
    # Repartition first to avoid a map-side partial aggregation that would not reduce the data.
    return totals_df.repartition(*keys).groupBy(*keys).agg(series)


def group_consecutive_weeks(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return one row per run of consecutive weeks, with ``first_week``, ``last_week`` and ``weeks``.

    ``df`` must have at most one row per ``keys`` and ``year_week``. A missing week ends a run,
    but a year boundary does not.
    """
    # Gaps and islands: the week index minus the row number is constant within a run, so it identifies the run.
    row_number = F.row_number().over(window_by(*keys).orderBy("year_week"))
    return (
        df.withColumn("_run", week_index(col("year_week")) - row_number)
        .groupBy(*keys, "_run")
        .agg(
            F.min("year_week").alias("first_week"),
            F.max("year_week").alias("last_week"),
            count("*").alias("weeks"),
            *aggregates,
        )
        .drop("_run")
    )
