"""Helpers for renaming columns and for unioning and sorting DataFrames."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, lit, xxhash64
from pyspark.sql.types import StructType

from sectorwatch.operators.locality import SITE_KEY, repartition_by_site

DETAIL_ORDER = ("tech", "year_week", "node", "cell")


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. The filter lets the optimizer detect that it is empty without running a task."""
    return spark.createDataFrame([], schema).filter(lit(False))


def tag_feed(df: DataFrame, tech: str) -> DataFrame:
    """Set ``tech`` to the source feed of ``df``. A report's own radio column does not determine the feed."""
    return df.withColumn("tech", lit(tech))


def with_default_column(df: DataFrame, name: str, value: object) -> DataFrame:
    """Add a constant column if ``df`` has no column of that name. Existing nulls are not filled."""
    return df if name in df.columns else df.withColumn(name, lit(value))


def suffix_columns(df: DataFrame, suffix: str, keep: Iterable[str] = ()) -> DataFrame:
    """Append ``_suffix`` to every column name not in ``keep``, to avoid name collisions in a join."""
    unchanged_columns = set(keep)
    return df.toDF(
        *(
            name if name in unchanged_columns else f"{name}_{suffix}"
            for name in df.columns
        )
    )


def union_reports(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def merge_results(result_dfs: Iterable[DataFrame]) -> DataFrame:
    """Union and deduplicate results.

    Rows that differed only in the formatting of a number or week are deduplicated here, but their
    sector's totals still count each of them.
    """
    combined_df = union_reports(result_dfs)
    if {"node", "cell"} <= set(combined_df.columns):
        return (
            repartition_by_site(combined_df, combined_df.columns)
            .distinct()
            .drop(SITE_KEY)
        )
    return combined_df.distinct()


def sort_detail(detail_df: DataFrame) -> DataFrame:
    """Sort cell rows by ``detail_sort_columns``."""
    return detail_df.orderBy(*detail_sort_columns())


def detail_sort_columns() -> list[Column]:
    """Return the sort expressions for technology, week, node and cell, nulls last."""
    # The hash lets the sort spread rows across partitions when many have a null node and cell.
    tie_breaker = xxhash64("station_id", "band", "availability", "volume", "traffic")
    return [*map(asc_nulls_last, DETAIL_ORDER), tie_breaker]
