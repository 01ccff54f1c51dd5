"""Reports on where and for how long availability was below target."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, struct, when

from sectorwatch.operators.alerts import is_available
from sectorwatch.operators.series import group_consecutive_weeks
from sectorwatch.operators.statistics import summarize_value_counts
from sectorwatch.operators.totals import (
    combine_partials,
    finish_totals,
    aggregate_partial_totals,
    aggregate_totals,
)
from sectorwatch.plans.analysis import SectorAnalysis
from sectorwatch.session import checkpoint


def municipality_availability(analysis: SectorAnalysis) -> DataFrame:
    """Count the weeks with availability below target per municipality and technology.

    Municipalities are keyed by code and labelled with the most frequent spelling of their name.
    """
    code_col = "municipality_code"
    weekly_keys = (code_col, "tech", "year_week")
    cells_df = analysis.cells.filter(isnotnull(code_col))
    partials_df = checkpoint(
        aggregate_partial_totals(cells_df, (*weekly_keys, "municipality"))
    )
    names_df = summarize_value_counts(
        partials_df, [code_col], "municipality", weight="cell_rows"
    )

    mean_availability = col("availability_mean")
    worst_week = F.min(
        when(mean_availability.isNotNull(), struct(mean_availability, "year_week"))
    )
    metrics = {
        "measured_weeks": count(mean_availability),
        "weeks_below": count_if(~is_available(analysis.rule)),
        "worst_week": worst_week["year_week"],
        "worst_availability": worst_week["availability_mean"],
    }
    return (
        finish_totals(combine_partials(partials_df, weekly_keys))
        .groupBy(code_col, "tech")
        .agg(*(metric.alias(name) for name, metric in metrics.items()))
        .join(names_df, code_col)
        .select(code_col, "tech", col("common_value").alias("municipality"), *metrics)
    )


def low_availability_spells(analysis: SectorAnalysis, min_weeks: int = 2) -> DataFrame:
    """Find periods of at least ``min_weeks`` consecutive weeks in which a node's availability was below target."""
    node_keys = ("tech", "node")
    weekly_df = aggregate_totals(
        analysis.cells.filter(isnotnull("node")), (*node_keys, "year_week")
    )
    min_availability = F.min("availability_mean").alias("worst_availability")
    streaks_df = group_consecutive_weeks(
        weekly_df.filter(~is_available(analysis.rule)), node_keys, min_availability
    )
    return (
        analysis.dated(streaks_df.filter(col("weeks") >= min_weeks))
        .withColumn("ongoing", col("last_week") == col("latest_week"))
        .drop("latest_week")
    )
