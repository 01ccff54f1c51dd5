"""Baselines that exclude historical drops, so that a past fault does not mask a new one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    desc,
    get,
    isnotnull,
    lit,
    percentile,
    size,
    sort_array,
    struct,
    when,
)

from sectorwatch.columns import SECTOR_KEYS
from sectorwatch.functions.numbers import relative_change, round2
from sectorwatch.functions.windows import window_by
from sectorwatch.operators.baselines import (
    in_baseline_period,
    in_latest_week,
    week_weight,
)
from sectorwatch.plans.analysis import SectorAnalysis


def compute_fault_free_baselines(analysis: SectorAnalysis) -> DataFrame:
    """Iteratively remove historical weeks with a drop and recompute the baseline until it converges.

    ``rounds`` is the number of recomputations. The removed weeks always have the lowest remaining
    volumes, so one window can precompute the median of each week and all higher-volume weeks. A
    single pass over the sorted weeks then performs any number of iterations within the same stage.
    """
    rule = analysis.rule
    weeks = analysis.dated(analysis.totals).withColumn(
        "past_volume", when(in_baseline_period(rule), col("volume_sum"))
    )
    volume_desc_window = window_by(*SECTOR_KEYS).orderBy(desc("past_volume"))
    running_median = percentile("past_volume", 0.5, week_weight(rule)).over(
        volume_desc_window
    )
    history_entry = when(
        isnotnull("past_volume"), struct("past_volume", "median_from_here")
    )
    sectors = (
        weeks.withColumn("median_from_here", round2(running_median))
        .groupBy(*SECTOR_KEYS)
        .agg(
            sort_array(collect_list(history_entry)).alias("history"),
            F.max(when(in_latest_week(), col("volume_sum"))).alias("latest_volume"),
        )
        .filter(size("history") >= max(rule.min_history_weeks, 1))
        .withColumn("walk", _remove_drops(col("history"), rule.max_delta))
    )
    medians = col("history.median_from_here")
    clean_baseline = get(medians, col("walk.removed"))
    return sectors.select(
        *SECTOR_KEYS,
        get(medians, 0).alias("volume_baseline"),
        clean_baseline.alias("clean_baseline"),
        (size("history") - col("walk.removed")).cast("bigint").alias("kept_weeks"),
        col("walk.removed").cast("bigint").alias("removed_weeks"),
        col("walk.renewals").cast("bigint").alias("rounds"),
        relative_change(col("latest_volume"), clean_baseline).alias("clean_delta"),
    )


def _remove_drops(history: Column, max_delta: float) -> Column:
    """Fold over the ascending history, counting ``removed`` weeks and baseline recomputations (``renewals``)."""

    def make_state(
        baseline: Column, removed_count: Column, iterations: Column
    ) -> Column:
        return struct(
            baseline.alias("baseline"),
            removed_count.alias("removed"),
            iterations.alias("renewals"),
        )

    def update_state(acc: Column, week: Column) -> Column:
        def is_drop_against(baseline: Column) -> Column:
            return (baseline > 0) & (
                relative_change(week["past_volume"], baseline) <= max_delta
            )

        # A week that is not a drop against the current baseline is retested against the median of the
        # remaining weeks. If it passes again, so does every higher-volume week, and the state is final.
        next_baseline = get(history, acc["removed"])["median_from_here"]
        removed_count = acc["removed"] + 1
        return (
            when(
                is_drop_against(acc["baseline"]),
                make_state(acc["baseline"], removed_count, acc["renewals"]),
            )
            .when(
                is_drop_against(next_baseline),
                make_state(next_baseline, removed_count, acc["renewals"] + 1),
            )
            .otherwise(acc)
        )

    return aggregate(history, make_state(lit(0.0), lit(0), lit(0)), update_state)
