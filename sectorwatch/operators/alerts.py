"""Alert rule: flag entities that remained available but lost most of their baseline load."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, least, left, length, lit, when

from sectorwatch.columns import (
    ALERT_LABELS,
    DELTA_COLUMNS,
    FEED_WEEK_KEYS,
    ANALYSIS_COLUMNS,
    SECTOR_KEYS,
    SECTOR_WEEK_KEYS,
)
from sectorwatch.config import DEFAULTS, AlertRule
from sectorwatch.functions.numbers import relative_change, round2
from sectorwatch.functions.text import join_labels
from sectorwatch.operators.baselines import (
    with_baseline,
    with_running_baseline,
    in_latest_week,
)
from sectorwatch.operators.joins import join_summary
from sectorwatch.operators.locality import get_partition_keys


def with_deltas(baselines_df: DataFrame) -> DataFrame:
    """Add ``volume_delta`` and ``traffic_delta``, the relative change of each total from its baseline."""
    return baselines_df.withColumns(
        {
            f"{measure}_delta": relative_change(
                col(f"{measure}_sum"), col(f"{measure}_baseline")
            )
            for measure in ALERT_LABELS
        }
    )


def is_available(rule: AlertRule) -> Column:
    """Check whether the week's mean availability is high enough to rule out an outage."""
    return col("availability_mean") >= rule.min_availability


def has_dropped(rule: AlertRule) -> Column:
    """Check whether the volume or traffic delta is at or below the rule's threshold."""
    return least(*DELTA_COLUMNS) <= rule.max_delta


def build_alert_label(predicate: Callable[[Column], Column]) -> Column:
    """Label the measures whose delta satisfies ``predicate``, e.g. ``VOLUME|TRAFEGO``; null if none do."""
    return join_labels(
        *(
            when(predicate(col(f"{measure}_delta")), label)
            for measure, label in ALERT_LABELS.items()
        )
    )


def flag_drops(deltas_df: DataFrame, rule: AlertRule, condition: Column) -> DataFrame:
    """Add ``alert`` for rows matching ``condition``. Both thresholds are inclusive; nulls never match."""
    label = build_alert_label(lambda delta: delta <= rule.max_delta)
    return deltas_df.withColumn("alert", when(condition & is_available(rule), label))


def evaluate_latest_week(
    totals_df: DataFrame,
    rule: AlertRule = DEFAULTS.rule,
    keys: Sequence[str] = SECTOR_KEYS,
) -> DataFrame:
    """Add baselines and deltas to all weeks of ``totals_df``, and alerts to the latest week only."""
    return flag_drops(
        with_deltas(with_baseline(totals_df, rule, keys)), rule, in_latest_week()
    )


def evaluate_all_weeks(
    totals_df: DataFrame, rule: AlertRule = DEFAULTS.rule
) -> DataFrame:
    """Backtest the rule on every sector-week, using only the preceding weeks as its baseline."""
    return flag_drops(
        with_deltas(with_running_baseline(totals_df, rule)), rule, lit(True)
    )


def join_sector_totals(cells_df: DataFrame, evaluated_df: DataFrame) -> DataFrame:
    """Enrich each cell row with the totals, baselines, deltas and alert of its sector-week.

    Uses a join rather than a window because a pooled node can concentrate a large share of all rows
    in one sector, and adaptive query execution (AQE) can split a skewed join key across tasks.
    A node's sectors are shuffled to the same partition because their similar rows compress well.

    If both sides are co-partitioned by ``repartition_by_node``, rows are matched within each node without a shuffle.
    """
    if partition_keys := get_partition_keys(cells_df) and get_partition_keys(
        evaluated_df
    ):
        summary_df = evaluated_df.select(
            *partition_keys, *SECTOR_WEEK_KEYS, *ANALYSIS_COLUMNS
        ).hint("merge")
        return join_summary(
            cells_df,
            summary_df,
            partition_keys,
            never_null=partition_keys,
            within=("year_week", "sector_key", "tech"),
        )
    prefix_cols = {"_stem": left("sector_key", length("sector_key") - 1)}
    keyed_df = cells_df.withColumns(prefix_cols)
    summary_df = evaluated_df.select(*SECTOR_WEEK_KEYS, *ANALYSIS_COLUMNS).withColumns(
        prefix_cols
    )
    return join_summary(
        keyed_df,
        summary_df,
        ("_stem", *FEED_WEEK_KEYS),
        never_null=FEED_WEEK_KEYS,
        within=["sector_key"],
    ).drop("_stem")


def has_alert() -> Column:
    """Check whether a row has an alert of any kind."""
    return col("alert").isNotNull()


def has_volume_alert() -> Column:
    """Check whether a row's alert includes the data volume label."""
    return col("alert").contains(ALERT_LABELS["volume"])


def lost_volume() -> Column:
    """Return the week's volume shortfall against its baseline, in gigabytes."""
    return round2(col("volume_baseline") - col("volume_sum"))
