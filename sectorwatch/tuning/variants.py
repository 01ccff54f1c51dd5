"""Compare alerts under alternative handling of week weighting, restatements and rehomed cells."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, struct, when

from sectorwatch.columns import (
    CELL_KEYS,
    CELL_WEEK_KEYS,
    DELTA_COLUMNS,
    MEASURE_COLUMNS,
    SECTOR_KEYS,
    SECTOR_WEEK_KEYS,
)
from sectorwatch.functions.weeks import week_index
from sectorwatch.operators.alerts import has_alert, evaluate_latest_week
from sectorwatch.operators.cleaning import with_sector_key
from sectorwatch.operators.joins import join_summary
from sectorwatch.plans.analysis import SectorAnalysis
from sectorwatch.session import materialize

_EVALUATION_COLUMNS = ("volume_baseline", "traffic_baseline", *DELTA_COLUMNS, "alert")


def week_weighted_alerts(analysis: SectorAnalysis) -> DataFrame:
    """Compare alerts from an unweighted median of weeks with the default alerts.

    The default median weights each week by its cell row count, which biases it towards weeks in
    which the sector had the most cells. The result includes sectors that alert under either method.
    """
    default_results = analysis.deltas.withColumnsRenamed(
        {"volume_baseline": "usual_volume_baseline", "alert": "usual_alert"}
    )
    comparison = evaluate_latest_week(
        default_results, replace(analysis.rule, weighting="week")
    )
    alerted = comparison.filter(has_alert() | isnotnull("usual_alert"))
    return alerted.select(
        *SECTOR_WEEK_KEYS, *_EVALUATION_COLUMNS, "usual_volume_baseline", "usual_alert"
    )


def compute_restatement_effect(analysis: SectorAnalysis) -> DataFrame:
    """Return the sectors whose alert changes when only the latest version of each cell-week is used."""
    comparison_columns = ("alert", *DELTA_COLUMNS)
    default_results = analysis.latest_deltas.select(
        *SECTOR_WEEK_KEYS, *comparison_columns
    )
    restated_results = analysis.judge_cells(analysis.newest_cells).select(
        *SECTOR_KEYS,
        *(col(name).alias(f"newest_{name}") for name in comparison_columns),
    )
    return default_results.join(restated_results, list(SECTOR_KEYS)).filter(
        ~col("alert").eqNullSafe(col("newest_alert"))
    )


def alerts_after_rehoming(analysis: SectorAnalysis) -> DataFrame:
    """Reassign each cell's history to its current node and compare the alerts with the default ones.

    This preserves the baseline of a renamed node and avoids a false drop when a cell moves away.
    """
    cells = materialize(
        analysis.cells.select(*CELL_WEEK_KEYS, "sector", "sector_key", *MEASURE_COLUMNS)
    )
    cells_with_current_node = join_summary(
        cells, resolve_current_nodes(cells), ["tech", "cell"]
    )
    rehomed_cells = with_sector_key(
        cells_with_current_node.withColumn("node", coalesce("current_node", "node"))
    )
    rehomed_results = analysis.judge_cells(rehomed_cells).select(
        *SECTOR_KEYS, *_EVALUATION_COLUMNS
    )
    default_results = analysis.judge_cells(cells).select(
        *SECTOR_KEYS, col("alert").alias("usual_alert")
    )
    return rehomed_results.join(default_results, list(SECTOR_KEYS), "full").filter(
        has_alert() | isnotnull("usual_alert")
    )


def resolve_current_nodes(cells: DataFrame) -> DataFrame:
    """Return the ``current_node`` of each cell that has been reported under more than one node.

    Use the node from the cell's latest week with a non-null node, breaking ties by the smallest name.
    """
    node_assignments = (
        cells.filter(isnotnull("cell"))
        .groupBy(*CELL_KEYS)
        .agg(F.max(week_index(col("year_week"))).alias("last_seen"))
    )
    recency_key = when(isnotnull("node"), struct(-col("last_seen"), "node"))
    return (
        node_assignments.groupBy("tech", "cell")
        .agg(
            F.min(recency_key)["node"].alias("current_node"), count("*").alias("stays")
        )
        .filter(col("stays") > 1)
        .drop("stays")
    )
