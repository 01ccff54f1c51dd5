"""Checks for duplicate and restated report lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from sectorwatch.columns import (
    CELL_ROW_COLUMNS,
    CELL_WEEK_KEYS,
    LINE_KEYS,
    MEASURE_COLUMNS,
)
from sectorwatch.plans.analysis import SectorAnalysis

_FEED_WEEK_KEYS = ["tech", "year_week"]


def repeated_row_audit(analysis: SectorAnalysis) -> DataFrame:
    """Reconcile the raw row count with the distinct cell count for each feed and week.

    Returns five counts: the raw rows, then the rows left after successively removing duplicates from
    load retries, resent lines, formatting variants and restatements.
    """
    line_counts_df = (
        analysis.rows.groupBy(*_FEED_WEEK_KEYS, *LINE_KEYS)
        .count()
        .groupBy(_FEED_WEEK_KEYS)
        .agg(F.sum("count").alias("landed_rows"), count("*").alias("distinct_lines"))
    )
    content_counts_df = (
        analysis.cells.groupBy(*CELL_ROW_COLUMNS)
        .count()
        .groupBy(*CELL_WEEK_KEYS)
        .agg(F.sum("count").alias("texts"), count("*").alias("values"))
        .groupBy(_FEED_WEEK_KEYS)
        .agg(
            F.sum("texts").alias("distinct_texts"),
            F.sum("values").alias("distinct_values"),
            count("*").alias("distinct_cells"),
        )
    )
    return line_counts_df.join(content_counts_df, _FEED_WEEK_KEYS)


def restated_cell_weeks(cells_df: DataFrame) -> DataFrame:
    """Find cell-weeks with multiple versions, all of which are included in the sector totals.

    ``measures_differ`` is false when the versions differ only in formatting or descriptive fields.
    """
    version_count = count("*")
    measures_differ = lit(False)
    for name in MEASURE_COLUMNS:
        is_partially_null = count(name).between(1, version_count - 1)
        measures_differ |= is_partially_null | ~F.min(name).eqNullSafe(F.max(name))
    return (
        cells_df.dropna(subset=["node", "cell"])
        .groupBy(*CELL_WEEK_KEYS)
        .agg(
            version_count.alias("versions"),
            F.min("volume").alias("volume_min"),
            F.max("volume").alias("volume_max"),
            F.min("traffic").alias("traffic_min"),
            F.max("traffic").alias("traffic_max"),
            measures_differ.alias("measures_differ"),
        )
        .filter(col("versions") > 1)
    )
