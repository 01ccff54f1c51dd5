"""Checks for cell, node and location names that distort the grouping of cells into sectors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    isnotnull,
    isnull,
    when,
)

from sectorwatch.columns import CELL_KEYS, LOCATION_COLUMNS, SECTOR_KEYS
from sectorwatch.config import DEFAULTS, Settings
from sectorwatch.functions.sectors import get_cell_suffix
from sectorwatch.functions.text import null_if_missing
from sectorwatch.operators.components import connected_components
from sectorwatch.operators.joins import join_summary
from sectorwatch.operators.statistics import summarize_value_counts
from sectorwatch.operators.totals import finish_totals, aggregate_partial_totals
from sectorwatch.plans.analysis import SectorAnalysis
from sectorwatch.session import materialize


def unmapped_cell_endings(cells_df: DataFrame) -> DataFrame:
    """Return the cell name suffixes that map to no sector, with the load they add to pseudo-sectors."""
    unmapped_df = cells_df.filter(isnull("sector")).withColumn(
        "ending", get_cell_suffix(col("cell"))
    )
    distinct_counts = (
        count_distinct("cell").alias("cells"),
        count_distinct("node").alias("nodes"),
    )
    return finish_totals(
        aggregate_partial_totals(unmapped_df, ("tech", "ending"), *distinct_counts)
    ).select(
        "tech", "ending", "cell_rows", "cells", "nodes", "volume_sum", "traffic_sum"
    )


def sector_place_conflicts(analysis: SectorAnalysis) -> DataFrame:
    """Find station and location fields with conflicting values across a sector's cells in the latest week.

    Such a sector would appear on the worklist once per variant.
    """
    latest_df = analysis.latest(analysis.cells)
    unpivoted_df = latest_df.unpivot(
        list(SECTOR_KEYS), [*LOCATION_COLUMNS, "station_id"], "field", "value"
    )
    return summarize_value_counts(
        unpivoted_df, (*SECTOR_KEYS, "field"), "value"
    ).filter(col("variants") > 1)


def find_oversized_nodes(
    raw_df: DataFrame, settings: Settings = DEFAULTS, min_share: float = 0.0015
) -> DataFrame:
    """Find shared or missing node names that account for at least ``min_share`` of all raw rows.

    Their sectors aggregate so many cells that a single fault barely affects the total. Exact counts
    are cheap here: only two columns are read, and each task shuffles one partial count per node.
    """
    node = null_if_missing(col("node"), settings.missing_marks).alias("node")
    total_rows = raw_df.select(count("*")).scalar()
    node_counts_df = raw_df.groupBy("tech", node).agg(
        count("*").alias("estimated_rows")
    )
    with_total_df = node_counts_df.withColumn("total_rows", total_rows)
    return with_total_df.filter(col("estimated_rows") >= col("total_rows") * min_share)


def node_lineage_groups(df: DataFrame) -> DataFrame:
    """Group node names into connected components, linked transitively by renames and moved cells.

    Two nodes of the same technology are linked when the same cell name appears under both. Each group
    is identified by its minimum node name, ``group_node``.
    """
    cell_nodes_df = materialize(
        df.filter(isnotnull("node")).select(*CELL_KEYS).distinct()
    )
    named_cells_df = cell_nodes_df.filter(isnotnull("cell"))
    # Link each of a cell's nodes to its minimum node (the anchor) to connect them without generating all pairs.
    anchors_df = named_cells_df.groupBy("tech", "cell").agg(
        F.min("node").alias("anchor")
    )
    with_anchor_df = join_summary(cell_nodes_df, anchors_df, ["tech", "cell"])
    links_df = materialize(
        with_anchor_df.groupBy("tech", "node", "anchor").agg(
            count("cell").alias("cells")
        )
    )

    edges_df = links_df.select("tech", col("node").alias("a"), col("anchor").alias("b"))
    components_df = connected_components(edges_df, within=["tech"]).withColumnRenamed(
        "vertex", "node"
    )
    # Count each cell only at its anchor node, so that summing over a group does not double count.
    anchor_cell_count = when(col("node") == col("anchor"), col("cells")).otherwise(0)
    nodes_df = (
        links_df.groupBy("tech", "node")
        .agg(F.sum(anchor_cell_count).alias("cells"))
        .join(components_df, ["tech", "node"], "left")
        .select("tech", "node", coalesce("root", "node").alias("group_node"), "cells")
    )
    group_sizes_df = nodes_df.groupBy("tech", "group_node").agg(
        count("*").alias("group_nodes"), F.sum("cells").alias("group_cells")
    )
    return join_summary(nodes_df.drop("cells"), group_sizes_df, ["tech", "group_node"])
