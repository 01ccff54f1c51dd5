"""Distributed connected components for graphs of any size and topology.

Implements the alternating large-star and small-star algorithm of Kiveris et al., "Connected Components
in MapReduce and Beyond" (2014). The number of iterations grows logarithmically with the longest path,
and the number of edges never increases.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, greatest, least, when

from sectorwatch.operators.joins import join_summary
from sectorwatch.session import materialize


def connected_components(edges_df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Map each ``vertex`` to its ``root``, the smallest vertex in its connected component.

    ``edges_df`` must have non-null endpoints ``a`` and ``b``, plus the ``within`` columns, which
    identify independent graphs. Root vertices have no row of their own in the output.
    """
    oriented_df = edges_df.filter(col("a") != col("b")).select(
        *within, greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    oriented_df = materialize(oriented_df.distinct())
    while not _is_star_forest(oriented_df, within):
        oriented_df = materialize(_small_star(_large_star(oriented_df, within), within))
    return oriented_df.withColumnsRenamed({"high": "vertex", "low": "root"})


def _min_neighbours(edges_df: DataFrame, within: Sequence[str]) -> DataFrame:
    return edges_df.groupBy(*within, "high").agg(F.min("low").alias("least"))


def _large_star(edges_df: DataFrame, within: Sequence[str]) -> DataFrame:
    """Connect each vertex's larger neighbours to the smallest vertex in its neighbourhood."""
    min_neighbours_df = _min_neighbours(edges_df, within).withColumnRenamed(
        "high", "low"
    )
    joined_df = join_summary(edges_df, min_neighbours_df, [*within, "low"])
    return joined_df.select(*within, "high", coalesce("least", "low").alias("low"))


def _small_star(edges_df: DataFrame, within: Sequence[str]) -> DataFrame:
    """Connect each vertex and its smaller neighbours to the smallest of them."""
    joined_df = join_summary(
        edges_df, _min_neighbours(edges_df, within), [*within, "high"]
    )
    high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined_df.select(
        *within, high.alias("high"), col("least").alias("low")
    ).distinct()


def _is_star_forest(edges_df: DataFrame, within: Sequence[str]) -> bool:
    """Check for convergence: every vertex is either a root or has a single edge, leading to a root."""
    endpoints_df = edges_df.unpivot(list(within), ["high", "low"], "end", "vertex")
    degrees_df = endpoints_df.groupBy(*within, "vertex").agg(
        count("*").alias("links"), bool_or(col("end") == "high").alias("has_lesser")
    )
    return degrees_df.filter(col("has_lesser") & (col("links") > 1)).isEmpty()
