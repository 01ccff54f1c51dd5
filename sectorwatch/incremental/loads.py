"""Co-locate an incoming load with the matching rows of a stored table in a single shuffle."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from sectorwatch.operators.joins import fits_broadcast
from sectorwatch.operators.locality import repartition_by_week, get_week_row_counts
from sectorwatch.sinks.versioned import VersionedTable


def union_with_stored_rows(
    load_df: DataFrame,
    table: VersionedTable,
    keys: Sequence[str],
    columns: Sequence[str] = ("*",),
    prefilter: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Union a load with the rows of ``table`` that may match it on ``keys``, then apply ``repartition_by_week``.

    Rows from the table are flagged as ``stored`` and projected to ``columns``. The optional ``prefilter`` can
    drop rows before the shuffle.
    """
    week_row_counts = get_week_row_counts(load_df)
    combined_df = load_df.withColumn("stored", lit(False))
    if overlapping_partitions := table.partitions() & week_row_counts.keys():
        stored_df = table.read_touched_by(load_df, keys, week_row_counts)
        if not fits_broadcast(
            sum(week_row_counts[partition] for partition in overlapping_partitions)
        ):
            week_row_counts += get_week_row_counts(stored_df)
        combined_df = combined_df.unionByName(
            stored_df.select(*columns, lit(True).alias("stored")),
            allowMissingColumns=True,
        )
    return repartition_by_week(
        prefilter(combined_df) if prefilter else combined_df, keys, week_row_counts
    )
