"""A deduplication ledger that stores every distinct report row seen so far."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, coalesce, col, lit

from sectorwatch.columns import FEED_WEEK_KEYS, RAW_ROW_COLUMNS
from sectorwatch.filesystem import HadoopPath
from sectorwatch.functions.weeks import parse_week
from sectorwatch.incremental.loads import union_with_stored_rows
from sectorwatch.operators.locality import TASK_KEY
from sectorwatch.operators.shaping import create_empty_df
from sectorwatch.sinks.versioned import VersionedTable
from sectorwatch.sources.tables import RAW_ROW_SCHEMA

INVALID_WEEK = "invalid"


class RowDeduplicator:
    """Deduplicates raw report rows across loads, no matter how late a duplicate arrives.

    A line may be resent months later, so no watermark could safely evict rows from a streaming state
    store. The ledger is instead a table partitioned by feed and week. Duplicates always share a week,
    so other partitions are pruned. The weeks that a load touches are scanned, but only rows whose
    hash appears in the load are shuffled and compared in full.
    """

    def __init__(self, root: HadoopPath) -> None:
        self.table = VersionedTable(root, partition_by=FEED_WEEK_KEYS, arranged=True)

    def append(self, cleaned_df: DataFrame) -> None:
        """Append the previously unseen raw rows in ``cleaned_df`` as a single load."""
        year_week = coalesce(parse_week(col("week_label")), lit(INVALID_WEEK)).alias(
            "year_week"
        )
        combined_df = union_with_stored_rows(
            cleaned_df.select(*RAW_ROW_COLUMNS, year_week), self.table, RAW_ROW_COLUMNS
        )
        # A single aggregation deduplicates both within the load and against the stored rows.
        distinct_df = combined_df.groupBy(TASK_KEY, *RAW_ROW_COLUMNS, "year_week").agg(
            bool_or("stored").alias("known")
        )
        self.table.write(distinct_df.filter(~col("known")).drop(TASK_KEY, "known"))

    def read(self) -> DataFrame:
        """Return all distinct rows. ``year_week`` is ``INVALID_WEEK`` where the week label cannot be parsed."""
        if not self.table.loads():
            return create_empty_df(
                self.table.root.spark, f"{RAW_ROW_SCHEMA}, year_week string"
            )
        return self.table.read()

    def forward(
        self, target: VersionedTable, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply ``transform`` to each load that ``target`` does not have yet and write the result to it.

        Both tables use the same load IDs. If a run is interrupted between the two writes, the next call
        catches up, so each load is applied exactly once.
        """
        last_applied_load_id = target.last_load()
        for load_id in self.table.loads():
            if load_id > last_applied_load_id:
                target.write(transform(self.table.read(loads=[load_id])), load_id)
