"""Incremental sector-week totals that handle new, late-arriving and restated rows."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, when

from sectorwatch.columns import FEED_WEEK_KEYS, TOTALS_ROW_COLUMNS
from sectorwatch.config import DEFAULTS, Settings
from sectorwatch.filesystem import HadoopPath
from sectorwatch.incremental.ledger import INVALID_WEEK, RowDeduplicator
from sectorwatch.operators.cleaning import clean_text, parse_rows, with_sector_key
from sectorwatch.operators.totals import (
    SECTOR_WEEK_PARTS,
    combine_partials,
    finish_totals,
    aggregate_partial_totals,
)
from sectorwatch.plans.analysis import SectorAnalysis
from sectorwatch.sinks.versioned import VersionedTable


def get_totals_table(root: HadoopPath) -> VersionedTable:
    """Return the table to which each load appends its partial sums, in the ``to_change_records`` format."""
    return VersionedTable(
        root, FEED_WEEK_KEYS, fold=fold_changes, fold_keys=SECTOR_WEEK_PARTS
    )


def to_change_records(partials_df: DataFrame, load_id: int) -> DataFrame:
    """Tag a load's partial sector-week totals with the load ID and the number of rows added."""
    return partials_df.withColumns(
        {"added_rows": col("cell_rows"), "load": lit(load_id)}
    )


def fold_changes(changes: DataFrame) -> DataFrame:
    """Sum the changes per sector-week, keeping the latest change's metadata. Drop sector-weeks with no rows left."""
    latest_change_aggs = (
        max_by("added_rows", "load").alias("added_rows"),
        F.max("load").alias("load"),
    )
    return combine_partials(changes, SECTOR_WEEK_PARTS, *latest_change_aggs).filter(
        col("cell_rows") > 0
    )


def finalize_totals(partials_df: DataFrame) -> DataFrame:
    """Convert stored partial sums to final totals and add ``sector_key``."""
    return with_sector_key(finish_totals(partials_df))


class SectorTotalsTable:
    """Persisted totals that always match a full recomputation over all rows merged so far.

    The table stores exact partial sums, which are aggregated and rounded on read. Merges are
    append-only and write one row for each sector-week they change.
    """

    def __init__(self, root: HadoopPath, settings: Settings = DEFAULTS) -> None:
        self.settings = settings
        self.ledger = RowDeduplicator(root / "ledger")
        self.table = get_totals_table(root / "totals")

    def merge(self, raw_df: DataFrame) -> None:
        """Merge a load of raw report rows. Previously merged rows are ignored."""
        self.ledger.append(clean_text(raw_df, self.settings))
        self.ledger.forward(self.table, self._change)

    def read(self) -> DataFrame:
        """Return the totals, with ``merge_action`` showing how the latest merge affected each row."""
        added_rows = when(
            col("load") == self.table.last_load(), col("added_rows")
        ).otherwise(0)
        merge_action = (
            when(added_rows == 0, "unchanged")
            .when(added_rows == col("cell_rows"), "inserted")
            .otherwise("updated")
        )
        return finalize_totals(self.table.current()).select(
            *TOTALS_ROW_COLUMNS, merge_action.alias("merge_action")
        )

    def tidy(self) -> None:
        """Compact the week partitions fragmented by many small merges."""
        self.ledger.table.tidy()
        self.table.tidy()

    def _change(self, new_rows_df: DataFrame) -> DataFrame:
        cells_df = parse_rows(
            new_rows_df.filter(col("year_week") != INVALID_WEEK), self.settings
        )
        return to_change_records(
            aggregate_partial_totals(cells_df, SECTOR_WEEK_PARTS),
            self.table.last_load() + 1,
        )


class StoredAnalysis(SectorAnalysis):
    """A sector analysis over all rows merged into a ``SectorTotalsTable`` so far.

    Alerts and the worklist use the stored totals and the cell rows of the latest weeks. The full
    cell history is read only by jobs that need cell-level detail.
    """

    def __init__(self, totals_table: SectorTotalsTable) -> None:
        super().__init__(
            totals_table.ledger.read(), totals_table.settings, distinct=True
        )
        self.calendar = sorted(totals_table.table.partitions())
        self._stored = totals_table

    @cached_property
    def totals(self) -> DataFrame:
        return self._stored.read().select(*TOTALS_ROW_COLUMNS)

    @cached_property
    def latest_rows(self) -> DataFrame:
        # The ledger is partitioned by its own week column, so this filter allows partition pruning.
        return parse_rows(self.latest(self.texts), self.settings)
