"""Streaming jobs that incrementally update the sector totals and the worklist."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sectorwatch.columns import SECTOR_KEYS, TOTALS_ROW_COLUMNS, WORKLIST_ROW_COLUMNS
from sectorwatch.incremental.sector_totals import (
    SectorTotalsTable,
    StoredAnalysis,
    fold_changes,
    finalize_totals,
)
from sectorwatch.operators.cleaning import with_sector_key
from sectorwatch.operators.joins import prefilter_by_keys
from sectorwatch.operators.worklist import (
    collapse_to_sectors,
    compare_worklists,
    filter_actionable,
    sort_worklist,
    rank_worklist,
)
from sectorwatch.session import checkpoint
from sectorwatch.sinks.versioned import VersionedTable
from sectorwatch.streaming.base import StreamingJob


class SectorTotalsStream(StreamingJob):
    """Merges each batch's new rows into the stored weekly totals, no matter how late they arrive."""

    @cached_property
    def totals(self) -> SectorTotalsTable:
        """The persisted sector totals table."""
        return SectorTotalsTable(self.state, self.settings)

    def take_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.totals.merge(batch)
        self.totals.tidy()

    def read(self) -> DataFrame:
        return self.totals.read().select(*TOTALS_ROW_COLUMNS)


class WorklistStream(SectorTotalsStream):
    """Publishes the worklist after each batch, based on all rows seen so far.

    Only sectors in the batch are re-evaluated, using their stored totals and latest cell rows. The
    exception is the first row of a new week, which invalidates all alerts for its technology. Only
    sectors with a row in that week can alert, so the batch already includes all of them.
    """

    @cached_property
    def _worklists(self) -> VersionedTable:
        return VersionedTable(self.state / "worklist", replace=True)

    def take_batch(self, batch: DataFrame, batch_id: int) -> None:
        if batch_id <= self._worklists.last_load():
            return
        self.totals.merge(batch)
        previous_metadata = self._worklists.last_note() or {
            "totals_load": -1,
            "latest_weeks": {},
        }
        changed_sectors = self._sectors_changed_after(previous_metadata["totals_load"])
        analysis = self._analysis_of(changed_sectors)
        sectors = collapse_to_sectors(
            filter_actionable(analysis.latest_detail, self.settings)
        )
        if self._worklists.loads():
            same_week_techs = [
                tech
                for tech, _ in analysis.latest_weeks.items()
                & previous_metadata["latest_weeks"].items()
            ]
            previous_entries = self._worklists.read().filter(
                col("tech").isin(same_week_techs)
            )
            unchanged_entries = previous_entries.join(
                changed_sectors, list(SECTOR_KEYS), "left_anti"
            )
            sectors = sectors.unionByName(
                unchanged_entries.select(*WORKLIST_ROW_COLUMNS)
            ).distinct()
        metadata = {
            "totals_load": self.totals.table.last_load(),
            "latest_weeks": analysis.latest_weeks,
        }
        self._worklists.write(rank_worklist(sectors), batch_id, metadata)
        self.totals.tidy()

    def read(self) -> DataFrame:
        return sort_worklist(self._worklists.read())

    def last_changes(self) -> DataFrame:
        """Return the sectors that the last batch added to, retained on or removed from the worklist."""
        previous_worklist = self._worklists.read(loads=self._worklists.loads()[:-1])
        return compare_worklists(previous_worklist, self._worklists.read())

    def _sectors_changed_after(self, since_load_id: int) -> DataFrame:
        changes = self.totals.table.read(
            loads=[
                load_id
                for load_id in self.totals.table.loads()
                if load_id > since_load_id
            ]
        )
        return checkpoint(with_sector_key(changes).select(*SECTOR_KEYS).distinct())

    def _analysis_of(self, sectors: DataFrame) -> StoredAnalysis:
        """Return the stored analysis, prefiltered to ``sectors`` before any shuffle. Other sectors may remain."""
        analysis = StoredAnalysis(self.totals)
        sector_count = sectors.count()
        changes = prefilter_by_keys(
            with_sector_key(self.totals.table.read()),
            sectors,
            SECTOR_KEYS,
            sector_count,
        )
        analysis.totals = finalize_totals(fold_changes(changes)).select(
            *TOTALS_ROW_COLUMNS
        )
        analysis.latest_rows = prefilter_by_keys(
            analysis.latest_rows, sectors, SECTOR_KEYS, sector_count
        )
        return analysis
