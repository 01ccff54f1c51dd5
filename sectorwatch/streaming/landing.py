"""Streaming ingestion of report files and cleaning of raw report lines."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sectorwatch.columns import CELL_ROW_COLUMNS, RAW_ROW_COLUMNS
from sectorwatch.incremental.ledger import INVALID_WEEK, RowDeduplicator
from sectorwatch.operators.cleaning import clean_text, parse_rows
from sectorwatch.session import checkpoint
from sectorwatch.sinks.versioned import VersionedTable
from sectorwatch.sources.import_folder import ImportFolder
from sectorwatch.sources.report_files import ReportParser
from sectorwatch.streaming.base import StreamingJob


class ReportFileStream(StreamingJob):
    """Watches an import folder and ingests previously unseen rows from each new report file.

    Files must be added by atomic rename. Each is parsed using its own header. Because a later file
    may introduce a new column, traffic is null for any row whose source file lacks that column.

    Each trigger lists the folder and compares the listing with a table of processed files. As a result,
    no file is skipped because of its name or age, and replaced files are reprocessed.
    """

    _files_per_load: int | None = None

    @cached_property
    def _ledger(self) -> RowDeduplicator:
        return RowDeduplicator(self.state / "landed")

    @cached_property
    def _done(self) -> VersionedTable:
        return VersionedTable(self.state / "files")

    def stream(self, files_per_batch: int | None) -> DataFrame:
        self._files_per_load = files_per_batch
        return ImportFolder(self.spark, self.source.path, self.settings).follow()

    def take_batch(self, batch: DataFrame, batch_id: int) -> None:
        listing = checkpoint(batch)
        while not (files := self._next_files(listing)).isEmpty():
            parser = ReportParser(
                ImportFolder(self.spark, self.source.path, self.settings, files)
            )
            # Checkpoint because the deduplicator reads its input more than once and parsing is expensive.
            self._ledger.append(checkpoint(parser.distinct_rows(default_traffic=False)))
            self._done.write(files)
            self._ledger.table.tidy()
            self._done.tidy()

    def read(self) -> DataFrame:
        return self._ledger.read().select(*RAW_ROW_COLUMNS)

    def _next_files(self, listing: DataFrame) -> DataFrame:
        pending = listing.subtract(self._done.read()) if self._done.loads() else listing
        return (
            pending.orderBy("modified_ms", "path").limit(self._files_per_load)
            if self._files_per_load
            else pending
        )


class CellWeekStream(StreamingJob):
    """Appends one typed cell row per distinct raw row and quarantines rows without a valid week."""

    @cached_property
    def _ledger(self) -> RowDeduplicator:
        return RowDeduplicator(self.state / "ledger")

    @cached_property
    def _cells(self) -> VersionedTable:
        return VersionedTable(self.state / "cell_weeks")

    @cached_property
    def _quarantine(self) -> VersionedTable:
        return VersionedTable(self.state / "quarantine")

    def take_batch(self, batch: DataFrame, batch_id: int) -> None:
        has_valid_week = col("year_week") != INVALID_WEEK
        self._ledger.append(clean_text(batch, self.settings))
        self._ledger.forward(
            self._quarantine,
            lambda new_rows: new_rows.filter(~has_valid_week).select(*RAW_ROW_COLUMNS),
        )
        self._ledger.forward(
            self._cells,
            lambda new_rows: parse_rows(
                new_rows.filter(has_valid_week), self.settings
            ).select(*CELL_ROW_COLUMNS),
        )
        self._ledger.table.tidy()

    def read(self) -> DataFrame:
        return self._cells.read()

    def read_quarantine(self) -> DataFrame:
        """Return the deduplicated raw rows with a missing or invalid week."""
        return self._quarantine.read()
