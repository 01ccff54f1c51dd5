"""Reads and writes for the export folder of the weekly run.

::

    results/<tech>/<version>/              a technology's cell rows with their findings
    results/<tech>/<version>/_set_aside/   quarantined records from its report files
    results/<tech>/_commits/               numbered commit markers; the latest points to the current version
    header_faults/<run date>/              report files that are missing a required column
    <run date>__MERGED/                    the deduplicated rows of all results
    <run date>__MERGED_Consolidated/       the worklist

A result is written directly to its final location and committed with a small marker file. The switch
from the previous result to the new one is therefore atomic per technology, and no result is ever copied.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from sectorwatch.columns import (
    DETAIL_ROW_COLUMNS,
    WORKLIST_ROW_COLUMNS,
    unknown_headers,
)
from sectorwatch.filesystem import HadoopPath
from sectorwatch.operators.shaping import (
    detail_sort_columns,
    create_empty_df,
    sort_detail,
    union_reports,
)
from sectorwatch.operators.worklist import sort_worklist, rank_worklist
from sectorwatch.sinks.publishing import new_staging_path
from sectorwatch.sinks.reports import write_parts, write_report, write_report_file
from sectorwatch.sources.exports import (
    cast_measures,
    read_export,
    read_results,
    build_string_schema,
)

# The leading underscore hides the table from readers of the result; the subdirectory can still be read directly.
_QUARANTINE_PATH = "_set_aside/rows"


class IncompleteResultError(RuntimeError):
    """Raised when a stored result is incomplete and must not be used to build a report."""


class ExportFolder:
    """Writes and reads the per-technology results and the dated reports under ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.root = HadoopPath(spark, path)

    def result_location(self, tech: str) -> HadoopPath:
        """Return the directory of a technology's current result.

        Raises:
            FileNotFoundError: If the technology has no committed result.
        """
        commit = self._last_commit(tech)
        if commit is None:
            raise FileNotFoundError(f"{self.root.path} holds no result of {tech}")
        return self._feed(tech) / commit["version"]

    def header_faults_location(self, run_date: str) -> HadoopPath:
        """Return the path of a run's Parquet table of header faults, which exists only if any were recorded."""
        return self.root / "header_faults" / check_run_date(run_date)

    def set_aside_location(self, tech: str) -> HadoopPath:
        """Return the path of a result's Parquet quarantine table, which exists only if records were quarantined."""
        return self.result_location(tech) / _QUARANTINE_PATH

    def merged_location(self, run_date: str) -> HadoopPath:
        """Return the directory of a run's merged report."""
        return self.root / f"{check_run_date(run_date)}__MERGED"

    def worklist_location(self, run_date: str) -> HadoopPath:
        """Return the directory of a run's worklist."""
        return self.root / f"{check_run_date(run_date)}__MERGED_Consolidated"

    def result_source(self, tech: str) -> str | None:
        """Return the source recorded for a technology's result, or ``None`` if the result is missing or incomplete."""
        commit = self._last_commit(tech)
        is_complete = (
            commit is not None
            and commit["bytes"] == (self._feed(tech) / commit["version"]).size()
        )
        return commit["source"] if is_complete else None

    def expect_results(self, techs: Iterable[str]) -> None:
        """Mark ``techs`` as expected, so no report is built without them if the run is interrupted."""
        for tech in techs:
            self._feed(tech).make_folder()

    def draft_set_aside(self, quarantine_df: DataFrame) -> dict[str, HadoopPath]:
        """Stage the quarantined records of all feeds and return each feed's partition path for ``commit_result``."""
        staging_path = new_staging_path(self.root)
        quarantine_df.hint("rebalance", "tech").write.partitionBy("tech").parquet(
            staging_path.path
        )
        return {
            entry.name.removeprefix("tech="): staging_path / entry.name
            for entry in staging_path.entries("tech=*")
        }

    def write_version(self, tech: str, detail_df: DataFrame) -> HadoopPath:
        """Write a new version of a technology's result, even if empty. Readers see it only once it is committed."""
        version = (
            self._feed(tech)
            / f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        )
        write_parts(sort_detail(detail_df), version, ".")
        return version

    def commit_result(
        self,
        tech: str,
        version: HadoopPath,
        source: str,
        quarantine: HadoopPath | None = None,
    ) -> None:
        """Commit ``version`` as the technology's current result, independently of other technologies."""
        if quarantine is not None:
            quarantine.move_to(version / _QUARANTINE_PATH)
        previous_commit = self._last_commit(tech)
        number = previous_commit["number"] + 1 if previous_commit else 0
        commit = {
            "number": number,
            "version": version.name,
            "source": source,
            "bytes": version.size(),
        }
        (self._feed(tech) / "_commits" / f"{number:06d}.json").write_text(
            json.dumps(commit)
        )

    def read_results(self, techs: Iterable[str]) -> DataFrame:
        """Read the stored results of ``techs`` and union them by column name.

        Raises:
            IncompleteResultError: If any result is only partially written.
        """
        existing_techs = [tech for tech in techs if self._feed(tech).exists()]
        incomplete_techs = [
            tech for tech in existing_techs if self.result_source(tech) is None
        ]
        if incomplete_techs:
            raise IncompleteResultError(
                f"the result of {', '.join(incomplete_techs)} in {self.root.path} is only partly written; "
                "run again with the report files of that feed"
            )
        result_dfs = read_results(map(self.result_location, existing_techs))
        if not result_dfs:
            return cast_measures(
                create_empty_df(self.spark, build_string_schema(DETAIL_ROW_COLUMNS))
            )
        return union_reports(result_dfs)

    def write_merged(self, df: DataFrame, run_date: str) -> None:
        """Replace the merged report for ``run_date``, leaving other dates untouched.

        Rows are sorted only within each part file, since a global sort would need a second full shuffle.
        """
        columns = [
            *(name for name in DETAIL_ROW_COLUMNS if name in df.columns),
            *unknown_headers(df.columns),
        ]
        write_report(
            df.select(columns).sortWithinPartitions(*detail_sort_columns()),
            self.merged_location(run_date),
        )

    def read_merged(self, run_date: str) -> DataFrame:
        """Read the merged report for ``run_date``."""
        return read_export(self.merged_location(run_date))

    def write_worklist(self, sectors_df: DataFrame, run_date: str) -> None:
        """Replace the worklist for ``run_date``, sorted with the busiest sector first."""
        write_report(
            sort_worklist(sectors_df.select(*WORKLIST_ROW_COLUMNS)),
            self.worklist_location(run_date),
        )

    def write_worklist_file(self, sectors_df: DataFrame, run_date: str) -> HadoopPath:
        """Write the worklist as a single CSV file for use in spreadsheets and return its path."""
        target = self.root / f"{self.worklist_location(run_date).name}.csv"
        write_report_file(
            sort_worklist(sectors_df.select(*WORKLIST_ROW_COLUMNS)), target
        )
        return target

    def read_worklist(self, run_date: str) -> DataFrame:
        """Read the worklist for ``run_date``, sorted and with each row's rank in ``position``."""
        return rank_worklist(read_export(self.worklist_location(run_date)))

    def _feed(self, tech: str) -> HadoopPath:
        return self.root / "results" / tech

    def _last_commit(self, tech: str) -> dict | None:
        commits_dir = self._feed(tech) / "_commits"
        latest_name = max(
            (entry.name for entry in commits_dir.entries("*.json")), default=None
        )
        return (
            json.loads((commits_dir / latest_name).read_text()) if latest_name else None
        )


def check_run_date(run_date: str) -> str:
    """Validate that ``run_date`` is a calendar date in ``YYYYMMDD`` format and return it."""
    try:
        is_valid = f"{datetime.strptime(run_date, '%Y%m%d'):%Y%m%d}" == run_date
    except ValueError:
        is_valid = False
    if not is_valid:
        raise ValueError(f"a run date is written like 20210208, not {run_date!r}")
    return run_date
