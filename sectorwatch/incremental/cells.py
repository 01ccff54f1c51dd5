"""The latest version of each cell-week, and the change history of each cell's identity attributes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lag,
    lead,
    struct,
    to_date,
    trunc,
)

from sectorwatch.columns import (
    ARRIVAL_ORDER_COLUMNS,
    CELL_ROW_COLUMNS,
    CELL_WEEK_KEYS,
    FEED_WEEK_KEYS,
    LINE_KEYS,
)
from sectorwatch.config import DEFAULTS, Settings
from sectorwatch.filesystem import HadoopPath
from sectorwatch.functions.windows import window_by
from sectorwatch.incremental.loads import union_with_stored_rows
from sectorwatch.operators.cleaning import clean_text, get_latest_versions, parse_rows
from sectorwatch.operators.locality import (
    TASK_KEY,
    repartition_by_week,
    get_week_row_counts,
)
from sectorwatch.session import materialize
from sectorwatch.sinks.versioned import VersionedTable

_IDENTITY_COLUMNS = ("node", "station_id", "band", "municipality_code")
_PRECEDENCE_COLUMNS = (*ARRIVAL_ORDER_COLUMNS, "stored")


class CellWeekTable:
    """A merge-on-read table with the most recently received typed row for each cell and week.

    Rows keep their arrival time, so an older version never replaces a newer one. Merges are idempotent
    and loads may arrive in any order. A merge appends only new or newer rows. Superseded versions are
    filtered out on read until ``compact`` removes them.
    """

    def __init__(self, root: HadoopPath, settings: Settings = DEFAULTS) -> None:
        self.settings = settings
        self.table = VersionedTable(
            root,
            FEED_WEEK_KEYS,
            fold=_get_current_versions,
            arranged=True,
            fold_keys=CELL_WEEK_KEYS,
        )

    def merge(self, landed_df: DataFrame) -> None:
        """Upsert a load of landed lines, inserting new cell-weeks and replacing restated ones."""
        self._merge_typed(self._typed(landed_df))

    def backfill(self, landed_df: DataFrame) -> None:
        """Merge historical data in one load per calendar month of arrival."""
        # Partition by month first so that each load avoids a full scan of the history.
        typed_df = materialize(
            self._typed(landed_df).withColumn("month", arrival_month()),
            partition_by=["month"],
        )
        months = sorted(
            row.month for row in typed_df.select("month").distinct().collect()
        )
        for load_df in [
            typed_df.filter(col("month") == month_start) for month_start in months
        ] or [typed_df]:
            self._merge_typed(load_df.drop("month"))

    def read(self) -> DataFrame:
        """Return the current rows, each with its source delivery and line."""
        return self.table.current().select(*CELL_ROW_COLUMNS, *LINE_KEYS)

    def compact(self) -> list[HadoopPath]:
        """Rewrite the current rows into a small number of files, and only then delete the superseded data.

        Return the superseded directories written by other runs, which are left in place.
        """
        self.table.compact()
        return self.table.free_superseded()

    def storage(self) -> DataFrame:
        """Return a snapshot of ``stored_rows`` (including superseded rows) and ``files`` per technology and week."""
        file_row_counts_df = (
            self.table.read_all_files().groupBy(*FEED_WEEK_KEYS, "file").count()
        )
        agg_exprs = (F.sum("count").alias("stored_rows"), count("*").alias("files"))
        return materialize(file_row_counts_df.groupBy(*FEED_WEEK_KEYS).agg(*agg_exprs))

    def _typed(self, landed_df: DataFrame) -> DataFrame:
        return parse_rows(clean_text(landed_df, self.settings), self.settings).select(
            *CELL_ROW_COLUMNS, *ARRIVAL_ORDER_COLUMNS
        )

    def _merge_typed(self, typed_df: DataFrame) -> None:
        versions_df = union_with_stored_rows(
            typed_df,
            self.table,
            CELL_WEEK_KEYS,
            (*CELL_WEEK_KEYS, *ARRIVAL_ORDER_COLUMNS),
            _deduplicate_unnamed_cells,
        )
        latest_df = get_latest_versions(
            versions_df, (*CELL_WEEK_KEYS, TASK_KEY), _PRECEDENCE_COLUMNS
        )
        self.table.write(latest_df.filter(~col("stored")).drop("stored", TASK_KEY))


def _get_current_versions(stored: DataFrame) -> DataFrame:
    return get_latest_versions(
        repartition_by_week(stored, CELL_WEEK_KEYS, get_week_row_counts(stored)),
        (*CELL_WEEK_KEYS, TASK_KEY),
    ).drop(TASK_KEY)


def _deduplicate_unnamed_cells(versions: DataFrame) -> DataFrame:
    """Deduplicate rows with a null cell name before repartitioning, since many can share one key and cause skew."""
    is_unnamed = isnull("cell")
    return versions.filter(~is_unnamed).unionByName(
        get_latest_versions(versions.filter(is_unnamed), by=_PRECEDENCE_COLUMNS)
    )


def arrival_month() -> Column:
    """Return the first day of the month in which a landed line was received."""
    return trunc(to_date("received_at"), "month")


def cell_history(typed_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each cell's node, station, band and municipality.

    ``typed_df`` holds typed landed rows; the last row received for each cell-week is used. A version is valid
    from ``valid_from`` (inclusive) to ``valid_to`` (exclusive), and a gap in reporting does not end it.
    """
    cell_keys = ("tech", "cell")
    cell_weeks_df = get_latest_versions(
        typed_df.filter(isnotnull("cell")), (*cell_keys, "year_week")
    )
    cell_window = window_by(*cell_keys).orderBy("year_week")
    identity = struct(*_IDENTITY_COLUMNS)
    return (
        cell_weeks_df.withColumn(
            "changed", ~identity.eqNullSafe(lag(identity).over(cell_window))
        )
        .withColumn("version", count_if("changed").over(cell_window))
        .groupBy(*cell_keys, "version", *_IDENTITY_COLUMNS)
        .agg(F.min("year_week").alias("valid_from"), count("*").alias("weeks"))
        .withColumn(
            "valid_to",
            lead("valid_from").over(window_by(*cell_keys).orderBy("version")),
        )
        .select(
            *cell_keys, "version", *_IDENTITY_COLUMNS, "valid_from", "valid_to", "weeks"
        )
    )
