"""File-level checks on an import folder, intended to run before the weekly job."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    coalesce,
    col,
    count,
    date_format,
    date_from_unix_date,
    floor,
    size,
    sort_array,
)

from sectorwatch.columns import RAW_ROW_COLUMNS, REPORT_FIELDS
from sectorwatch.filesystem import HadoopPath
from sectorwatch.functions.constants import constant_array
from sectorwatch.functions.text import join_labels
from sectorwatch.operators.joins import join_summary
from sectorwatch.operators.ranking import with_rank
from sectorwatch.session import materialize
from sectorwatch.sinks.publishing import write_table
from sectorwatch.sources.import_folder import ImportFolder
from sectorwatch.sources.report_files import ReportParser

_REQUIRED_COLUMNS = sorted(set(REPORT_FIELDS) - {"traffic"})
_DAY_MS = 24 * 60 * 60 * 1000


def quarantine_ragged_lines(
    import_folder: ImportFolder, quarantine_path: HadoopPath
) -> DataFrame:
    """Write and return the lines that the reader skips or pads, with their file path and line number."""
    ragged_df = ReportParser(import_folder).ragged_lines()
    return write_table(ragged_df, quarantine_path, partition_by=["outcome"])


def check_headers(import_folder: ImportFolder) -> DataFrame:
    """Check each report file's header for missing, duplicate and unknown columns.

    ``passed`` is true when no required column is missing (traffic is optional) and none is duplicated.
    ``same_layout`` counts the feed's files with an identical header, which makes outliers easy to spot.
    """
    headers_df = ReportParser(import_folder).headers.withColumn(
        "header", coalesce("header", array())
    )
    files_df = headers_df.withColumns(
        {"layout": col("header.text"), "filled": array_compact("header.column")}
    )
    layout_counts_df = files_df.groupBy("tech", "layout").agg(
        count("*").alias("same_layout")
    )
    missing_columns = join_labels(
        array_except(constant_array(_REQUIRED_COLUMNS), "filled")
    )
    unknown_fields = F.filter(
        "header", lambda field: field["column"].isNull() & (field["text"] != "")
    )
    has_duplicates = size(array_distinct("filled")) < size("filled")
    return join_summary(files_df, layout_counts_df, ["tech", "layout"]).select(
        "path",
        "tech",
        size("header").alias("header_fields"),
        missing_columns.alias("missing_columns"),
        join_labels(sort_array(array_distinct(unknown_fields["text"]))).alias(
            "unknown_headers"
        ),
        array_contains("filled", "traffic").alias("has_traffic"),
        has_duplicates.alias("doubled"),
        (missing_columns.isNull() & ~has_duplicates).alias("passed"),
        "same_layout",
    )


def build_file_lineage(import_folder: ImportFolder) -> DataFrame:
    """Return the UTC modification date of each report file and its feed, and the file's row counts.

    ``recency`` is 1 for a feed's newest files. ``rows_read`` counts a file's usable data lines.
    Each distinct row is attributed to the newest file that contains it, with ties broken by path,
    so a file with zero ``rows_credited`` can be removed without changing any result.
    """
    listing_df = import_folder.files.select("path", "tech", "modified_ms").withColumn(
        "age", -col("modified_ms")
    )
    ranked_df = with_rank(listing_df, by=["tech", "age", "path"], ascending=True)
    mtime_ranks_df = ranked_df.groupBy("tech", "age").agg(
        F.min("position").alias("shared_position")
    )
    feeds_df = ranked_df.groupBy("tech").agg(
        F.min("position").alias("feed_position"),
        F.max("modified_ms").alias("feed_modified_ms"),
    )
    files_df = join_summary(
        join_summary(ranked_df, mtime_ranks_df, ["tech", "age"]), feeds_df, ["tech"]
    )
    return (
        files_df.join(
            _rows_per_file(import_folder, ranked_df.select("path", "position")),
            "position",
            "left",
        )
        .select(
            "path",
            "tech",
            _utc_date(col("modified_ms")).alias("file_date"),
            _utc_date(col("feed_modified_ms")).alias("feed_date"),
            (col("shared_position") - col("feed_position") + 1).alias("recency"),
            "rows_read",
            "rows_credited",
        )
        .fillna(0, ["rows_read", "rows_credited"])
    )


def _rows_per_file(import_folder: ImportFolder, positions_df: DataFrame) -> DataFrame:
    """Count rows per file ``position``, attributing each distinct row to the first file that contains it."""
    row_counts_df = ReportParser(import_folder).counted_rows(by=["path"])
    rows_df = materialize(
        join_summary(row_counts_df, positions_df, ["path"]).drop("path")
    )
    read_counts_df = rows_df.groupBy("position").agg(F.sum("copies").alias("rows_read"))
    credited_counts_df = (
        rows_df.groupBy(*RAW_ROW_COLUMNS)
        .agg(F.min("position").alias("position"))
        .groupBy("position")
        .agg(count("*").alias("rows_credited"))
    )
    return read_counts_df.join(credited_counts_df, "position", "left")


def _utc_date(epoch_ms: Column) -> Column:
    return date_format(
        date_from_unix_date(floor(epoch_ms / _DAY_MS).cast("int")), "yyyyMMdd"
    )
