"""Writers for ``;``-delimited CSV reports with the headers that downstream consumers expect."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_join, col, when

from sectorwatch.columns import NUMERIC_COLUMNS, export_header
from sectorwatch.filesystem import HadoopPath
from sectorwatch.functions.numbers import format_number
from sectorwatch.functions.text import SEPARATOR, quote_if_needed
from sectorwatch.session import get_checkpoint_folder
from sectorwatch.sinks.publishing import replacing
from sectorwatch.sources.exports import CSV_OPTIONS


def write_report(df: DataFrame, target: HadoopPath) -> None:
    """Replace ``target`` with a directory of spreadsheet-ready CSV part files with decimal commas.

    Each part file has a header. Reading the files in name order preserves the row order of ``df``.
    """
    with replacing(target) as staging_path:
        write_parts(df, staging_path, ",")


def write_parts(df: DataFrame, output_dir: HadoopPath, decimal: str) -> None:
    """Write CSV part files with headers to a new ``output_dir``, using the given decimal separator."""
    formatted_df = df.select(
        *(
            _format_column(name, decimal).alias(export_header(name))
            for name in df.columns
        )
    )
    formatted_df.write.options(**CSV_OPTIONS).csv(output_dir.path)


def write_report_file(df: DataFrame, target: HadoopPath) -> None:
    """Write a report like ``write_report``, but as a single file.

    Sorting and formatting still run in parallel; only concatenating the part files is sequential.
    """
    parts_dir = get_checkpoint_folder(df.sparkSession).make_temporary_folder(
        "report-parts"
    )
    df.select(format_csv_record(df.columns)).write.mode("append").text(
        parts_dir.path, compression="none"
    )
    part_names = sorted(
        (entry.name for entry in parts_dir.entries("part-*")), key=_partition_number
    )
    with replacing(target) as staging_path:
        staging_path.write_joined(
            (parts_dir / name for name in part_names),
            prefix=f"{header_line(df.columns)}\n",
        )


def header_line(columns: Sequence[str]) -> str:
    """Return the CSV header line for ``columns``."""
    return SEPARATOR.join(map(export_header, columns))


def format_csv_record(columns: Sequence[str]) -> Column:
    """Format ``columns`` as one CSV record with decimal commas. Nulls become empty fields."""
    fields = [
        (
            _format_column(name, ",")
            if name in NUMERIC_COLUMNS
            else quote_if_needed(_format_column(name))
        )
        for name in columns
    ]
    return array_join(array(*fields), SEPARATOR, null_replacement="")


def _partition_number(part_name: str) -> int:
    return int(part_name.split("-")[1])


def _format_column(name: str, decimal: str = ".") -> Column:
    if name in NUMERIC_COLUMNS:
        return format_number(col(name), decimal)
    if name == "excluded":
        return when(col(name), "TRUE")
    return col(name).cast("string")
