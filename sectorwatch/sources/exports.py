"""Readers for exported results and reports: ``;``-delimited CSV with a header and no title lines."""

from __future__ import annotations

import csv
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, replace
from pyspark.sql.types import StringType, StructField, StructType

from sectorwatch.columns import NUMERIC_COLUMNS, get_column_for_export_header
from sectorwatch.filesystem import HadoopPath
from sectorwatch.functions.numbers import null_if_not_finite
from sectorwatch.functions.text import SEPARATOR

CSV_OPTIONS = {
    "header": True,
    "sep": SEPARATOR,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def read_results(sources: Iterable[HadoopPath]) -> list[DataFrame]:
    """Read exported files or directories of part files into one DataFrame per distinct header.

    Columns are matched by header, renamed to their internal names and cast to their types. The read
    fails if a part file's header differs from the others in its directory.
    """
    sources_by_header = defaultdict(list)
    for source in sources:
        sources_by_header[(find_part_file(source) or source).read_first_line()].append(
            source
        )
    return [
        _read_with_shared_header(header, paths)
        for header, paths in sources_by_header.items()
    ]


def read_export(source: HadoopPath) -> DataFrame:
    """Read a single exported file or directory; see ``read_results``."""
    return read_results([source])[0]


def find_part_file(folder: HadoopPath) -> HadoopPath | None:
    """Return any Spark part file in ``folder``, or ``None`` if there is none."""
    return next((folder / entry.name for entry in folder.entries("part-*")), None)


def build_string_schema(names: Iterable[str]) -> StructType:
    """Build a schema of string columns with the given names."""
    return StructType([StructField(name, StringType()) for name in names])


def cast_measures(df: DataFrame) -> DataFrame:
    """Cast measures to double, accepting either decimal separator, and ``excluded`` to boolean."""
    cast_exprs = {
        name: null_if_not_finite(replace(name, lit(","), lit(".")).cast("double"))
        for name in df.columns
        if name in NUMERIC_COLUMNS
    }
    if "excluded" in df.columns:
        cast_exprs["excluded"] = coalesce(col("excluded").cast("boolean"), lit(False))
    return df.withColumns(cast_exprs)


def _read_with_shared_header(header_line: str, sources: list[HadoopPath]) -> DataFrame:
    headers = next(
        csv.reader([header_line.removeprefix("\ufeff")], delimiter=SEPARATOR)
    )
    spark = sources[0].spark
    column_names = [get_column_for_export_header(header) for header in headers]
    # Spark can validate part file headers against a schema only if the names are unique ignoring case.
    has_unique_headers = len({header.lower() for header in headers}) == len(headers)
    raw_df = (
        spark.read.schema(
            build_string_schema(headers if has_unique_headers else column_names)
        )
        .options(**CSV_OPTIONS, enforceSchema=not has_unique_headers, mode="FAILFAST")
        # By default, Spark would also treat a carriage return inside a value as a record separator.
        .option("lineSep", "\r\n" if header_line.endswith("\r") else "\n")
        .csv([source.pattern for source in sources])
    )
    return cast_measures(raw_df.toDF(*column_names))
