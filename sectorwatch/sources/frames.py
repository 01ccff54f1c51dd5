"""Normalization of reports supplied as DataFrames with their source headers, such as database extracts."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit

from sectorwatch.columns import REPORT_FIELDS
from sectorwatch.config import DEFAULTS, Settings
from sectorwatch.functions.constants import constant_array
from sectorwatch.functions.extras import pack_extras
from sectorwatch.functions.text import null_if_missing
from sectorwatch.operators.shaping import with_default_column, tag_feed, union_reports


def union_feeds(
    feeds: Mapping[str, Iterable[DataFrame]], settings: Settings = DEFAULTS
) -> DataFrame:
    """Union each technology's string-typed report DataFrames into raw rows for ``SectorAnalysis``.

    The same rules apply as for report files: missing columns are null, traffic defaults to ``0`` if
    none of a feed's reports has that column, and unknown columns are packed into ``extras``.
    """
    feed_dfs = []
    for tech, reports in feeds.items():
        feed_df = with_default_column(
            union_reports(normalize_headers(df, settings) for df in reports),
            "traffic",
            "0",
        )
        missing_columns = {
            name: lit(None).cast("string")
            for name in REPORT_FIELDS
            if name not in feed_df.columns
        }
        feed_dfs.append(
            tag_feed(
                feed_df.withColumns(missing_columns).select(*REPORT_FIELDS, "extras"),
                tech,
            )
        )
    return union_reports(feed_dfs)


def normalize_headers(report_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Rename known headers to their internal column names and pack the remaining columns into ``extras``.

    Columns are selected by position, so header matching is case-sensitive even though Spark's column
    resolution is not.

    Raises:
        ValueError: If multiple headers map to the same column.
    """
    mapped_columns = []
    extra_headers = []
    extra_values = []
    for position, header in enumerate(report_df.columns, 1):
        value = col(f"field_{position}").cast("string")
        # Spark's CSV reader names a column with a blank header "_c<index>".
        is_blank = header in ("", f"_c{position - 1}")
        if name := (
            settings.blank_headers.get(position)
            if is_blank
            else settings.headers.get(header)
        ):
            mapped_columns.append((name, value))
        else:
            extra_headers.append(f"column {position}" if is_blank else header)
            extra_values.append(null_if_missing(value, settings.missing_marks))
    duplicates = sorted(
        name
        for name, count in Counter(name for name, _ in mapped_columns).items()
        if count > 1
    )
    if duplicates:
        raise ValueError(
            f"several headers fill the same column: {', '.join(duplicates)}"
        )
    extras = pack_extras(
        constant_array(extra_headers),
        array(*extra_values).cast("array<string>"),
        settings,
    )
    positional_df = report_df.toDF(
        *(f"field_{position}" for position in range(1, len(report_df.columns) + 1))
    )
    return positional_df.select(
        *(value.alias(name) for name, value in mapped_columns), extras.alias("extras")
    )
