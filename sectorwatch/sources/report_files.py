"""Parse report files consisting of title lines, a header and ``;``-separated data lines.

Spark's CSV reader cannot skip title lines and maps columns by position across files, so it would
swap values in reports with reordered columns. Instead, each block of lines carries its file's
header. The column mapping is resolved once per block without a join, so the query plan is the same
regardless of the number of distinct layouts.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_contains,
    array_except,
    array_position,
    col,
    collect_set,
    explode,
    format_string,
    get,
    isnotnull,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from sectorwatch.columns import RAW_ROW_COLUMNS, REPORT_FIELDS
from sectorwatch.config import DEFAULTS, Settings
from sectorwatch.functions.constants import constant_array, map_lookup
from sectorwatch.functions.extras import pack_extras
from sectorwatch.functions.text import (
    count_fields,
    join_labels,
    null_if_missing,
    split_fields,
)
from sectorwatch.functions.windows import window_by
from sectorwatch.operators.joins import join_summary
from sectorwatch.operators.locality import SITE_KEY, repartition_by_site
from sectorwatch.session import materialize
from sectorwatch.sources.import_folder import ImportFolder

# A file missing any of these columns would silently distort the totals or the worklist.
REQUIRED_COLUMNS = (
    "area_code",
    "availability",
    "band",
    "cell",
    "node",
    "volume",
    "week_label",
)

# Approximate size of a data line, used to size partitions without scanning the files.
_ESTIMATED_LINE_BYTES = 100

# Columns needed to compute line numbers later. Each block's last line carries the block's metadata.
_LINE_METADATA_COLUMNS = (
    "path",
    "tech",
    "header_no",
    "block",
    "block_lines",
    "index",
    "line",
    "line_fields",
    "header_fields",
)


def read_feeds(
    spark: SparkSession, import_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read the deduplicated raw rows from all report files in an import folder."""
    return ReportParser(ImportFolder(spark, import_dir, settings)).distinct_rows()


def read_reports(
    spark: SparkSession, import_dir: str, tech: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Read the deduplicated raw rows from a single feed's report files."""
    return read_feeds(spark, import_dir, settings.only(tech))


class ReportParser:
    """Parses the report files in an import folder into rows."""

    def __init__(self, folder: ImportFolder) -> None:
        self.folder = folder
        self.settings = folder.settings

    @cached_property
    def headers(self) -> DataFrame:
        """The file listing with a parsed ``header`` column, which is null for files without a header.

        Each header field is a struct of its zero-based position (``place``), ``text`` and target ``column``, if any.
        """
        return self.folder.files.withColumn("header", self._header)

    def faulty_files(self) -> DataFrame:
        """Return the ``path``, ``tech`` and ``missing_columns`` of each file whose header lacks required columns."""
        missing_columns = join_labels(
            array_except(constant_array(REQUIRED_COLUMNS), "header.column")
        )
        return self.headers.select(
            "path", "tech", missing_columns.alias("missing_columns")
        ).dropna()

    def unknown_headers(self) -> dict[str, list[str]]:
        """Return the sorted names of each feed's unmapped columns, which are stored in ``extras``."""
        extra_columns = self._with_layout(self.folder.files).select(
            "tech", explode("others.name").alias("name")
        )
        return dict(
            extra_columns.groupBy("tech").agg(sort_array(collect_set("name"))).collect()
        )

    def distinct_rows(self, default_traffic: bool = True) -> DataFrame:
        """Return the deduplicated data rows of all files, with the columns in ``columns.RAW_ROW_COLUMNS``.

        Short lines are padded with nulls and overlong lines are skipped. Columns missing from a file
        are null, and unknown columns are packed into ``extras``. With ``default_traffic``, traffic
        defaults to ``0`` for feeds in which no file has a traffic column.
        """
        return self.counted_rows(default_traffic=default_traffic).drop("copies")

    def counted_rows(
        self, by: Sequence[str] = (), default_traffic: bool = True
    ) -> DataFrame:
        """Return ``distinct_rows`` with an occurrence count in ``copies``, per file if ``by`` is ``["path"]``."""
        row_counts = (
            self._parsed_lines(default_traffic)
            .groupBy(*by, *RAW_ROW_COLUMNS)
            .agg(F.sum("copies").alias("copies"))
        )
        return row_counts.filter(col("copies") > 0)

    def rows_and_overlong_lines(self) -> tuple[DataFrame, DataFrame]:
        """Return ``distinct_rows``, materialized by feed, and the rejected ``ragged_lines`` in a single scan."""
        lines = self._parsed_lines(default_traffic=True).withColumn(
            "line_fields", size("values")
        )
        needs_metadata = _is_last_line_in_block() | (
            col("line_fields") > col("header_fields")
        )
        annotated = lines.withColumn(
            "note", when(needs_metadata, struct(*_LINE_METADATA_COLUMNS))
        )
        repartitioned = repartition_by_site(
            annotated.select(*RAW_ROW_COLUMNS, "note", "copies"),
            RAW_ROW_COLUMNS,
            self.folder.size // _ESTIMATED_LINE_BYTES,
        )
        row_counts = (
            repartitioned.groupBy(SITE_KEY, *RAW_ROW_COLUMNS, "note")
            .agg(F.sum("copies").alias("copies"))
            .drop(SITE_KEY)
        )
        materialized = materialize(row_counts, partition_by=["tech"])
        line_metadata = materialized.filter(isnotnull("note.path")).select("note.*")
        return materialized.filter(col("copies") > 0).select(
            *RAW_ROW_COLUMNS
        ), _with_line_numbers(line_metadata)

    def ragged_lines(self) -> DataFrame:
        """Return the data lines whose field count differs from the header's, with their line numbers.

        ``outcome`` is ``rejected`` for a line with too many fields and ``padded`` for too few.
        """
        lines = self._lines().withColumn("line_fields", count_fields(col("line")))
        is_ragged = (col("line") != "") & (col("line_fields") != col("header_fields"))
        return _with_line_numbers(
            materialize(
                lines.filter(_is_last_line_in_block() | is_ragged).select(
                    *_LINE_METADATA_COLUMNS
                )
            )
        )

    @cached_property
    def _header(self) -> Column:
        def parse_header_field(text: Column, position: Column) -> Column:
            positional_column = map_lookup(position + 1, self.settings.blank_headers)
            column = when(text == "", positional_column).otherwise(
                map_lookup(text, self.settings.headers)
            )
            return struct(
                position.alias("place"), text.alias("text"), column.alias("column")
            )

        return transform(split_fields(col("header_line")), parse_header_field)

    def _with_layout(self, files: DataFrame) -> DataFrame:
        """Add the positions of known columns (``places``, -1 if missing) and the unmapped columns (``others``)."""

        def to_extra_field(field: Column) -> Column:
            fallback_name = when(
                field["text"] == "", format_string("column %d", field["place"] + 1)
            )
            return struct(
                field["place"].alias("place"),
                fallback_name.otherwise(field["text"]).alias("name"),
            )

        positions = transform(
            constant_array(REPORT_FIELDS),
            lambda name: array_position("header.column", name) - 1,
        )
        extra_fields = transform(
            F.filter("header", lambda field: ~array_contains("places", field["place"])),
            to_extra_field,
        )
        return (
            files.withColumn("header", self._header)
            .withColumn("places", positions.cast("array<int>"))
            .withColumns({"header_fields": size("header"), "others": extra_fields})
        )

    def _lines(self) -> DataFrame:
        """Explode blocks into lines with their layout and ``index``. An empty sentinel line ends each block."""
        blocks = self._with_layout(self.folder.blocks()).withColumn(
            "block_lines", size("lines")
        )
        return blocks.select(
            "*", posexplode(array_append("lines", "")).alias("index", "line")
        )

    def _parsed_lines(self, default_traffic: bool) -> DataFrame:
        def get_value_at(position: Column) -> Column:
            return null_if_missing(get("values", position), self.settings.missing_marks)

        columns = {
            name: get_value_at(get("places", index))
            for index, name in enumerate(REPORT_FIELDS)
        }
        columns["extras"] = pack_extras(
            col("others.name"), transform("others.place", get_value_at), self.settings
        )
        if default_traffic:
            feeds_with_traffic = (
                self.headers.filter(array_contains("header.column", "traffic"))
                .select("tech")
                .distinct()
            )
            has_traffic = col("tech").isin(
                [feed.tech for feed in feeds_with_traffic.collect()]
            )
            columns["traffic"] = when(has_traffic, columns["traffic"]).otherwise("0")
        split_lines = self._lines().withColumn("values", split_fields(col("line")))
        return reject_overlong_rows(split_lines).withColumns(columns)


def reject_overlong_rows(parsed_lines: DataFrame) -> DataFrame:
    """Add ``copies``: 0 if ``line`` is empty or has more ``values`` than ``header_fields``, otherwise 1.

    A filter would be equivalent, but would cause Spark to split every line twice.
    """
    is_valid = (col("line") != "") & (size("values") <= col("header_fields"))
    return parsed_lines.withColumn("copies", is_valid.cast("int"))


def _is_last_line_in_block() -> Column:
    return col("index") == col("block_lines")


def _with_line_numbers(line_metadata: DataFrame) -> DataFrame:
    """Add each flagged line's number in its file, using the cumulative line count of preceding blocks."""
    lines_before = F.sum("block_lines").over(window_by("path").orderBy("block")) - col(
        "block_lines"
    )
    block_offsets = line_metadata.filter(_is_last_line_in_block()).select(
        "path", "block", lines_before.alias("lines_before")
    )
    outcome = when(col("line_fields") > col("header_fields"), "rejected").otherwise(
        "padded"
    )
    return join_summary(
        line_metadata.filter(~_is_last_line_in_block()),
        block_offsets,
        ["path", "block"],
    ).select(
        "path",
        (col("header_no") + col("lines_before") + col("index") + 1).alias("line_no"),
        "tech",
        "line",
        "line_fields",
        "header_fields",
        outcome.alias("outcome"),
    )
