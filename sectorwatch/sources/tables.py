"""Schemas and readers for the input tables, each stored in the data directory as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from sectorwatch.columns import RAW_ROW_COLUMNS
from sectorwatch.filesystem import HadoopPath

RAW_ROW_SCHEMA = ", ".join(f"{name} string" for name in RAW_ROW_COLUMNS)
CELL_REPORTS_SCHEMA = (
    f"delivery_id bigint, line_no bigint, received_at timestamp_ntz, {RAW_ROW_SCHEMA}"
)
INSPECTIONS_SCHEMA = (
    "inspection_id bigint, tech string, node string, sector string, year_week string, "
    "visited_at timestamp_ntz, fault_found boolean"
)
EXCLUSION_RULES_SCHEMA = (
    "rule_id bigint, tech string, area_code string, band string, "
    "first_week string, last_week string, reason string"
)


def read_cell_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw landing table: every delivered data line, split into fields but otherwise unmodified.

    Rows with the same ``delivery_id`` and ``line_no`` are duplicates from a retried load.
    """
    return _read_table(spark, data_dir, "cell_reports", CELL_REPORTS_SCHEMA)


def read_inspections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read sector field inspections. ``fault_found`` is the result, or null while an inspection is open."""
    return _read_table(spark, data_dir, "inspections", INSPECTIONS_SCHEMA)


def read_exclusion_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the manually maintained rules that exclude cells from the worklist. Nulls act as wildcards."""
    return _read_table(spark, data_dir, "exclusion_rules", EXCLUSION_RULES_SCHEMA)


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a file stream reader that does not skip files based on their age."""
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def _read_table(
    spark: SparkSession, data_dir: str, name: str, schema: str
) -> DataFrame:
    return spark.read.schema(schema).parquet(
        (HadoopPath(spark, data_dir) / f"{name}.parquet").pattern
    )
