from __future__ import annotations

import csv
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, raise_error

from sectorwatch.filesystem import HadoopPath
from sectorwatch.operators.shaping import merge_results
from sectorwatch.plans.queries import worklist_report_lines
from sectorwatch.sinks.publishing import write_table
from sectorwatch.sinks.reports import write_report, write_report_file
from sectorwatch.sources.exports import read_export, read_results
from tests.support import assert_same_rows, collect_rows, write_file

# Synthetic values that exercise edge cases in CSV writing and parsing.
EDGE_CASE_STRINGS = [
    " a ",
    " ",
    "a;b",
    '"',
    '""',
    '"a"',
    'a"',
    "\\",
    '\\"',
    "#a",
    "ação🗼",
    "a\rb",
    "\t",
    "null",
    None,
]


def test_report_round_trip_preserves_types_and_values(spark, tmp_path):
    num_rows = len(EDGE_CASE_STRINGS)
    table = pa.table(
        {
            "region": EDGE_CASE_STRINGS,
            "traffic": [
                0.1 + 0.2,
                1e22,
                -1.5e-9,
                None,
                *map(float, range(num_rows - 4)),
            ],
            "excluded": [i % 2 == 0 for i in range(num_rows)],
            "extras": EDGE_CASE_STRINGS[::-1],
        }
    )
    source_df = spark.createDataFrame(table)
    target = HadoopPath(spark, str(tmp_path / "report [1]"))
    write_report(source_df, target)
    assert read_export(target).dtypes == source_df.dtypes
    assert set(collect_rows(read_export(target))) == set(collect_rows(source_df))


def test_external_result_files_are_merged_by_column_name(spark, tmp_path):
    write_file(
        tmp_path / "a.csv",
        ["TEC;VOLUME;VOLUME%;DropAnalise;VERIFICAR", "4G;1.5;inf;;", "4G;1.50;inf;;"],
    )
    write_file(
        tmp_path / "b.csv",
        ["﻿VERIFICAR;DropAnalise;VOLUME;TEC", "VOLUME;TRUE;2,5;5G"],
        "\r\n",
    )
    merged_df = merge_results(
        read_results(
            HadoopPath(spark, str(path)) for path in sorted(tmp_path.iterdir())
        )
    )
    assert merged_df.columns == ["tech", "volume", "volume_delta", "excluded", "alert"]
    assert_same_rows(
        collect_rows(merged_df),
        [("4G", 1.5, None, False, None), ("5G", 2.5, None, True, "VOLUME")],
    )


def test_single_file_export_preserves_partition_order(spark, tmp_path):
    volumes_df = spark.range(0, 40, numPartitions=12).select(
        col("id").cast("double").alias("volume")
    )
    write_report_file(volumes_df, HadoopPath(spark, str(tmp_path / "one.csv")))
    assert (tmp_path / "one.csv").read_text().split() == [
        "VOLUME",
        *(f"{i},0" for i in range(40)),
    ]


def test_worklist_file_contains_returned_records_in_order(spark, messy_dir, tmp_path):
    position_by_line = dict(
        collect_rows(
            worklist_report_lines(
                spark, messy_dir, work_dir=str(tmp_path), run_date="20210412"
            ),
            "line",
            "position",
        )
    )
    position_by_record = {
        tuple(next(csv.reader([text], delimiter=";"))): position
        for text, position in position_by_line.items()
    }
    with open(
        tmp_path / "20210412__MERGED_Consolidated.csv", encoding="utf-8", newline=""
    ) as file:
        written_positions = [
            position_by_record[tuple(record)]
            for record in csv.reader(file, delimiter=";")
        ]
    assert written_positions == sorted(position_by_line.values())


def test_overwrite_preserves_previous_table_on_failure_and_archives_it_on_success(
    spark, tmp_path
):
    target = HadoopPath(spark, str(tmp_path / "table"))
    write_table(spark.range(2), target)
    with pytest.raises(Exception, match="broken on purpose"):
        write_table(
            spark.range(2).select(
                raise_error("broken on purpose").cast("int").alias("id")
            ),
            target,
        )
    assert spark.read.parquet(target.path).count() == 2

    assert write_table(spark.range(5), target).count() == 5
    (superseded_dir,) = Path(tmp_path / "_superseded").iterdir()
    assert spark.read.parquet(str(superseded_dir)).count() == 2
