"""Tests for the streaming jobs, including out-of-order input and restart after a mid-batch failure."""

from __future__ import annotations

import os
import time
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import explode, lit, sequence

from sectorwatch.sinks import versioned
from sectorwatch.streaming.landing import CellWeekStream, ReportFileStream
from sectorwatch.streaming.sectors import WorklistStream
from tests.support import (
    assert_same_rows,
    landed,
    make_landed_table,
    line,
    collect_rows,
    series,
    measure_shuffle_rows,
    stop_before_marking,
    write_file,
    write_reports,
)


def write_backdated_file(inbox: Path, table: pa.Table) -> None:
    """Write a Parquet file with a modification time one year before the previous file's."""
    inbox.mkdir(exist_ok=True)
    file_index = len(list(inbox.iterdir()))
    pq.write_table(table, inbox / f"{file_index}.parquet")
    mtime = 1_600_000_000 - file_index * 365 * 86_400
    os.utime(inbox / f"{file_index}.parquet", (mtime, mtime))


def test_rows_with_invalid_week_are_quarantined_once(spark, tmp_path):
    for _ in range(2):
        write_backdated_file(
            tmp_path / "inbox",
            make_landed_table([line(week_label="Total"), line(volume="12 GB")]),
        )
    job = CellWeekStream(spark, str(tmp_path / "inbox"), str(tmp_path / "state"))
    job.catch_up(files_per_batch=1)
    assert collect_rows(job.read_quarantine(), "week_label") == [("Total",)]
    assert collect_rows(job.read(), "year_week", "volume") == [("2021W01", None)]


def test_late_rows_and_newer_weeks_retract_alerts(spark, tmp_path):
    job = WorklistStream(spark, str(tmp_path / "inbox"), str(tmp_path / "state"))

    def ingest_and_get_changes(lines):
        write_backdated_file(tmp_path / "inbox", make_landed_table(lines))
        job.catch_up()
        return dict(collect_rows(job.last_changes(), "sector_key", "status"))

    assert ingest_and_get_changes(series("A", [100, 1]) + series("B", [100, 1])) == {
        "A1": "new",
        "B1": "new",
    }
    assert ingest_and_get_changes(series("A", [None, 90], cell="AE")) == {
        "A1": "gone",
        "B1": "still_listed",
    }
    assert ingest_and_get_changes(series("C", [None, None, 5])) == {"B1": "gone"}
    assert job.read().isEmpty()


def test_report_files_are_ingested_exactly_once_using_their_own_headers(
    spark, tmp_path
):
    import_dir = tmp_path / "import"
    stream_paths = (str(tmp_path / "import"), str(tmp_path / "state"))
    write_reports(
        import_dir, [line(cell="A"), line(tech="5G", cell="B")], modified="2021-03-01"
    )
    write_reports(import_dir, [line(cell="in a subfolder")], "old/report.csv")
    ReportFileStream(spark, *stream_paths).catch_up()

    write_reports(
        import_dir,
        [line(cell="A"), line(cell="C")],
        "late (1).csv",
        modified="2020-01-01",
    )
    write_file(import_dir / "3G" / "new layout.csv", ["", "", "Nota;Célula", "x;D"])
    with stop_before_marking("landed"), pytest.raises(
        StreamingQueryException, match="InterruptedError"
    ):
        ReportFileStream(spark, *stream_paths).catch_up()
    write_reports(import_dir, [line(cell="E")], "_hidden.csv")
    ReportFileStream(spark, *stream_paths).catch_up()

    assert_same_rows(
        collect_rows(
            ReportFileStream(spark, *stream_paths).read(), "cell", "traffic", "extras"
        ),
        [
            ("A", "10", None),
            ("B", None, None),
            ("C", "10", None),
            ("D", None, "Nota=x"),
            ("E", "10", None),
        ],
    )


def test_running_stream_ingests_files_with_special_names(spark, tmp_path):
    job = ReportFileStream(spark, str(tmp_path / "import"), str(tmp_path / "state"))
    query = job.start("1 second", files_per_batch=1)
    deadline = time.monotonic() + 180
    try:
        write_reports(tmp_path / "outside", [line(cell="A")], "_late.csv")
        write_reports(tmp_path / "outside", [line(cell="B")], "10:30.csv")
        (tmp_path / "outside").rename(tmp_path / "import")
        while len(list(tmp_path.glob("state/files/_complete/*.json"))) < 2:
            assert query.isActive and time.monotonic() < deadline
            time.sleep(0.2)
    finally:
        query.stop()
    assert sorted(collect_rows(job.read(), "cell")) == [("A",), ("B",)]


def test_worklist_stream_recomputes_only_changed_sectors_and_compacts_tables(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versioned, "TIDY_FROM_PIECES", 3)
    job = WorklistStream(spark, str(tmp_path / "inbox"), str(tmp_path / "state"))
    nodes = explode(sequence(lit(1), lit(10_000)).cast("array<string>"))
    healthy_df = landed(spark, series("X", [100, 100])).withColumn("node", nodes)
    job.take_batch(healthy_df.union(landed(spark, series("A", [100, 1]))), 0)
    assert (
        measure_shuffle_rows(
            spark,
            lambda: job.take_batch(landed(spark, series("7", [900], cell="E")), 1),
        )
        < 100
    )
    for batch_id, cell in enumerate("IM", 2):
        job.take_batch(landed(spark, series("8", [100], cell=cell)), batch_id)
    assert collect_rows(job.read(), "position", "node", "volume_baseline") == [
        (1, "7", 1000),
        (2, "8", 300),
        (3, "A", 100),
    ]
    assert len(job.totals.table.read({("4G", "2020W50")}).inputFiles()) == 2
