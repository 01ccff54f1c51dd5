from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from sectorwatch.cli import main
from sectorwatch.jobs import discover_table_jobs
from sectorwatch.streaming.arrivals import ArrivalMonitor
from tests.support import make_landed_table, line, series, write_file, write_reports

pytestmark = pytest.mark.usefixtures("spark")

LINES = series("HALVED", [100, 50]) + series("GONE", [10, 1])


def run(*args: object) -> int:
    return main([str(arg) for arg in args])


def test_list_prints_every_job_with_description(capsys):
    assert run("list") == 0
    job_descriptions = dict(
        text.split(maxsplit=1) for text in capsys.readouterr().out.splitlines()
    )
    assert job_descriptions.keys() == discover_table_jobs().keys()


def test_weekly_run_applies_settings_file(tmp_path, capsys):
    write_reports(tmp_path / "in", LINES)
    (tmp_path / "settings.json").write_text(json.dumps({"rule": {"max_delta": -0.5}}))
    dir_args = ("--import-dir", tmp_path / "in", "--export-dir", tmp_path / "out")
    options = ("--run-date", "20210208", "--single-file", "--control-totals")
    assert (
        run("--settings", tmp_path / "settings.json", "weekly", *dir_args, *options)
        == 0
    )
    worklist = (
        (tmp_path / "out" / "20210208__MERGED_Consolidated.csv")
        .read_text()
        .splitlines()
    )
    assert [record.split(";")[9] for record in worklist] == ["ref2", "HALVED1", "GONE1"]
    assert "2020W51" in capsys.readouterr().out

    assert run("changes", "--export-dir", tmp_path / "out", "20210208", "20210208") == 0
    assert "still_listed" in capsys.readouterr().out


def test_weekly_run_fails_on_empty_import_directory(tmp_path):
    assert (
        run("weekly", "--import-dir", tmp_path, "--export-dir", tmp_path / "out") == 1
    )


def test_conf_option_sets_spark_config(spark, tmp_path):
    run(
        "--conf",
        "spark.sectorwatch.note=a=b",
        "weekly",
        "--import-dir",
        tmp_path,
        "--export-dir",
        tmp_path,
    )
    assert spark.conf.get("spark.sectorwatch.note") == "a=b"


def test_strict_mode_logs_invalid_value_and_publishes_nothing(tmp_path, caplog):
    write_reports(tmp_path / "in", [*LINES, line(volume="12 GB")])
    (tmp_path / "settings.json").write_text(json.dumps({"strict": True}))
    dir_args = ("--import-dir", tmp_path / "in", "--export-dir", tmp_path / "out")
    assert run("--settings", tmp_path / "settings.json", "weekly", *dir_args) == 1
    assert "not a number: 12 GB" in caplog.text
    assert not (tmp_path / "out" / "results").exists()


def test_check_files_fails_on_invalid_header(tmp_path):
    write_file(tmp_path / "in" / "4G" / "a.csv", ["", "", "Célula", "A"])
    assert (
        run(
            "check-files",
            "--import-dir",
            tmp_path / "in",
            "--output-dir",
            tmp_path / "out",
        )
        == 1
    )
    assert pq.read_table(tmp_path / "out" / "lineage")["rows_credited"].to_pylist() == [
        1
    ]


def test_jobs_and_streams_run_by_name(spark, tmp_path):
    (tmp_path / "in").mkdir()
    pq.write_table(make_landed_table(LINES), tmp_path / "in" / "cell_reports.parquet")
    assert (
        run(
            "job",
            "sector_detail",
            "--data-dir",
            tmp_path / "in",
            "--output-dir",
            tmp_path,
        )
        == 0
    )
    assert pq.read_table(tmp_path / "sector_detail").num_rows == 4

    assert (
        run(
            "stream",
            "arrivals",
            "--source-dir",
            tmp_path / "in",
            "--state-dir",
            tmp_path / "state",
        )
        == 0
    )
    assert (
        ArrivalMonitor(spark, str(tmp_path / "in"), str(tmp_path / "state"))
        .read()
        .first()
        .line_count
        == 4
    )
