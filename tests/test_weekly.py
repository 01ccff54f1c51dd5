from __future__ import annotations

import csv
import shutil
from dataclasses import replace
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import coalesce, col, raise_error, when

from sectorwatch import DEFAULTS, run_weekly
from sectorwatch.filesystem import HadoopPath
from sectorwatch.operators.worklist import compare_worklists
from sectorwatch.plans.weekly import (
    MissingColumnsError,
    NoReportsError,
    control_totals,
    summarize_header_errors,
    store_results,
    unpivot_unknown_columns,
    write_merged_report,
)
from sectorwatch.sinks import export_folder
from sectorwatch.sinks.export_folder import ExportFolder, IncompleteResultError
from sectorwatch.sinks.reports import write_parts
from sectorwatch.sources.import_folder import ImportFolder
from tests import scenario
from tests.support import (
    HEADERS,
    assert_same_rows,
    format_data_line,
    line,
    collect_rows,
    spark_conf,
    write_file,
    write_reports,
)

RUN_DATE = "20240129"
NEXT_RUN_DATE = "20240205"
NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}

# Deliberately malformed lines. Only the last two parse to a row with a valid week and appear in the results.
MALFORMED_LINES = [
    line(week_label="Total"),
    line(week_label="W01/2024", traffic="1;surplus"),
    line(week_label="W01/2024", node="N99", volume="12 GB"),
    line(week_label="W01/2024", node=None, cell=None),
]
CONTROL_TOTALS = [
    ("2G", "2024W04", 2, 2, 1, 0),
    ("3G", "2024W03", 2, 2, 1, 1),
    ("4G", "2024W04", 35, 34, 8, 6),
    ("5G", "2024W04", 6, 6, 3, 1),
]


@pytest.fixture(scope="module")
def finished_run(spark, tmp_path_factory) -> Path:
    """Return a directory with the ``import`` and ``export`` folders of a run that wrote several part files per output."""
    run_dir = tmp_path_factory.mktemp("weekly")
    write_reports(run_dir / "import", scenario.LINES)
    write_reports(run_dir / "import", scenario.LINES[::-2], "overlap.csv")
    write_reports(run_dir / "import", MALFORMED_LINES, "faulty.csv")
    with spark_conf(spark, NO_COALESCE_CONF):
        run_weekly(spark, str(run_dir / "import"), str(run_dir / "export"), RUN_DATE)
    return run_dir


@pytest.fixture
def export(spark, finished_run, tmp_path) -> ExportFolder:
    """Return a per-test copy of the finished run's export folder that is safe to modify."""
    return ExportFolder(
        spark, str(shutil.copytree(finished_run / "export", tmp_path / "export"))
    )


def list_part_files(folder: str) -> list[Path]:
    return sorted(Path(folder).glob("part-*"))


def read_csv_records(folder: str) -> list[dict]:
    lines_per_file = (
        part_file.read_text(encoding="utf-8").splitlines()
        for part_file in list_part_files(folder)
    )
    return [
        record
        for lines in lines_per_file
        for record in csv.DictReader(lines, delimiter=";")
    ]


def test_run_writes_expected_worklist(export):
    assert (
        collect_rows(export.read_worklist(RUN_DATE), *scenario.WORKLIST_COLUMNS)
        == scenario.EXPECTED_WORKLIST
    )
    records = read_csv_records(f"{export.root.path}/{RUN_DATE}__MERGED_Consolidated")
    assert [record["ref2"] for record in records] == [
        row[1] for row in scenario.EXPECTED_WORKLIST
    ]
    assert ";".join(records[0].values()) == (
        "R1;11;Vila Nova;9000001;C1;2024W04;001;N08;5G;N081;120,0;0,0;1,0;1200,0;0,0;1,0;-0,9;;VOLUME"
    )


def test_results_are_sorted_and_use_decimal_points(export):
    records = read_csv_records(export.result_location("4G").path)
    sort_keys = [
        (record["YearWeek"], record["RAN Node"] or "~", record["Celula"])
        for record in records
    ]
    assert len(list_part_files(export.result_location("4G").path)) > 1
    assert sort_keys == sorted(sort_keys)
    assert "40.4" in {record["VOLUME"] for record in records}
    assert "40,4" in {
        record["VOLUME"]
        for record in read_csv_records(f"{export.root.path}/{RUN_DATE}__MERGED")
    }


def test_control_totals_count_written_rows(export):
    assert_same_rows(collect_rows(control_totals(export, RUN_DATE)), CONTROL_TOTALS)


def test_invalid_input_is_quarantined(spark, export):
    quarantine_df = spark.read.parquet(export.set_aside_location("4G").path)
    assert_same_rows(
        collect_rows(
            quarantine_df, "problem", "path", "line_no", "week_label", "volume"
        ),
        [
            ("bad_week", None, None, "Total", "100"),
            ("overlong_line", "4G/faulty.csv", 5, None, None),
            ("not_a_number", None, None, "W01/2024", "12 GB"),
        ],
    )
    assert not export.set_aside_location("3G").exists()


def test_refreshing_one_feed_preserves_other_feeds_and_previous_reports(
    spark, export, tmp_path
):
    part_files_3g = list_part_files(export.result_location("3G").path)
    new_4g_lines = [row for row in scenario.LINES if row["node"] == "N01"]
    new_4g_lines += [
        line(week_label="W01/2024"),
        line(week_label="W04/2024", volume="1"),
    ]
    write_reports(tmp_path / "import", new_4g_lines)
    run_weekly(spark, str(tmp_path / "import"), export.root.path, NEXT_RUN_DATE)

    assert list_part_files(export.result_location("3G").path) == part_files_3g
    changes_df = compare_worklists(
        export.read_worklist(RUN_DATE), export.read_worklist(NEXT_RUN_DATE)
    )
    removed = [
        (row[1], "gone", position, None)
        for position, row in enumerate(scenario.EXPECTED_WORKLIST[3:], 4)
    ]
    still_listed = [
        (row[1], "still_listed", position, position)
        for position, row in enumerate(scenario.EXPECTED_WORKLIST[:3], 1)
    ]
    assert_same_rows(
        collect_rows(
            changes_df, "sector_key", "status", "earlier_position", "later_position"
        ),
        [*removed, *still_listed, ("N11", "new", None, 4)],
    )


def test_restart_recomputes_only_incomplete_results(
    spark, finished_run, tmp_path, monkeypatch
):
    def fail_while_writing_4g(rows, folder, decimal):
        error_expr = when(
            col("year_week") == "2024W04", raise_error("stopped on purpose")
        )
        failing_df = rows.withColumn("band", coalesce(error_expr, "band"))
        write_parts(failing_df if folder.parent.name == "4G" else rows, folder, decimal)

    export = ExportFolder(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        patch.setattr(export_folder, "write_parts", fail_while_writing_4g)
        run_weekly(spark, str(finished_run / "import"), str(tmp_path), RUN_DATE)
    completed_files = [
        list_part_files(export.result_location(tech).path) for tech in ("2G", "3G")
    ]
    assert all(completed_files) and not export.merged_location(RUN_DATE).exists()
    with pytest.raises(IncompleteResultError, match="4G"):
        write_merged_report(export, RUN_DATE)

    with mock.patch.object(
        ImportFolder, "blocks", autospec=True, side_effect=ImportFolder.blocks
    ) as blocks_spy:
        run_weekly(spark, str(finished_run / "import"), str(tmp_path), RUN_DATE)
    assert [call.args[0].techs for call in blocks_spy.call_args_list] == [["4G"]]
    assert [
        list_part_files(export.result_location(tech).path) for tech in ("2G", "3G")
    ] == completed_files
    assert_same_rows(collect_rows(control_totals(export, RUN_DATE)), CONTROL_TOTALS)


def test_crash_at_any_result_rename_preserves_all_technologies(
    spark, finished_run, export, tmp_path, monkeypatch
):
    def snapshot_and_move(source, target):
        # Snapshot the export folder to capture the state a crash just before this rename would leave.
        snapshots.append(
            shutil.copytree(export.root.path, tmp_path / f"stop-{len(snapshots)}")
        )
        original_move_to(source, target)

    snapshots = []
    original_move_to = HadoopPath.move_to
    import_folder = ImportFolder(spark, str(finished_run / "import"))
    with monkeypatch.context() as patch:
        patch.setattr(HadoopPath, "move_to", snapshot_and_move)
        store_results(import_folder.only("4G"), export, NEXT_RUN_DATE)
    assert snapshots
    for snapshot in snapshots:
        interrupted_export = ExportFolder(spark, str(snapshot))
        store_results(import_folder.only("3G"), interrupted_export, NEXT_RUN_DATE)
        merged_df = write_merged_report(interrupted_export, NEXT_RUN_DATE)
        assert dict(collect_rows(merged_df.groupBy("tech").count())) == {
            row[0]: row[3] for row in CONTROL_TOTALS
        }


def test_missing_columns_are_recorded_and_fail_guarded_or_strict_runs(
    spark, export, tmp_path, caplog
):
    header = HEADERS["4G"].replace("Gbyte", "GB").replace("Banda", "Band")
    write_file(
        tmp_path / "in" / "4G" / "respelt.csv", ["", "", header, format_data_line()]
    )
    write_file(tmp_path / "in" / "4G" / "no header.csv", [])
    run_args = (spark, str(tmp_path / "in"), export.root.path, NEXT_RUN_DATE)
    previous_source = export.result_source("4G")
    for options in ({"guarded": True}, {"settings": replace(DEFAULTS, strict=True)}):
        with pytest.raises(
            MissingColumnsError, match=r"4G/respelt.csv lacks band\|volume"
        ):
            run_weekly(*run_args, **options)
    assert (
        export.result_source("4G") == previous_source
        and not export.merged_location(NEXT_RUN_DATE).exists()
    )
    assert ("4G", 1, "band|volume", 35, 0) in collect_rows(
        summarize_header_errors(export, NEXT_RUN_DATE)
    )

    caplog.clear()
    run_weekly(*run_args)
    assert "4G/respelt.csv lacks band|volume" in caplog.text
    assert collect_rows(export.read_results(["4G"]), "cell", "volume") == [
        ("N1A", None)
    ]
    quarantine_df = spark.read.parquet(export.set_aside_location("4G").path)
    assert collect_rows(quarantine_df, "problem", "path") == [
        ("missing_columns", "4G/respelt.csv")
    ]


def test_unknown_columns_can_be_exported_under_their_own_headers(spark, tmp_path):
    lines = [
        f"{format_data_line()};{values}" for values in ("a|nota=b;;7;x", "a;b;7;x")
    ]
    write_file(
        tmp_path / "in" / "4G" / "a.csv",
        ["", "", HEADERS["4G"] + ";Nota;nota;VOLUME;alert", *lines],
    )
    write_file(
        tmp_path / "in" / "3G" / "a.csv",
        ["", "", HEADERS["3G"] + ';"a;b.c";Nota', format_data_line() + ";NA;c"],
    )
    settings = replace(DEFAULTS, keep_unknown_columns=True)
    export = run_weekly(
        spark, str(tmp_path / "in"), str(tmp_path / "out"), RUN_DATE, settings
    )

    assert list(read_csv_records(export.result_location("3G").path)[0])[-3:] == [
        "VERIFICAR",
        "Nota",
        "a;b.c",
    ]
    headers = (
        "TEC",
        "VOLUME",
        "VOLUME(sum)",
        "Nota",
        "nota",
        "VOLUME (extra)",
        "alert",
        "a;b.c",
    )
    assert sorted(
        tuple(map(record.get, headers))
        for record in read_csv_records(export.merged_location(RUN_DATE).path)
    ) == [
        ("3G", "0,1", "0,1", "c", "", "", "", ""),
        ("4G", "100,0", "200,0", "a", "b", "7", "x", ""),
        ("4G", "100,0", "200,0", "a|nota=b", "", "7", "x", ""),
    ]
    values = set(
        collect_rows(
            unpivot_unknown_columns(export.read_merged(RUN_DATE)),
            "header",
            "value",
            "alert",
        )
    )
    assert values >= {("VOLUME", "7", None), ("alert", "x", None)}


def test_truncated_result_fails_merge_and_is_repaired_by_rerun(
    spark, finished_run, export
):
    original_records = read_csv_records(export.merged_location(RUN_DATE).path)
    part_file = list_part_files(export.result_location("4G").path)[0]
    part_file.write_bytes(part_file.read_bytes()[:-40])
    with pytest.raises(IncompleteResultError, match="4G"):
        write_merged_report(export, RUN_DATE)

    with spark_conf(spark, NO_COALESCE_CONF):
        run_weekly(spark, str(finished_run / "import"), export.root.path, RUN_DATE)
    assert read_csv_records(export.merged_location(RUN_DATE).path) == original_records


def test_files_without_valid_rows_overwrite_results_with_empty_output(
    spark, export, tmp_path
):
    write_reports(
        tmp_path / "import",
        [line(tech=tech, week_label="Total") for tech in DEFAULTS.techs],
    )
    run_weekly(spark, str(tmp_path / "import"), export.root.path, RUN_DATE)
    assert_same_rows(
        collect_rows(control_totals(export, RUN_DATE)),
        [(tech, None, 0, 0, 0, 0) for tech in DEFAULTS.techs],
    )


def test_run_without_report_files_raises(spark, tmp_path):
    (tmp_path / "4G").mkdir()
    with pytest.raises(NoReportsError, match="2G, 3G, 4G, 5G"):
        run_weekly(spark, str(tmp_path), str(tmp_path / "export"), RUN_DATE)


@pytest.mark.parametrize("run_date", ["2024-01-29", "20240230", "2024129", "../x"])
def test_invalid_run_date_raises(spark, tmp_path, run_date):
    with pytest.raises(ValueError, match="run date"):
        run_weekly(spark, str(tmp_path), str(tmp_path), run_date)
