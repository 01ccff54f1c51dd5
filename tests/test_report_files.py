"""Tests for reading and validating report files, using synthetic files with deliberate defects."""

from __future__ import annotations

import io
from dataclasses import replace

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from sectorwatch import DEFAULTS
from sectorwatch.columns import RAW_ROW_COLUMNS
from sectorwatch.filesystem import HadoopPath
from sectorwatch.operators import joins
from sectorwatch.quality.files import (
    check_headers,
    build_file_lineage,
    quarantine_ragged_lines,
)
from sectorwatch.sources.file_access import ReportStore
from sectorwatch.sources.frames import normalize_headers, union_feeds
from sectorwatch.sources.import_folder import ImportFolder
from sectorwatch.sources.report_files import ReportParser, read_feeds, read_reports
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

TITLE_LINES = ["Weekly cells", "Exported"]
HEADER_LINES = [*TITLE_LINES, HEADERS["4G"]]
VOLUME, TRAFFIC = HEADERS["4G"].split(";")[-2:]


def test_fields_map_to_expected_columns(spark, tmp_path):
    write_reports(tmp_path, [line(metric="m")])
    assert collect_rows(read_feeds(spark, str(tmp_path))) == [
        tuple(line(metric="m").get(name) for name in RAW_ROW_COLUMNS)
    ]


def test_lines_are_unquoted_padded_or_skipped(spark, tmp_path):
    lines = [
        format_data_line(cell="repeated"),
        format_data_line(cell="repeated"),
        format_data_line(
            cell="quoted", municipality='"São ""Brás""; Sul"', volume="NA"
        ),
        format_data_line(cell=" spaced ", volume='"N/A"'),
        "",
        format_data_line(cell="short").rsplit(";", 2)[0],
        format_data_line(cell="overlong") + ";",
    ]
    write_file(tmp_path / "4G" / "a.csv", [*HEADER_LINES, *lines])
    assert_same_rows(
        collect_rows(
            read_feeds(spark, str(tmp_path)),
            "cell",
            "municipality",
            "volume",
            "traffic",
        ),
        [
            ("repeated", "Vila Nova", "100", "10"),
            ("quoted", 'São "Brás"; Sul', None, "10"),
            (" spaced ", "Vila Nova", None, "10"),
            ("short", "Vila Nova", None, None),
        ],
    )


def test_each_file_is_parsed_with_its_own_header(spark, tmp_path):
    feed_dir = tmp_path / "4G"
    write_file(
        feed_dir / "a.csv", [*TITLE_LINES, f"Célula;{VOLUME};{TRAFFIC}", "A;1;2"]
    )
    write_file(
        feed_dir / "b.csv",
        ["﻿Title", "", "", f"{TRAFFIC};{VOLUME};Célula", "2;1;A", "4;3;B"],
        "\r\n",
    )
    write_file(
        feed_dir / "c.csv",
        ["", "", '"Zona";"Célula";"Nota";"Ano"', "z;C;a|b;NA", ";D;;"],
    )
    write_file(tmp_path / "5G" / "d.csv", [*TITLE_LINES, f"Célula;{VOLUME}", "E;5"])
    assert_same_rows(
        collect_rows(
            read_feeds(spark, str(tmp_path)),
            "tech",
            "cell",
            "volume",
            "traffic",
            "extras",
        ),
        [
            ("4G", "A", "1", "2", None),
            ("4G", "B", "3", "4", None),
            ("4G", "C", None, None, "Nota=a|b|Zona=z"),
            ("4G", "D", None, None, None),
            ("5G", "E", "5", "0", None),
        ],
    )


def test_data_lines_matching_title_or_header_are_preserved(spark, tmp_path):
    write_file(
        tmp_path / "4G" / "a.csv", ["Title", "Title", "Célula", "A", "Title", "Célula"]
    )
    write_file(tmp_path / "4G" / "b.csv", ["A", "B;;", "Célula", "in\rside"])
    cells = sorted(row.cell for row in read_feeds(spark, str(tmp_path)).collect())
    assert cells == ["A", "Célula", "Title", "in\rside"]


def test_reads_only_top_level_csv_files_in_feed_folders(spark, tmp_path):
    root = tmp_path / "import [1] {x} 100%"
    report_paths = [
        "4G/a b (1) [2].csv",
        "4G/50%+ação.csv",
        "4G/_first.csv",
        "4G/_a=b.csv",
        "3G/x=1.csv",
        "3G/10:30.csv",
    ]
    ignored_paths = [
        "4G/.a.csv",
        "4G/a.CSV",
        "4G/a.txt",
        "4G/old/4G/a.csv",
        "4G/y=1/a.csv",
        "4G/d.csv/a.csv",
        "6G/a.csv",
    ]
    for path in report_paths + ignored_paths:
        write_file(root / path, [*TITLE_LINES, "Célula", path, "too;long"])
    write_file(root / "5G" / "empty.csv", [])
    write_file(root / "5G" / "titles only.csv", [*TITLE_LINES, ""])
    (root / "2G").mkdir()
    parser = ReportParser(ImportFolder(spark, str(root)))
    assert sorted(row.cell for row in parser.distinct_rows().collect()) == sorted(
        report_paths
    )
    assert sorted(row.path for row in parser.ragged_lines().collect()) == sorted(
        report_paths
    )


def test_fingerprint_changes_only_when_its_feed_or_settings_change(spark, tmp_path):
    def get_changed_feeds(settings=DEFAULTS):
        current = ImportFolder(spark, str(tmp_path), settings).fingerprints()
        return {tech for tech in current if current[tech] != previous[tech]}

    write_reports(
        tmp_path, [line(tech=tech) for tech in DEFAULTS.techs], modified="2021-01-04"
    )
    previous = ImportFolder(spark, str(tmp_path)).fingerprints()
    write_file(tmp_path / "2G" / "notes.txt", ["no report"])
    write_reports(tmp_path, [line(tech="3G")], modified="2021-01-05")
    write_reports(tmp_path, [line(tech="4G", volume="1")], modified="2021-01-04")
    write_reports(tmp_path, [line(tech="5G")], "_new.csv")
    assert get_changed_feeds() == {"3G", "4G", "5G"}
    assert get_changed_feeds(DEFAULTS.with_rule(max_delta=-0.5)) == set(DEFAULTS.techs)


def test_folder_without_reports_returns_empty_dataframe(spark, tmp_path):
    df = read_feeds(spark, str(tmp_path))
    assert (df.columns, df.count()) == (list(RAW_ROW_COLUMNS), 0)


def test_titles_and_headers_are_configurable(spark, tmp_path):
    write_file(tmp_path / "4G" / "a.csv", ["Cell name;GB", "A;-"])
    write_file(tmp_path / "3G" / "a.csv", ["Cell name;GB", "B;1"])
    settings = replace(
        DEFAULTS,
        title_lines=0,
        headers={"Cell name": "cell", "GB": "volume"},
        missing_marks=("-",),
    )
    assert collect_rows(
        read_reports(spark, str(tmp_path), "4G", settings), "cell", "volume"
    ) == [("A", None)]


@pytest.mark.parametrize("broadcast_limit", [joins.BROADCAST_LIMIT_BYTES, 0])
def test_file_split_across_tasks_preserves_rows_and_line_numbers(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    lines = {line_no: format_data_line(cell=f"C{line_no}") for line_no in range(4, 300)}
    lines |= {4: "short", 50: "", 117: lines[117] + ";x", 299: "short"}
    write_file(
        tmp_path / "in" / "4G" / "a.csv",
        ["t" * 3000, ";" * 30, HEADERS["4G"], *lines.values()],
        "\r\n",
    )
    folder = ImportFolder(spark, str(tmp_path / "in"))
    with spark_conf(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        assert folder.blocks().select("block").distinct().count() > 10
        cells = {row.cell for row in read_feeds(spark, folder.root.path).collect()}
        quarantined = quarantine_ragged_lines(
            folder, HadoopPath(spark, str(tmp_path / "quarantine"))
        )
    assert cells == {
        f"C{line_no}" for line_no in range(5, 299) if line_no not in (50, 117)
    } | {None}
    assert_same_rows(
        collect_rows(quarantined),
        [
            ("4G/a.csv", 4, "4G", "short", 1, 15, "padded"),
            ("4G/a.csv", 117, "4G", lines[117], 16, 15, "rejected"),
            ("4G/a.csv", 299, "4G", "short", 1, 15, "padded"),
        ],
    )


def test_check_headers_reports_missing_unknown_and_duplicate_columns(spark, tmp_path):
    standard_header = HEADERS["4G"]
    headers = {
        "4G/usual.csv": standard_header,
        "4G/quoted.csv": '"' + standard_header.replace(";", '";"') + '"',
        "4G/drifted.csv": standard_header.replace("Banda", "banda").replace(
            "ANF", "Zona"
        )
        + ";Zona;",
        "4G/doubled.csv": standard_header + ";TRAFEGO_VOZ_OP 3G",
        "5G/usual.csv": HEADERS["5G"],
    }
    for path, header in headers.items():
        write_file(tmp_path / path, [*TITLE_LINES, header])
    write_file(tmp_path / "5G" / "empty.csv", [])
    required_columns = "|".join(
        sorted(set(RAW_ROW_COLUMNS) - {"tech", "traffic", "extras"})
    )
    assert_same_rows(
        collect_rows(check_headers(ImportFolder(spark, str(tmp_path)))),
        [
            ("4G/usual.csv", "4G", 15, None, None, True, False, True, 2),
            ("4G/quoted.csv", "4G", 15, None, None, True, False, True, 2),
            (
                "4G/drifted.csv",
                "4G",
                17,
                "area_code|band",
                "Zona|banda",
                True,
                False,
                False,
                1,
            ),
            ("4G/doubled.csv", "4G", 16, None, None, True, True, False, 1),
            ("5G/usual.csv", "5G", 14, None, None, False, False, True, 1),
            ("5G/empty.csv", "5G", 0, required_columns, None, False, False, False, 1),
        ],
    )


def test_lineage_attributes_row_to_latest_file_containing_it(spark, tmp_path):
    row1, row2, row3 = (line(cell=cell) for cell in "123")
    write_reports(
        tmp_path, [row1, row1, row2], "old.csv", modified="2021-01-04 23:59:59"
    )
    write_reports(tmp_path, [row2, row3], "new b.csv", modified="2021-01-11 00:00:00")
    write_reports(tmp_path, [row3], "new a.csv", modified="2021-01-11 00:00:00")
    write_file(tmp_path / "3G" / "empty.csv", [], modified="2021-01-06 12:00:00")
    with spark_conf(spark, {"spark.sql.session.timeZone": "America/Sao_Paulo"}):
        lineage = collect_rows(build_file_lineage(ImportFolder(spark, str(tmp_path))))
    assert_same_rows(
        lineage,
        [
            ("4G/old.csv", "4G", "20210104", "20210111", 3, 3, 1),
            ("4G/new a.csv", "4G", "20210111", "20210111", 1, 1, 1),
            ("4G/new b.csv", "4G", "20210111", "20210111", 1, 2, 1),
            ("3G/empty.csv", "3G", "20210106", "20210106", 1, 0, 0),
        ],
    )


def test_dataframe_reports_are_normalized_like_files(spark):
    def make_report_df(columns):
        return spark.createDataFrame(
            pa.table({header: [value] for header, value in columns.items()})
        )

    feeds = {
        "4G": [
            make_report_df(
                {"Célula": "A", VOLUME: "1", TRAFFIC: "2", "_c3": "9000001"}
            ),
            make_report_df({"Obs. `1`": "x", "Nota": "NA", "Célula": "B"}),
        ],
        "5G": [make_report_df({"Célula": "C"})],
    }
    assert_same_rows(
        collect_rows(
            union_feeds(feeds), "tech", "cell", "municipality_code", "traffic", "extras"
        ),
        [
            ("4G", "A", "9000001", "2", None),
            ("4G", "B", None, None, "Obs. `1`=x"),
            ("5G", "C", None, "0", None),
        ],
    )
    with pytest.raises(ValueError, match="same column: traffic"):
        normalize_headers(make_report_df({TRAFFIC: "1", "TRAFEGO_VOZ_OP 3G": "2"}))


def test_unknown_headers_never_populate_canonical_columns_in_files_or_dataframes(
    spark, tmp_path
):
    unknown_fields = {"Volume": "7", "volume": "8", "Cell": "X", "column 4": "9"}
    reports = [
        {"Célula": "A", VOLUME: "1"},
        unknown_fields | {"Célula": "B", VOLUME: "2"},
    ]
    expected = [
        ("A", "1", None, None),
        ("B", "2", None, "Cell=X|Volume=7|column 4=9|volume=8"),
    ]
    columns = ("cell", "volume", "municipality_code", "extras")
    for index, report in enumerate(reports):
        write_file(
            tmp_path / "4G" / f"{index}.csv",
            [*TITLE_LINES, ";".join(report), ";".join(report.values())],
        )
    assert_same_rows(collect_rows(read_feeds(spark, str(tmp_path)), *columns), expected)
    dfs = [
        spark.range(1).select(*map(lit, report.values())).toDF(*report)
        for report in reports
    ]
    for ordered_dfs in (dfs, dfs[::-1]):
        assert_same_rows(
            collect_rows(union_feeds({"4G": ordered_dfs}), *columns), expected
        )


def test_finds_header_after_blank_lines_and_avoids_redundant_reads(
    tmp_path, monkeypatch
):
    class ByteCountingFile(io.FileIO):
        def readinto(self, buffer):
            read_sizes.append(super().readinto(buffer))
            return read_sizes[-1]

    read_sizes = []
    lines = [format_data_line(cell=f"C{index}") for index in range(50_000)]
    write_file(
        tmp_path / "4G" / "a.csv", [*TITLE_LINES, *[""] * 20_000, HEADERS["4G"], *lines]
    )
    monkeypatch.setattr(
        ReportStore,
        "_open",
        lambda _, path: io.BufferedReader(ByteCountingFile(tmp_path / path), 4096),
    )
    store = ReportStore(tmp_path.as_uri())
    (file_info,) = next(
        store.find_headers([store.list_feed("4G")], title_lines=2)
    ).to_pylist()
    assert (file_info["header_line"], file_info["header_no"]) == (HEADERS["4G"], 20_003)
    assert sum(read_sizes) < 25_000

    blocks = [
        file_info | {"block": start}
        for start in range(file_info["data_start"], file_info["size"], 500_000)
    ]
    batches = store.read_blocks([pa.RecordBatch.from_pylist(blocks)], 500_000)
    assert [text for batch in batches for text in batch["lines"][0].as_py()] == lines
    assert sum(read_sizes) < 1.03 * file_info["size"]
