from __future__ import annotations

from dataclasses import replace

import pytest

from sectorwatch import (
    DEFAULTS,
    AlertRule,
    Exclusion,
    Feed,
    NumberFormat,
    SectorAnalysis,
    Settings,
)
from sectorwatch.columns import BASELINE_COLUMNS, SECTOR_KEYS, TOTAL_COLUMNS
from sectorwatch.operators.baselines import compute_sector_baseline
from sectorwatch.operators.worklist import build_alert_worklist
from tests import scenario
from tests.support import landed, line, collect_rows, series


@pytest.fixture(scope="module")
def analysis(spark):
    return SectorAnalysis(landed(spark, scenario.LINES))


def listed(spark, lines, settings=DEFAULTS):
    worklist_df = SectorAnalysis(landed(spark, lines), settings).worklist()
    return [row.sector_key for row in worklist_df.collect()]


def test_worklist_matches_expected_rows(analysis):
    expected = [
        (position, *row) for position, row in enumerate(scenario.EXPECTED_WORKLIST, 1)
    ]
    assert (
        collect_rows(analysis.worklist(), "position", *scenario.WORKLIST_COLUMNS)
        == expected
    )


def test_full_detail_produces_same_worklist(analysis):
    assert (
        collect_rows(build_alert_worklist(analysis.detail), *scenario.WORKLIST_COLUMNS)
        == scenario.EXPECTED_WORKLIST
    )


def test_materialized_analysis_produces_same_worklist(spark):
    materialized = SectorAnalysis(landed(spark, scenario.LINES)).materialize()
    assert materialized.deltas.inputFiles()
    assert (
        collect_rows(materialized.worklist(), *scenario.WORKLIST_COLUMNS)
        == scenario.EXPECTED_WORKLIST
    )


def test_detail_retains_all_rows_and_alerts_omitted_from_worklist(analysis):
    detail = analysis.detail.collect()
    assert len(detail) == scenario.EXPECTED_DETAIL_ROW_COUNT
    worklist_keys = {row[1] for row in scenario.EXPECTED_WORKLIST}
    assert {row.sector_key for row in detail if row.alert} - worklist_keys == {
        "N06_SP1",
        "N071",
        "N091",
    }


def test_worklist_is_unaffected_by_row_order_partitioning_and_duplicates(spark):
    shuffled_df = landed(spark, scenario.LINES[::-1] * 3).repartition(7)
    assert (
        collect_rows(SectorAnalysis(shuffled_df).worklist(), *scenario.WORKLIST_COLUMNS)
        == scenario.EXPECTED_WORKLIST
    )


def test_baseline_excludes_latest_week(spark):
    lines = series("LOW", [10, 20, 40, 0]) + series("HIGH", [10, 20, 40, 9000])
    analysis = SectorAnalysis(landed(spark, lines))
    baselines_df = compute_sector_baseline(analysis.dated(analysis.totals))
    assert (
        collect_rows(baselines_df, "history_weeks", *BASELINE_COLUMNS)
        == [(3, 20.0, 10.0, 1.0)] * 2
    )


def test_rows_differing_only_in_null_marker_are_deduplicated(spark):
    lines = [line(metric=null_marker) for null_marker in (None, "", "NA", "nan")]
    assert SectorAnalysis(landed(spark, lines)).cells.count() == 1


def test_technologies_with_same_node_name_are_aggregated_separately(spark):
    lines = series("N1", [100, 1]) + series("N1", [100, 500], tech="5G")
    assert collect_rows(
        SectorAnalysis(landed(spark, lines)).worklist(), *SECTOR_KEYS
    ) == [("4G", "N11")]


def test_totals_avoid_floating_point_error_at_rounding_ties(spark):
    lines = [line(cell=f"N{i}A", traffic="0,001", volume="0,1") for i in range(25)]
    lines += [line(node="N2", availability=text, traffic=text) for text in ("97", "98")]
    lines += [
        line(node="N3", availability=text, traffic="0,0025", volume=None)
        for text in ("98", "99")
    ]
    lines += [
        line(node="N4", availability=None, traffic=text, volume="1e300")
        for text in ("1e40", "0,004")
    ]
    assert sorted(
        collect_rows(
            SectorAnalysis(landed(spark, lines)).totals, "node", *TOTAL_COLUMNS
        )
    ) == [
        ("N1", 2.5, 0.02, 1.0),
        ("N2", 200.0, 195.0, 0.98),
        ("N3", 0.0, 0.0, 0.98),
        ("N4", pytest.approx(2e300), pytest.approx(1e40), None),
    ]


def test_sectors_with_equal_baselines_have_same_rank(spark):
    lines = (
        series("B", [50, 1])
        + series("A", [50, 2])
        + series("C", [40, 1])
        + series("D", [60, 20])
    )
    worklist_df = SectorAnalysis(landed(spark, lines)).worklist()
    assert collect_rows(worklist_df, "position", "node") == [
        (1, "D"),
        (2, "A"),
        (2, "B"),
        (4, "C"),
    ]


def test_week_weighting_ignores_cell_row_count(spark):
    default_keys = [row[1] for row in scenario.EXPECTED_WORKLIST]
    unweighted_keys = listed(
        spark, scenario.LINES, DEFAULTS.with_rule(weighting="week")
    )
    assert unweighted_keys == [key for key in default_keys if key != "N051"]


def test_thresholds_feeds_and_exclusions_are_configurable(spark):
    settings = Settings(
        feeds=(Feed("2G", units_per_gb=1024**2), Feed("4G"), Feed("5G")),
        rule=AlertRule(max_delta=-0.9, min_availability=0.97),
        exclusions=(
            Exclusion(band="3500"),
            Exclusion(tech="4G", last_week="2024W03"),
            Exclusion("5G", band="700"),
        ),
    )
    assert listed(spark, scenario.LINES, settings) == ["N041", "N134", "N14nan", "N091"]


def test_lookback_window_uses_calendar_weeks(spark):
    lines = series("OLD", [900, 900, 900, 10, 10, 10]) + series(
        "GAPS", [50, 50, 50, None, 50, 1]
    )
    lines += series("DOWN", [1, 1, 1, 50, 50, 1])
    assert listed(
        spark, lines, DEFAULTS.with_rule(lookback_weeks=2, min_history_weeks=2)
    ) == ["DOWN1"]


@pytest.mark.parametrize(
    ("fault", "message"),
    [
        ({"week_label": "Total"}, "not an ISO week: Total"),
        ({"volume": "12 GB"}, "not a number: 12 GB"),
    ],
)
def test_strict_mode_fails_on_malformed_input(spark, fault, message):
    analysis = SectorAnalysis(
        landed(spark, [line(), line(**fault)]), replace(DEFAULTS, strict=True)
    )
    with pytest.raises(Exception, match=message):
        analysis.cells.collect()


def test_settings_are_parsed_from_dict():
    values = {
        "rule": {"max_delta": -0.5},
        "feeds": [{"tech": "4G"}],
        "exclusions": [{"band": "2100"}],
        "number_format": {"decimal": ".", "grouping": ","},
        "title_lines": 0,
    }
    assert Settings.from_dict(values) == Settings(
        rule=AlertRule(max_delta=-0.5),
        feeds=(Feed("4G"),),
        exclusions=(Exclusion(band="2100"),),
        number_format=NumberFormat(".", ","),
        title_lines=0,
    )


@pytest.mark.parametrize(
    "values",
    [
        {"rule": {"max_delta": 0.6}},
        {"rule": {"weighting": "day"}},
        {"rule": {"lookback_weeks": 2, "min_history_weeks": 3}},
        {"number_format": {"decimal": "."}},
    ],
)
def test_invalid_settings_are_rejected(values):
    with pytest.raises(ValueError):
        Settings.from_dict(values)
