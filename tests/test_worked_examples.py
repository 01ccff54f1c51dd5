"""Edge-case tests for each job, using small synthetic inputs and hand-computed expected results.

A ``series`` starts in 2020W50, so its fourth week is 2020W53 and its fifth 2021W01.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sectorwatch.jobs import discover_table_jobs
from tests.support import (
    INSPECTIONS_SCHEMA,
    assert_same_rows,
    make_landed_table,
    line,
    collect_rows,
    series,
    week_label,
)


@pytest.fixture
def expect(spark, tmp_path) -> Callable:
    """Return a helper that runs a job on report lines and inspections and checks the given output columns."""

    def assert_job_output(
        job_name: str,
        lines: list[dict],
        columns: str,
        expected: list[tuple],
        inspections: Iterable[dict] = (),
    ) -> None:
        pq.write_table(make_landed_table(lines), tmp_path / "cell_reports.parquet")
        pq.write_table(
            pa.Table.from_pylist(list(inspections), INSPECTIONS_SCHEMA),
            tmp_path / "inspections.parquet",
        )
        assert_same_rows(
            collect_rows(
                discover_table_jobs()[job_name](spark, str(tmp_path)), *columns.split()
            ),
            expected,
        )

    return assert_job_output


def make_inspection(
    inspection_id: int,
    node: str | None,
    year_week: str,
    fault_found: bool | None,
    **overrides: object,
) -> dict:
    base_record = {
        "inspection_id": inspection_id,
        "tech": "4G",
        "node": node,
        "sector": "1",
        "year_week": year_week,
    }
    return base_record | {"fault_found": fault_found} | overrides


def make_availability_lines(
    node: str, weekly_values: Iterable[str | None], **overrides: object
) -> list[dict]:
    return [
        line(node=node, week_label=week_label(n), availability=value, **overrides)
        for n, value in enumerate(weekly_values)
    ]


def test_technology_fallback(expect):
    lines = series("A", [100, 40]) + series(
        "C", [1024, 61 * 1024, 31 * 1024], tech="3G"
    )
    lines += series("E", [10, 40], tech="5G")
    lines += series("NEW", [None, 5], tech="2G") + series(
        "E", [10, 90], tech="5G", cell="EB"
    )
    lines += series("ALONE", [100, 0], station_id="002") + series(
        "NOWHERE", [100, 0], station_id=None
    )
    columns = "station_id year_week lost_volume companions companion_gain main_taker"
    expected = [
        ("001", "2020W51", 60.0, 2, 60.0, "3G"),
        ("002", "2020W51", 100.0, 0, 0.0, None),
    ]
    expect("technology_fallback", lines, columns, expected)


def test_peer_adjusted_drops(expect):
    lines = [
        row
        for n, volume in enumerate([20, 21, 50, 60, 100])
        for row in series(f"P{n}", [100, volume])
    ]
    lines += series("TIE", [50, 5], area_code="31") + series(
        "TIE", [50, 5], cell="TIEE", area_code="30"
    )
    lines += series("LOST", [100, 10], area_code=None) + series("NEW", [None, 1])
    expected = [
        ("P01", "21", 5, -0.5, -0.6, True),
        ("P11", "21", 5, -0.5, -0.58, False),
        ("TIE1", "30", 1, -0.9, None, None),
        ("LOST1", None, 0, None, None, None),
    ]
    expect(
        "peer_adjusted_drops",
        lines,
        "sector_key area_code peers peer_delta adjusted_delta is_local",
        expected,
    )


def test_alert_hotspots(expect):
    lines = [
        row
        for n in range(3)
        for row in series(f"BAD{n}", [100, 1], area_code="31", urban_class=None)
    ]
    lines += [row for n in range(3) for row in series(f"GOOD{n}", [100, 100])]
    lines += [
        row
        for n in range(2)
        for row in series(f"BAD{n}", [100, 1], cell="E", area_code="31", band="850")
    ]
    expected = [
        (tech, "31", None, band, 3, 3, 2.0)
        for tech in ("4G", None)
        for band in ("700", None)
    ]
    expect("alert_hotspots", lines, "", expected)


def test_repair_recovery(expect):
    lines = (
        series("A", [100, 10, 79.4, None, 79.6])
        + series("B", [100, 10, 10])
        + series("ZERO", [0, 0, 5])
    )
    inspections = [
        make_inspection(1, "A", "2020W51", True),
        make_inspection(2, "A", "2020W51", True),
        make_inspection(3, "B", "2020W51", True),
    ]
    inspections += [
        make_inspection(4, "A", "2020W51", False),
        make_inspection(5, "A", "2020W50", True),
        make_inspection(6, "ZERO", "2020W51", True),
    ]
    expected = [(1, "2021W01", 3), (2, "2021W01", 3), (3, None, None)]
    expect(
        "repair_recovery",
        lines,
        "inspection_id recovered_week weeks_to_recover",
        expected,
        inspections,
    )


def test_feed_completeness(expect):
    lines = (
        series("A", [None, 1, 1, None, 1])
        + series("B", [None, 1])
        + series(None, [None, 1, 1], cell=None) * 2
    )
    expected = [
        ("4G", "2020W51", 3, 3, 0, None, False),
        ("4G", "2020W52", 2, 0, 1, 2 / 3, False),
        ("4G", "2020W53", 0, 0, 2, 0.0, False),
        ("4G", "2021W01", 1, 1, 0, None, True),
    ]
    expect("feed_completeness", lines, "", expected)


def test_silent_sectors(expect):
    lines = series("A", [5, 7, 9]) + series("A", [1, 1, 1, 1, 0], cell="AB")
    lines += series(None, [3], cell="XA") + series(None, [1] * 5, cell="XB")
    columns = "sector_key last_week weeks_silent last_volume_sum volume_baseline node_reporting"
    expected = [
        ("A1", "2020W52", 2, 9.0, 7.0, True),
        ("nan1", "2020W50", 4, 3.0, 3.0, False),
    ]
    expect("silent_sectors", lines, columns, expected)


def test_outage_drops(expect):
    lines = series("DOWN", [100, 40], availability="97,4%") + series(
        "UP", [100, 40], availability="97,6%"
    )
    lines += series("UNKNOWN", [100, 40], availability=None) + series(
        "MILD", [100, 41], availability="50%"
    )
    expect(
        "outage_drops",
        lines,
        "sector_key lost_volume unexplained_volume",
        [("DOWN1", 60.0, 57.0)],
    )


def test_load_surges(expect):
    lines = series("A", [100, 160]) + series("B", [10, 160]) + series("C", [1, 2])
    lines += series("NEARLY", [100, 159]) + series("ZERO", [0, 500])
    expected = [("A1", 1, "VOLUME"), ("B1", 1, "VOLUME"), ("C1", 3, "VOLUME")]
    expect("load_surges", lines, "sector_key position surge", expected)


def test_sleeping_cells(expect):
    lines = (
        series("A", [100, 40])
        + series("A", [100, 100], cell="AE")
        + series("WHOLE", [100, 0])
    )
    expect(
        "sleeping_cells",
        lines,
        "cell volume_delta sector_volume_delta",
        [("AA", -0.6, -0.3)],
    )


def test_node_load_shift(expect):
    lines = (
        series("A", [100, 20])
        + series("A", [10, 50], cell="AB")
        + series("A", [10, 90], cell="A?")
    )
    lines += (
        series("A", [None, 500], cell="AC")
        + series(None, [100, 0], cell="XA")
        + series(None, [1, 99], cell="XB")
    )
    columns = "sector_key siblings sibling_gain absorbed_share"
    expect(
        "node_load_shift",
        lines,
        columns,
        [("A1", 2, 120.0, 1.5), ("nan1", 0, 0.0, None)],
    )


def test_swapped_sectors(expect):
    volumes_by_node = {
        "AT": ([200, 130], [100, 140]),
        "FAR": ([200, 131], [100, 200]),
        "EVEN": ([199, 100], [100, 199]),
    }
    lines = [
        row
        for node, (a, b) in volumes_by_node.items()
        for row in series(node, a) + series(node, b, cell="B")
    ]
    expect(
        "swapped_sectors", lines, "node busy_sector quiet_sector", [("AT", "1", "2")]
    )


def test_alert_loss_by_band(expect):
    lines = series("A", [50, 70, 10]) + series("A", [50, 50], cell="AE", band=None)
    lines += series("A", [None, None, 5], cell="AI", band="850")
    expected = [
        ("700", True, 10.0, 60.0, 50.0, 1),
        (None, False, 0.0, 50.0, 50.0, 1),
        ("850", True, 5.0, 0.0, -5.0, 3),
    ]
    expect(
        "alert_loss_by_band",
        lines,
        "band reporting band_volume band_baseline lost_volume loss_rank",
        expected,
    )


def test_multi_level_alerts(expect):
    lines = series("A", [100, 0], station_id=None) + series("B", [100, 80])
    lines += series("C", [100, 100], municipality_code="2")
    expected = [("node", "A", -1.0), ("municipality_code", "9000001", -0.6)]
    expect("multi_level_alerts", lines, "level unit volume_delta", expected)


def test_reporting_gaps(expect):
    lines = series("A", [None, 0, None, None, None, 7, 8]) + series("B", [1])
    expect(
        "reporting_gaps", lines, "", [("4G", "A1", "2020W52", "2021W01", 3, 0.0, 7.0)]
    )


def test_frozen_counters(expect):
    lines = (
        series("A", [1, 2, 5, 5, 5], traffic=None)
        + series("GAP", [5, 5, None, 5, 5])
        + series("IDLE", [0] * 5)
    )
    expect(
        "frozen_counters",
        lines,
        "cell first_week last_week weeks ongoing",
        [("AA", "2020W52", "2021W01", 3, True)],
    )


def test_repeated_row_audit(expect):
    lines = [
        line(line_no=9),
        line(line_no=9),
        line(),
        line(volume="100,0"),
        line(volume="7"),
        line(week_label="Total"),
    ]
    expect("repeated_row_audit", lines, "", [("4G", "2021W01", 5, 4, 3, 2, 1)])


def test_restated_cell_weeks(expect):
    lines = [
        line(),
        line(volume="100,0"),
        line(cell="B"),
        line(cell="B", volume=None),
        line(cell="C"),
        line(cell="C"),
    ]
    expected = [("N1A", 2, 100.0, False), ("B", 2, 100.0, True)]
    expect(
        "restated_cell_weeks",
        lines,
        "cell versions volume_min measures_differ",
        expected,
    )


def test_alert_hit_rate(expect):
    inspections = [make_inspection(n, "A", "2020W51", n < 3) for n in range(4)] + [
        make_inspection(4, "A", "2020W50", True)
    ] * 2
    inspections += [
        make_inspection(6, None, "2020W51", True),
        make_inspection(7, "A", "2020W51", None),
    ]
    inspections += [make_inspection(8, "A", "2020W51", True, tech=None)]
    lines = series("A", [100, 1]) + series(None, [100, 1], cell="XA")
    expect(
        "alert_hit_rate",
        lines,
        "",
        [("4G", 3, 1, 2, 0, 1, 0.75, 0.6), (None, 0, 0, 0, 0, 1, None, None)],
        inspections,
    )


def test_case_follow_up(expect):
    inspections = [
        make_inspection(1, "A", "2020W51", True, visited_at=datetime(2020, 12, 19, 23)),
        make_inspection(
            2, "A", "2020W52", False, visited_at=datetime(2020, 12, 19, 23)
        ),
        make_inspection(3, "A", "2020W52", True),
        make_inspection(4, "A", "2020W52", None, visited_at=datetime(2021, 2, 1)),
        make_inspection(5, "A", "2020W53", True, visited_at=datetime(2021, 3, 1)),
    ]
    expected = [
        ("4G", "A1", 1, "2020W51", "2020W53", 4, date(2020, 12, 19), -1, False, False),
        ("4G", "A1", 2, "2021W01", None, 0, None, None, None, True),
    ]
    expect(
        "case_follow_up", series("A", [100, 10, 1, 100, 1]), "", expected, inspections
    )


def test_worklist_backfill(expect):
    lines = series("A", [100, 1], received_at=datetime(2021, 1, 3, 23, 59))
    lines += series("A", [100, 1], received_at=datetime(2021, 1, 4))
    lines += series("B", [200, 1], received_at=datetime(2021, 1, 4))
    lines += series("A", [None, 90], cell="AE", received_at=datetime(2021, 1, 20))
    lines += series("C", [None, None, 5], received_at=datetime(2021, 1, 27))
    expected = [
        ("20210104", 1, "A1"),
        ("20210111", 1, "B1"),
        ("20210111", 2, "A1"),
        ("20210125", 1, "B1"),
    ]
    expect("worklist_backfill", lines, "run_date position sector_key", expected)


def test_low_availability_spells(expect):
    lines = make_availability_lines(
        "A", ["97,6", "50", None, "97,4", "90"]
    ) + make_availability_lines("B", ["1", "2", "100", "3"])
    expected = [
        ("4G", "A", "2020W53", "2021W01", 2, 0.9, True),
        ("4G", "B", "2020W50", "2020W51", 2, 0.01, False),
    ]
    expect("low_availability_spells", lines, "", expected)


def test_municipality_availability(expect):
    lines = make_availability_lines("A", ["98", "90", "90", None], municipality="b")
    lines += make_availability_lines("B", [None] * 4, tech="3G", municipality="a")
    expected = [
        ("9000001", "4G", "a", 3, 2, "2020W51", 0.9),
        ("9000001", "3G", "a", 0, 0, None, None),
    ]
    expect("municipality_availability", lines, "", expected)


def test_top_losses_per_area(expect):
    lines = [
        row
        for n, lost_volume in enumerate([90, 80, 70, 60, 50, 50, 40])
        for row in series(f"N{n}", [lost_volume, 0])
    ]
    expected = [("21", f"N{n}1", min(n + 1, 5), 7) for n in range(6)] + [
        (None, "X1", 1, 1)
    ]
    lines += series("X", [1, 0], area_code=None)
    expect(
        "top_losses_per_area",
        lines,
        "area_code sector_key area_rank area_sectors",
        expected,
    )


def test_worklist_funnel(expect):
    lines = (
        series("GONE", [1])
        + series("NEW", [None, 1])
        + series("FINE", [100, 41])
        + series("LISTED", [100, 40])
    )
    lines += series("DOWN_KX", [9, 1], availability=None) + series(
        "OLD_KX", [9e6, 0], tech="2G"
    )
    lines += series("THEIRS_KX", [9, 1], tech="5G", area_code="11") + series(
        "OURS", [9, 1], tech="5G", area_code="11"
    )
    expected = [
        ("4G", outcome, 1, 0.2)
        for outcome in ("absent", "no_history", "no_drop", "listed", "unavailable")
    ]
    expected += [
        ("2G", "legacy", 1, 1.0),
        ("5G", "partner", 1, 0.5),
        ("5G", "excluded", 1, 0.5),
    ]
    expect("worklist_funnel", lines, "", expected)


def test_week_weighted_alerts(expect):
    lines = series("A", [10, 10, 40, 10]) + [
        row for cell in "EI" for row in series("A", [None, None, 30], cell=cell)
    ]
    expected = [(10.0, None, 100.0, "VOLUME|TRAFEGO")]
    expect(
        "week_weighted_alerts",
        lines,
        "volume_baseline alert usual_volume_baseline usual_alert",
        expected,
    )


def test_recent_baseline_worklist(expect):
    gap = [None] * 4
    lines = series("FOUR", [999, 10, 20, 30, 40, *gap, 10]) + series(
        "THREE", [99, None, 99, 99, 99, *gap, 1]
    )
    expect(
        "recent_baseline_worklist",
        lines,
        "sector_key volume_baseline",
        [("FOUR1", 25.0)],
    )


def test_restatement_effect_on_alerts(expect):
    lines = (
        series("A", [100, 90])
        + series("A", [None, 10], delivery_id=2)
        + series("SAME", [100, 1])
    )
    expected = [("A1", None, "VOLUME", -0.9)]
    expect(
        "restatement_effect_on_alerts",
        lines,
        "sector_key alert newest_alert newest_volume_delta",
        expected,
    )


def test_alerts_after_rehoming(expect):
    lines = series("OLD", [100], cell="XA") + series("RENAMED", [None, 1], cell="XA")
    lines += (
        series("FROM", [10, 10])
        + series("FROM", [90], cell="YA")
        + series("TO", [None, 90], cell="YA")
    )
    expected = [("RENAMED1", "VOLUME", None), ("FROM1", None, "VOLUME")]
    expect("alerts_after_rehoming", lines, "sector_key alert usual_alert", expected)


def test_threshold_sweep(expect):
    lines = series("A", [100, 30], availability="95%") + series("B_KX", [100, 70])
    expected = [
        (
            "4G",
            drop_pct,
            min_availability,
            (drop_pct <= 70 and min_availability <= 95) + (drop_pct == 30),
            int(drop_pct <= 70 and min_availability <= 95),
        )
        for drop_pct in range(30, 100, 10)
        for min_availability in (90, 95, 98, 100)
    ]
    expect("threshold_sweep", lines, "", expected)


def test_network_weekly_trend(expect):
    lines = series("A", [None, 0, None, 10, 15], region=None) + series(
        "B", [None] * 4 + [45], region=None, tech="5G"
    )
    expected = [
        ("4G", "2020W51", None, None),
        ("4G", "2020W53", None, 1.0),
        ("4G", "2021W01", 0.5, 0.25),
    ]
    expected = [*expected, ("5G", "2021W01", None, 0.75)]
    expect(
        "network_weekly_trend",
        lines,
        "tech year_week volume_change volume_share",
        expected,
    )


def test_alert_geography_rollup(expect):
    lines = (
        series("A", [100, 1])
        + series("A", [100, 1], cell="AE", municipality_code=None)
        + series("B_KX", [100, 1])
    )
    expected = [(level, None, 2, 2, 1) for level in ("area", "region", "network")]
    expected += [("municipality", "9000001", 2, 2, 1), ("municipality", None, 1, 1, 1)]
    expect(
        "alert_geography_rollup",
        lines,
        "level municipality_code sectors alerted_sectors listed_sectors",
        expected,
    )


def test_technologies_side_by_side(expect):
    lines = [
        line(),
        line(tech="3G", volume=None, traffic=None, availability=None),
        line(tech="5G", station_id=None),
    ]
    expected = [
        ("001", "2021W01", *[None] * 3, 0.0, 0.0, None, 100.0, 10.0, 1.0, *[None] * 3)
    ]
    expect("technologies_side_by_side", lines, "", expected)


def test_sector_place_conflicts(expect):
    lines = [
        line(cell=cell, region=region)
        for cell, region in zip("AEIM", ["r1", "R1", None, None])
    ]
    expect("sector_place_conflicts", lines, "", [("4G", "N11", "region", 3, "R1", 3)])


def test_unmapped_cell_endings(expect):
    lines = [
        line(cell="N1a"),
        line(cell="N2a", node=None),
        line(cell="N1A "),
        line(cell=None),
        line(),
    ]
    expected = [("a", 2, 2, 1), (" ", 1, 1, 1), (None, 1, 0, 1)]
    expect("unmapped_cell_endings", lines, "ending cell_rows cells nodes", expected)


def test_invalid_report_values(expect):
    lines = [
        line(week_label="W53/2021", volume=" "),
        line(availability="100,01%", traffic="-0,001"),
        line(volume="NA"),
    ]
    expected = [
        (1, "week_label", "bad_week"),
        (1, "volume", "not_a_number"),
        (2, "availability", "over_100"),
    ]
    expect(
        "invalid_report_values",
        lines,
        "line_no field problem",
        [*expected, (2, "traffic", "negative")],
    )


def test_node_lineage_groups(expect):
    lines = [
        line(node=node, cell=cell)
        for node, cell in [("c", "1"), ("b", "1"), ("b", "2"), ("Z", "2"), ("Z", None)]
    ]
    lines += [line(node="d", cell=None), line(node="A", cell="1", tech="3G")]
    expected = [(node, "Z", 3, 2) for node in "Zbc"] + [
        ("d", "d", 1, 0),
        ("A", "A", 1, 1),
    ]
    expect(
        "node_lineage_groups",
        lines,
        "node group_node group_nodes group_cells",
        expected,
    )


def test_cell_history(expect):
    lines = series("A", [1, None, 1, None, 1]) + series(
        "A", [None, None, None, 1], band=None
    )
    expected = [
        (1, "700", "2020W50", "2020W53", 2),
        (2, None, "2020W53", "2021W01", 1),
        (3, "700", "2021W01", None, 1),
    ]
    expect("cell_history", lines, "version band valid_from valid_to weeks", expected)
