from __future__ import annotations

from datetime import datetime

import pyarrow as pa
import pytest
from pyspark.sql.functions import explode, lit, sequence

from sectorwatch import SectorAnalysis
from sectorwatch.filesystem import HadoopPath
from sectorwatch.incremental.cases import EVALUATED_WEEK_COLUMNS, CaseTable
from sectorwatch.incremental.cells import CellWeekTable
from sectorwatch.incremental.deliveries import DeliveryTotalsTable
from sectorwatch.incremental.sector_totals import SectorTotalsTable, StoredAnalysis
from sectorwatch.sinks.versioned import VersionedTable
from tests import scenario
from tests.support import (
    assert_same_rows,
    landed,
    line,
    collect_rows,
    measure_shuffle_rows,
    stop_before_marking,
)


@pytest.fixture
def root(spark, tmp_path) -> HadoopPath:
    return HadoopPath(spark, str(tmp_path / "table [a]"))


@pytest.mark.parametrize(("replace", "values"), [(False, [1, 2, 3]), (True, [2, 3])])
def test_load_appends_to_or_overwrites_partitions(spark, root, replace, values):
    table = VersionedTable(root, ["week"], replace)
    table.write(
        spark.createDataFrame(pa.table({"week": ["01", "a/b c"], "value": [1, 2]}))
    )
    table.write(spark.createDataFrame(pa.table({"week": ["01"], "value": [3]})))
    reopened = VersionedTable(root, ["week"], replace)
    assert sorted(row.value for row in reopened.read().collect()) == values
    assert collect_rows(reopened.read({("a/b c",)})) == [("a/b c", 2)]
    with pytest.raises(ValueError, match="not partitioned by"):
        VersionedTable(root, ["tech", "week"], replace).read()


def test_uncommitted_load_is_not_visible_to_readers(spark, root):
    table = VersionedTable(root)
    table.write(spark.range(2))
    with stop_before_marking(root.name), pytest.raises(InterruptedError):
        table.write(spark.range(10, 15))
    assert table.read().count() == 2
    assert table.write(spark.range(10, 15)) == 1
    assert table.read().count() == 7


def test_merge_keeps_latest_version_regardless_of_load_order(spark, root):
    old = line(received_at=datetime(2021, 2, 1), delivery_id=9, volume="1")
    new = line(received_at=datetime(2021, 3, 1), delivery_id=2, volume=None)
    table = CellWeekTable(root)
    for batch in (
        [new, new | {"node": None}],
        [old, old | {"node": None}, old | {"cell": "B"}],
        [new],
    ):
        table.merge(landed(spark, batch))
    assert_same_rows(
        collect_rows(table.read(), "node", "cell", "volume", "delivery_id"),
        [("N1", "N1A", None, 2), (None, "N1A", None, 2), ("N1", "B", 1.0, 9)],
    )


def test_merge_rewrites_only_partitions_with_new_rows(spark, root):
    first_batch = [
        line(traffic="0,004"),
        line(node="N2"),
        line(tech="3G"),
        line(week_label="W02/2021"),
    ]
    second_batch = [
        *first_batch[1:],
        line(cell="N1E", traffic="0,004"),
        line(week_label="W03/2021"),
    ]
    totals = SectorTotalsTable(root)
    totals.merge(landed(spark, first_batch))
    totals.merge(landed(spark, second_batch))
    expected = [
        ("4G", "N11", "2021W01", 2, 0.01, "updated"),
        ("4G", "N21", "2021W01", 1, 10.0, "unchanged"),
        ("3G", "N11", "2021W01", 1, 10.0, "unchanged"),
        ("4G", "N11", "2021W02", 1, 10.0, "unchanged"),
        ("4G", "N11", "2021W03", 1, 10.0, "inserted"),
    ]
    columns = (
        "tech",
        "sector_key",
        "year_week",
        "cell_rows",
        "traffic_sum",
        "merge_action",
    )
    assert_same_rows(collect_rows(totals.read(), *columns), expected)
    rewritten_partitions = set(
        collect_rows(totals.table.read(loads=[1]), "tech", "year_week")
    )
    assert rewritten_partitions == {("4G", "2021W01"), ("4G", "2021W03")}

    totals.merge(landed(spark, second_batch))
    assert_same_rows(
        collect_rows(totals.read(), *columns),
        [(*row[:-1], "unchanged") for row in expected],
    )


def test_incremental_analysis_matches_full_recompute(spark, root):
    totals = SectorTotalsTable(root)
    totals.merge(landed(spark, [*scenario.LINES[::2], line(week_label="Total")]))
    totals.merge(landed(spark, scenario.LINES))
    incremental = StoredAnalysis(totals)
    recomputed = SectorAnalysis(landed(spark, scenario.LINES))
    assert (
        collect_rows(incremental.worklist(), *scenario.WORKLIST_COLUMNS)
        == scenario.EXPECTED_WORKLIST
    )
    assert_same_rows(collect_rows(incremental.detail), collect_rows(recomputed.detail))


def test_merge_week_opens_extends_and_closes_cases_idempotently(spark, root):
    # One character per week: "A" = alert, "q" = no alert, "-" = no report.
    alert_histories = {
        "extended": "qA-A",
        "closed": "AAAq",
        "reopened": "AqqA",
        "new": "---A",
        "open": "qqA-",
        "calm": "qqqq",
    }
    weekly_rows = [
        dict(
            zip(
                EVALUATED_WEEK_COLUMNS,
                (
                    "4G",
                    key,
                    f"2021W0{week}",
                    -week / 10,
                    -0.5,
                    "VOLUME" if status == "A" else None,
                ),
            )
        )
        for key, history in alert_histories.items()
        for week, status in enumerate(history, 1)
        if status != "-"
    ]
    evaluated_df = spark.createDataFrame(pa.Table.from_pylist(weekly_rows))
    case_table = CaseTable(root)
    case_table.rebuild(evaluated_df.filter("year_week < '2021W04'"))
    for _ in range(2):
        case_table.merge_week(evaluated_df.filter("year_week = '2021W04'"))
        assert_same_rows(
            collect_rows(
                case_table.read().drop("tech", "first_alert", "worst_traffic_delta")
            ),
            [
                ("extended", 1, "2021W02", "2021W04", None, 2, -0.4),
                ("closed", 1, "2021W01", "2021W03", "2021W04", 3, -0.3),
                ("reopened", 1, "2021W01", "2021W01", "2021W02", 1, -0.1),
                ("reopened", 2, "2021W04", "2021W04", None, 1, -0.4),
                ("new", 1, "2021W04", "2021W04", None, 1, -0.4),
                ("open", 1, "2021W03", "2021W03", None, 1, -0.3),
            ],
        )


def test_totals_are_exact_regardless_of_row_order_and_batching(spark, root):
    cases = {
        "CANCELS": (["1E+15", "0,01", "-1E+15"], 0.01, 0.01),
        "FINE": (["0,005000000000004"], 0.01, 0.01),
        "WIDE": (["10000000000000,004", "0,004"], 1e13, 10000000000000.01),
        "VAST": (["1E+30", "0,01", "-1E+30", "9E+23", "-9E+23"], 0.01, 0.01),
        "BEYOND": (["1E+30", "1"], 1e30, 1e30),
    }
    lines = [
        line(node=node, cell=f"{i}A", volume=raw_value, traffic=raw_value)
        for node, (raw_values, *_) in cases.items()
        for i, raw_value in enumerate(raw_values)
    ]
    table = SectorTotalsTable(root)
    table.merge(landed(spark, lines[::2]))
    table.merge(landed(spark, lines[1::2]))
    recomputed = (
        SectorAnalysis(landed(spark, rows).coalesce(1), distinct=True).totals
        for rows in (lines, lines[::-1])
    )
    for totals_df in (table.read(), *recomputed):
        actual = set(collect_rows(totals_df, "node", "volume_sum", "traffic_sum"))
        assert actual == {
            (node, volume, traffic) for node, (_, volume, traffic) in cases.items()
        }


@pytest.mark.parametrize(
    "kind", [CellWeekTable, SectorTotalsTable, DeliveryTotalsTable]
)
def test_merging_late_rows_does_not_shuffle_or_rewrite_full_partition(
    spark, root, kind
):
    nodes = explode(sequence(lit(1), lit(30_000)).cast("array<string>"))
    target = kind(root)
    target.merge(landed(spark, [line()]).withColumn("node", nodes))
    late_rows = [
        line(node="7"),
        line(node="8", volume="5", delivery_id=2),
        line(node="new", delivery_id=2),
    ]
    assert (
        0
        < measure_shuffle_rows(spark, lambda: target.merge(landed(spark, late_rows)))
        < 50
    )
    assert sorted(row.node for row in target.table.read(loads=[1]).collect()) == [
        "8",
        "new",
    ]
    assert target.read().count() == 30_001


def test_compaction_is_crash_safe_and_deletes_only_its_own_directories(spark, root):
    def make_delivery(delivery_id, cells):
        return landed(
            spark, [line(cell=cell, delivery_id=delivery_id) for cell in cells]
        )

    CellWeekTable(root).merge(make_delivery(1, "AB"))
    table = CellWeekTable(root)
    table.merge(make_delivery(2, "BC"))
    expected = [("A", 1), ("B", 2), ("C", 2)]
    with stop_before_marking(root.name, "_compacted"), pytest.raises(InterruptedError):
        table.compact()
    assert_same_rows(collect_rows(table.read(), "cell", "delivery_id"), expected)

    retained_dirs = table.compact()
    assert len(retained_dirs) == 2 and all(path.exists() for path in retained_dirs)
    assert len(list(root.entries("written=*"))) == 3
    table.merge(make_delivery(1, "ABD"))
    assert_same_rows(
        collect_rows(CellWeekTable(root).table.read(), "cell", "delivery_id"),
        [*expected, ("D", 1)],
    )


def test_withdraw_retains_lines_present_in_another_delivery(spark, root):
    def withdraw_and_collect(delivery_id):
        totals.withdraw(spark.range(delivery_id, delivery_id + 1).toDF("delivery_id"))
        return sorted(collect_rows(totals.read(), "node", "cell_rows", "volume_sum"))

    first_delivery = [line(), line(volume="100,0"), line(node="N2")]
    totals = DeliveryTotalsTable(root)
    totals.merge(
        landed(
            spark,
            [
                *first_delivery,
                line(delivery_id=2),
                line(delivery_id=3, node="N3", week_label="W02/2021"),
            ],
        )
    )
    with stop_before_marking("totals"), pytest.raises(InterruptedError):
        withdraw_and_collect(1)
    assert withdraw_and_collect(1) == [("N1", 1, 100.0), ("N3", 1, 100.0)]
    assert totals.table.loads() == [0, 1]
    assert set(collect_rows(totals.table.read(loads=[1]), "year_week")) == {
        ("2021W01",)
    }
    assert withdraw_and_collect(2) == [("N3", 1, 100.0)]
