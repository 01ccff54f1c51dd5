"""Tests for the jobs' shuffle volume (rows and bytes) and partition sizes."""

from __future__ import annotations

from datetime import datetime, timedelta

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    format_string,
    input_file_name,
    least,
    lit,
    spark_partition_id,
    when,
)

from sectorwatch import SectorAnalysis
from sectorwatch.columns import ANALYSIS_COLUMNS, SECTOR_WEEK_KEYS
from sectorwatch.diagnosis.blind_spots import sleeping_cells
from sectorwatch.filesystem import HadoopPath
from sectorwatch.incremental.cells import CellWeekTable
from sectorwatch.incremental.deliveries import DeliveryTotalsTable
from sectorwatch.incremental.ledger import RowDeduplicator
from sectorwatch.incremental.sector_totals import SectorTotalsTable
from sectorwatch.models.faults import predict_fault_probability
from sectorwatch.operators import joins, locality
from sectorwatch.operators.alerts import join_sector_totals
from sectorwatch.operators.joins import join_summary
from sectorwatch.operators.ranking import distinct_with_rank, with_rank
from sectorwatch.operators.shaping import merge_results, create_empty_df
from sectorwatch.plans.backfill import WeeklyRunHistory
from sectorwatch.plans.weekly import store_results
from sectorwatch.reporting import load
from sectorwatch.session import materialize
from sectorwatch.sinks.export_folder import ExportFolder
from sectorwatch.sources.import_folder import ImportFolder
from sectorwatch.sources.report_files import ReportParser
from sectorwatch.sources.tables import INSPECTIONS_SCHEMA
from sectorwatch.streaming.landing import CellWeekStream
from sectorwatch.streaming.sectors import SectorTotalsStream
from tests import support
from tests.support import (
    assert_same_rows,
    landed,
    collect_rows,
    measure_shuffle_bytes,
    measure_shuffle_rows,
    collect_stage_metrics,
)

# Synthetic network: 60 nodes, each with 12 cells in 3 sectors, and one delivery per week for 10 weeks.
LINES = [
    support.line(
        delivery_id=week,
        received_at=datetime(2020, 12, 15) + timedelta(weeks=week),
        week_label=support.week_label(week),
        station_id=f"{node * 7919:08d}",
        municipality=f"Vila {node**5}",
        node=f"N{node}",
        cell=f"N{node}{carrier}{suffix}",
    )
    for week in range(10)
    for node in range(60)
    for carrier in range(4)
    for suffix in "ABC"
]
MANY_PARTITIONS_CONF = {
    "spark.sql.shuffle.partitions": "200",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(scope="module")
def reports(spark) -> DataFrame:
    return materialize(landed(spark, LINES).coalesce(2))


@pytest.fixture
def root(spark, tmp_path) -> HadoopPath:
    return HadoopPath(spark, str(tmp_path))


def test_backfill_sizes_partitions_by_row_count_across_all_runs(
    spark, reports, monkeypatch
):
    monkeypatch.setattr(locality, "ROWS_PER_TASK", 400)
    stages = collect_stage_metrics(
        spark, WeeklyRunHistory(reports.filter(col("cell").rlike("0.$"))).worklists
    )
    # The 1,800 sector-weeks expand to 9,900 rows across all runs.
    assert max(stage.numTasks() for stage in stages) >= 20


def test_delivery_totals_merge_in_one_shuffle_and_support_withdrawal(
    spark, reports, root
):
    totals = DeliveryTotalsTable(root)
    assert measure_shuffle_rows(spark, lambda: totals.merge(reports)) < 1.6 * len(LINES)
    totals.merge(
        reports.filter("delivery_id = 0").withColumn(
            "delivery_id", lit(10).cast("bigint")
        )
    )
    totals.withdraw(spark.range(0, 11, 10).toDF("delivery_id"))
    assert totals.table.read().select(F.sum("cell_rows")).first()[0] == len(LINES) - 720


def test_repartition_by_week_splits_only_large_weeks(reports, monkeypatch):
    monkeypatch.setattr(locality, "ROWS_PER_TASK", 1500)
    skewed_df = reports.withColumn(
        "year_week", least("delivery_id", lit(2)).cast("string")
    )
    repartitioned_df = locality.repartition_by_week(
        skewed_df, ["node", "cell"], locality.get_week_row_counts(skewed_df)
    )
    partition_counts_df = (
        repartitioned_df.select("year_week", spark_partition_id())
        .distinct()
        .groupBy("year_week")
        .count()
    )
    assert dict(partition_counts_df.collect()) == {"0": 1, "1": 1, "2": 4}


@pytest.mark.parametrize("tied_rows", [0, 2000])
def test_distinct_with_rank_shuffles_once_and_handles_skewed_keys(
    spark, monkeypatch, tied_rows
):
    monkeypatch.setattr(locality, "ROWS_PER_TASK", 1000)
    distinct_df = spark.range(4000).withColumn(
        "key", when(col("id") >= tied_rows, col("id") % 1500)
    )
    results = []
    shuffled_rows = measure_shuffle_rows(
        spark,
        lambda: results.append(
            distinct_with_rank(distinct_df.union(distinct_df), ["key"])
        ),
    )
    assert shuffled_rows < 8500
    assert_same_rows(
        collect_rows(results[0]),
        collect_rows(with_rank(distinct_df, ["key"], ascending=True)),
    )


def test_compaction_shuffles_once_and_writes_one_file_per_week(spark, reports, root):
    table = CellWeekTable(root)
    table.merge(reports)
    assert measure_shuffle_rows(spark, table.compact) < 1.1 * len(LINES)
    assert len(table.read().inputFiles()) == 10


def test_parsed_rows_are_colocated_by_node(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(locality, "ROWS_PER_TASK", 1000)
    support.write_reports(tmp_path, LINES)
    with support.spark_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        raw_df, _ = ReportParser(
            ImportFolder(spark, str(tmp_path))
        ).rows_and_overlong_lines()
    assert len(raw_df.inputFiles()) > 1
    assert len(set(collect_rows(raw_df.select("node", input_file_name())))) == 60


def test_merge_results_shuffles_fewer_bytes_than_distinct(spark, reports, monkeypatch):
    monkeypatch.setattr(locality, "ROWS_PER_TASK", 500)
    with support.spark_conf(spark, MANY_PARTITIONS_CONF):
        baseline_bytes = measure_shuffle_bytes(spark, reports.distinct().collect)
        assert (
            measure_shuffle_bytes(spark, merge_results([reports]).collect)
            < 0.75 * baseline_bytes
        )


def test_deduplicator_shuffles_once_and_removes_duplicates_in_multi_partition_weeks(
    spark, reports, root, monkeypatch
):
    monkeypatch.setattr(locality, "ROWS_PER_TASK", 500)
    deduplicator = RowDeduplicator(root)
    assert measure_shuffle_rows(
        spark, lambda: deduplicator.append(reports)
    ) < 1.1 * len(LINES)
    deduplicator.append(reports)
    assert deduplicator.read().count() == len(LINES)


def test_upsert_deduplicates_null_keys_before_a_single_shuffle(spark, reports, root):
    table = CellWeekTable(root)
    null_keys_df = reports.withColumns(
        dict.fromkeys(("node", "cell"), lit(None).cast("string"))
    )
    assert measure_shuffle_rows(
        spark, lambda: table.merge(reports.union(null_keys_df))
    ) < 1.1 * len(LINES)
    assert table.read().count() == len(LINES) + 10


def test_join_by_node_shuffles_fewer_bytes_than_join_by_sector(spark, reports):
    analysis = SectorAnalysis(reports)
    cells_df = materialize(analysis.cells)
    deltas_df = materialize(
        analysis.deltas.select(*SECTOR_WEEK_KEYS, *ANALYSIS_COLUMNS)
    )
    with support.spark_conf(spark, MANY_PARTITIONS_CONF):
        by_node_df = join_sector_totals(cells_df, deltas_df)
        by_sector_df = join_summary(cells_df, deltas_df, SECTOR_WEEK_KEYS)
        assert measure_shuffle_bytes(
            spark, by_node_df.collect
        ) < 0.9 * measure_shuffle_bytes(spark, by_sector_df.collect)
    assert_same_rows(collect_rows(by_node_df), collect_rows(by_sector_df))


def test_totals_aggregate_each_sector_week_in_a_single_task(spark, reports):
    with support.spark_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert (
            measure_shuffle_rows(spark, SectorAnalysis(reports).totals.collect)
            == len(LINES) + len(LINES) // 4
        )


def test_sleeping_cells_are_aggregated_and_evaluated_in_one_shuffle(spark, reports):
    assert measure_shuffle_rows(
        spark, lambda: sleeping_cells(SectorAnalysis(reports)).collect()
    ) < 2.6 * len(LINES)


def test_sector_totals_stream_shuffles_batch_once(spark, reports, root):
    job = SectorTotalsStream(spark, (root / "inbox").path, (root / "state").path)
    assert measure_shuffle_rows(spark, lambda: job.take_batch(reports, 0)) < 1.6 * len(
        LINES
    )


def test_fault_features_shuffle_distinct_cells_once(spark, reports):
    analysis = SectorAnalysis(reports)
    inspections_df = create_empty_df(spark, INSPECTIONS_SCHEMA)
    assert measure_shuffle_rows(
        spark, lambda: predict_fault_probability(analysis, inspections_df)
    ) < 2.9 * len(LINES)


def test_sector_totals_table_shuffles_incremental_load_once(spark, reports, root):
    totals = SectorTotalsTable(root)
    totals.merge(reports.filter("delivery_id = 0"))
    assert measure_shuffle_rows(spark, lambda: totals.merge(reports)) < 1.6 * len(LINES)


def test_cell_week_stream_shuffles_batch_once(spark, reports, root):
    job = CellWeekStream(spark, (root / "inbox").path, (root / "state").path)
    assert measure_shuffle_rows(spark, lambda: job.take_batch(reports, 0)) < 1.1 * len(
        LINES
    )


def peak_scan_memory(df: DataFrame) -> int:
    """Return the peak execution memory (aggregation and sorting) across stages that scan files."""
    return max(
        stage.peakExecutionMemory()
        for stage in collect_stage_metrics(df.sparkSession, df.collect)
        if stage.inputRecords()
    )


def test_active_cell_count_does_not_buffer_input_splits(reports):
    assert (
        peak_scan_memory(load.approx_active_cells(SectorAnalysis(reports).cells)) == 0
    )


def test_load_quantiles_do_not_buffer_input_splits(reports):
    assert (
        peak_scan_memory(load.approx_cell_load_quantiles(SectorAnalysis(reports).cells))
        == 0
    )


@pytest.mark.parametrize("cell", [None, "UNKNOWN"])
def test_deduplication_bounds_partition_size_when_all_rows_share_a_key(
    reports, monkeypatch, cell
):
    monkeypatch.setattr(locality, "ROWS_PER_TASK", 1000)
    key_overrides = dict.fromkeys(
        ("node", "station_id", "cell"), lit(cell).cast("string")
    )
    cells_df = SectorAnalysis(
        reports.withColumns(key_overrides | {"volume": col("line_no").cast("string")})
    ).cells
    partition_sizes = dict(
        cells_df.groupBy(spark_partition_id()).count().collect()
    ).values()
    assert sum(partition_sizes) == len(LINES) and max(partition_sizes) < 1200


def test_weekly_trend_does_not_buffer_input_splits(reports):
    assert (
        peak_scan_memory(load.network_weekly_trend(SectorAnalysis(reports).cells)) == 0
    )


def test_merge_results_does_not_buffer_input_splits(reports):
    assert peak_scan_memory(merge_results([reports])) == 0


def make_restated_reports(reports: DataFrame) -> DataFrame:
    """Return one node's rows for every week, restated with a later delivery ID and a new volume."""
    return reports.filter("node = 'N7'").withColumns(
        {"delivery_id": col("delivery_id") + 10, "volume": lit("1")}
    )


@pytest.mark.parametrize("broadcast_limit", [joins.BROADCAST_LIMIT_BYTES, 640])
def test_reading_upserted_cells_shuffles_only_restated_rows(
    spark, reports, root, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    table, volumes = CellWeekTable(root), []
    table.merge(reports)
    table.merge(make_restated_reports(reports))
    assert measure_shuffle_rows(
        spark, lambda: volumes.extend(collect_rows(table.read(), "volume"))
    ) < 0.15 * len(LINES)
    assert sorted(volumes) == [(1.0,)] * 120 + [(100.0,)] * (len(LINES) - 120)


def test_detail_shuffles_each_row_once(spark, reports):
    with support.spark_conf(spark, MANY_PARTITIONS_CONF):
        assert measure_shuffle_rows(
            spark, lambda: SectorAnalysis(reports).detail.collect()
        ) < 1.1 * len(LINES)


def test_detail_matches_materialized_analysis_for_skewed_and_regular_nodes(
    reports, monkeypatch
):
    monkeypatch.setattr(locality, "ROWS_PER_TASK", 5000)
    overrides = {
        "node": when(~col("node").startswith("N1"), col("node")),
        "cell": when(col("line_no") % 50 > 0, col("cell")),
        "volume": col("line_no").cast("string"),
    }
    skewed_df = materialize(
        reports.union(reports.filter("delivery_id = 3")).withColumns(overrides)
    )
    assert locality.repartition_by_node(skewed_df, concat("node", lit("1")))[1].select(
        "node"
    ).distinct().collect() == [(None,)]
    assert_same_rows(
        collect_rows(SectorAnalysis(skewed_df).detail),
        collect_rows(SectorAnalysis(skewed_df).materialize().detail),
    )


def test_reading_streamed_totals_shuffles_only_sectors_with_late_rows(
    spark, reports, root
):
    job = SectorTotalsStream(spark, (root / "inbox").path, (root / "state").path)
    totals = []
    job.take_batch(reports, 0)
    job.take_batch(make_restated_reports(reports), 1)
    shuffled_rows = measure_shuffle_rows(
        spark,
        lambda: totals.extend(collect_rows(job.read(), "cell_rows", "volume_sum")),
    )
    assert sorted(totals) == [(4, 400.0)] * 1770 + [(8, 404.0)] * 30
    assert shuffled_rows < 0.15 * len(totals)


def test_stored_rows_are_not_shuffled_when_late_rows_exceed_broadcast_limit(
    spark, reports, root, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 1280)
    totals = SectorTotalsTable(root)
    totals.merge(reports)
    late_df = make_restated_reports(reports).union(reports.filter("node = 'N8'"))
    assert measure_shuffle_rows(spark, lambda: totals.merge(late_df)) < 0.2 * len(LINES)
    assert dict(totals.read().groupBy("merge_action").count().collect()) == {
        "unchanged": 1770,
        "updated": 30,
    }


def test_cell_week_stream_ledger_is_smaller_than_default_parquet(spark, reports, root):
    volume = format_string("%d,%02d", F.abs(F.hash("line_no")), col("line_no") % 100)
    batch_df = reports.withColumns({"week_label": lit("W01/2021"), "volume": volume})
    CellWeekStream(spark, (root / "inbox").path, (root / "state").path).take_batch(
        batch_df, 0
    )
    ledger_path = root / "state" / "ledger"
    RowDeduplicator(ledger_path).read().write.parquet((root / "plain").path)
    assert ledger_path.size() < 0.85 * (root / "plain").size()


def test_store_results_shuffles_once_each_for_parsing_analysis_and_sorting(
    spark, root, tmp_path
):
    support.write_reports(tmp_path / "import", LINES)
    import_folder = ImportFolder(spark, (root / "import").path)
    export = ExportFolder(spark, (root / "export").path)
    with support.spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert measure_shuffle_rows(
            spark, lambda: store_results(import_folder, export, "20210208")
        ) < 3.1 * len(LINES)
    assert export.read_results(["4G"]).count() == len(LINES)
