"""Scalability tests: column pruning, predicate pushdown, shuffle counts and skew handling."""

from __future__ import annotations

import re
from unittest import mock

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, lit, md5, spark_partition_id, when

from sectorwatch import SectorAnalysis
from sectorwatch.columns import RAW_ROW_COLUMNS
from sectorwatch.operators.joins import join_summary
from sectorwatch.operators.shaping import merge_results
from sectorwatch.operators.worklist import collapse_to_sectors
from sectorwatch.plans import queries
from sectorwatch.quality.queries import frozen_counters
from sectorwatch.reporting.queries import top_losses_per_area
from sectorwatch.session import materialize, get_checkpoint_folder
from sectorwatch.sinks.export_folder import ExportFolder
from tests.support import line, measure_shuffle_rows, spark_conf

# Make Spark treat the test data as a table that is far too large to broadcast.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.shuffle.partitions": "32",
}


def get_final_plan(df: DataFrame) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def largest_task_share(df: DataFrame) -> float:
    partition_ids = (
        df.withColumn("task", spark_partition_id()).toArrow()["task"].to_pandas()
    )
    return partition_ids.value_counts(normalize=True).max()


@pytest.fixture
def skewed_reports(spark) -> DataFrame:
    """Return reports in which a single sector-week key holds a third of all rows."""
    id_str = col("id").cast("string")
    overrides = {
        "node": when(col("id") % 3 == 0, "POOL").otherwise(
            concat(lit("N"), col("id") % 5000)
        ),
        "cell": concat(md5(id_str), lit("A")),
        "volume": id_str,
    }
    columns = {
        name: lit(line().get(name)).cast("string") for name in RAW_ROW_COLUMNS
    } | overrides
    return spark.range(0, 90_000, numPartitions=16).withColumns(columns)


def test_deltas_use_three_shuffles_and_no_python_udfs(spark, messy_dir):
    plan = get_final_plan(queries.sector_week_deltas(spark, messy_dir))
    assert plan.count("Exchange hashpartitioning") == 3
    assert not re.search("Python|SinglePartition|Join", plan)


def test_detail_scans_and_deduplicates_reports_once(spark, messy_dir):
    plan = get_final_plan(SectorAnalysis.load(spark, messy_dir).detail)
    assert plan.count("FileScan") == 1 and "ReusedExchange" in plan


def test_duplicate_insensitive_job_prunes_unused_columns(spark, messy_dir):
    plan = get_final_plan(queries.cell_sector_map(spark, messy_dir))
    scanned_columns = re.search(r"FileScan parquet \[(.*?)\]", plan)[1]
    assert re.findall(r"(\w+)#", scanned_columns) == [
        "tech",
        "week_label",
        "node",
        "cell",
    ]


def test_latest_week_filter_is_pushed_down(spark, messy_dir):
    with spark_conf(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plan = get_final_plan(SectorAnalysis.load(spark, messy_dir).latest_places)
    pushed_filters = re.search(r"PushedFilters: (.*), ReadSchema", plan)[1]
    assert (
        "StringStartsWith(week_label,W" in pushed_filters
        and "StringEndsWith(week_label," in pushed_filters
    )


def test_merged_report_shuffles_each_row_at_most_once(spark, messy_dir, tmp_path):
    detail = materialize(SectorAnalysis.load(spark, messy_dir).detail)
    export = ExportFolder(spark, str(tmp_path))
    assert (
        measure_shuffle_rows(
            spark, lambda: export.write_merged(merge_results([detail]), "20210208")
        )
        <= detail.count()
    )


def test_ordered_detail_joins_sector_results_after_last_shuffle(spark, messy_dir):
    with spark_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_final_plan(queries.ordered_detail(spark, messy_dir))
    assert re.search(r"Exchange|Join.*", plan)[0].count("sector_key") > 0


def test_skewed_sector_is_split_across_tasks(spark, skewed_reports):
    with spark_conf(spark, LARGE_SCALE_CONF):
        assert largest_task_share(SectorAnalysis(skewed_reports).detail) < 0.06


def test_skewed_sector_is_reduced_to_distinct_locations_before_worklist_join(
    spark, skewed_reports
):
    # Spark detects skew by compressed partition size, so it would miss a hot key made of identical rows.
    assert (
        SectorAnalysis(skewed_reports).latest_places.where("node = 'POOL'").count() == 1
    )


def test_sector_with_many_locations_uses_skew_join_despite_downstream_aggregation(
    spark, skewed_reports
):
    analysis = SectorAnalysis(skewed_reports.withColumn("station_id", col("cell")))
    with spark_conf(spark, LARGE_SCALE_CONF):
        assert "skew=true" in get_final_plan(
            collapse_to_sectors(analysis.latest_detail)
        )


def test_join_summary_splits_skewed_key_across_tasks(spark, skewed_reports):
    with spark_conf(spark, LARGE_SCALE_CONF):
        joined = join_summary(
            skewed_reports, skewed_reports.groupBy("node").count(), ["node"]
        )
        assert largest_task_share(joined) < 0.06


def test_cluster_without_checkpoint_dir_raises():
    cluster_session = mock.Mock(
        **{"conf.get.return_value": None, "sparkContext.master": "yarn"}
    )
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(cluster_session)


@pytest.mark.parametrize("job", [frozen_counters, top_losses_per_area])
def test_window_over_unbounded_group_applies_group_limit_before_shuffle(
    spark, messy_dir, job
):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_final_plan(job(spark, messy_dir))
    )


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    get_checkpoint_folder(spark)
    with spark_conf(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with spark_conf(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            files = materialize(spark.range(3)).inputFiles()
    assert files and all(str(tmp_path) in file for file in files)
