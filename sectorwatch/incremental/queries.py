"""Jobs that populate the incremental tables from the landed history in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date, trunc

from sectorwatch.columns import FEED_WEEK_KEYS
from sectorwatch.config import DEFAULTS, Settings
from sectorwatch.incremental import cells
from sectorwatch.incremental.cases import (
    EVALUATED_WEEK_COLUMNS,
    CaseTable,
    join_case_inspections,
)
from sectorwatch.incremental.deliveries import (
    DeliveryTotalsTable,
    compute_withdrawal_impact,
)
from sectorwatch.incremental.sector_totals import SectorTotalsTable
from sectorwatch.operators.baselines import in_latest_week
from sectorwatch.operators.shaping import suffix_columns
from sectorwatch.operators.totals import aggregate_totals
from sectorwatch.plans.analysis import SectorAnalysis
from sectorwatch.quality.values import validate_deliveries
from sectorwatch.session import materialize, resolve_output_folder
from sectorwatch.sinks.publishing import write_table
from sectorwatch.sources.tables import read_cell_reports, read_inspections


def cell_week_upsert(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    work_dir: str | None = None,
) -> DataFrame:
    """Upsert the history, one month at a time, into a table with the latest version of each cell-week."""
    table = cells.CellWeekTable(
        resolve_output_folder(spark, work_dir) / "cell_weeks", settings
    )
    table.backfill(read_cell_reports(spark, data_dir))
    return table.read()


def compact_stored_history(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    work_dir: str | None = None,
) -> DataFrame:
    """Compact the ``cell_week_upsert`` table and return control totals with before and after row and file counts.

    The earliest load is replayed after compaction to show that superseded versions cannot reappear.
    """
    landed_df = read_cell_reports(spark, data_dir)
    table = cells.CellWeekTable(
        resolve_output_folder(spark, work_dir) / "cell_weeks", settings
    )
    table.backfill(landed_df)
    before_df = suffix_columns(table.storage(), "before", keep=FEED_WEEK_KEYS)
    table.compact()
    after_df = suffix_columns(table.storage(), "after", keep=FEED_WEEK_KEYS)
    first_month = landed_df.select(F.min(cells.arrival_month())).first()[0]
    table.merge(landed_df.filter(cells.arrival_month() == first_month))

    totals_df = aggregate_totals(table.read(), FEED_WEEK_KEYS)
    count_columns = [
        f"{metric}_{suffix}"
        for metric in ("stored_rows", "files")
        for suffix in ("before", "after")
    ]
    storage_df = before_df.join(after_df, list(FEED_WEEK_KEYS), "left")
    return totals_df.join(storage_df, list(FEED_WEEK_KEYS), "left").select(
        *totals_df.columns, *count_columns
    )


def cell_history(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    work_dir: str | None = None,
) -> DataFrame:
    """Write the SCD Type 2 history of each cell's node, station, band and municipality."""
    history_df = cells.cell_history(SectorAnalysis.load(spark, data_dir, settings).rows)
    return write_table(
        history_df, resolve_output_folder(spark, work_dir) / "cell_history", ["tech"]
    )


def sector_totals_incremental(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    work_dir: str | None = None,
) -> DataFrame:
    """Build the totals from deliveries received before the latest arrival week, then merge that week's deliveries.

    ``merge_action`` shows which sector-weeks the second merge inserted or updated.
    """
    landed_df = read_cell_reports(spark, data_dir)
    last_monday = landed_df.select(
        trunc(to_date(F.max("received_at")), "week")
    ).first()[0]
    is_recent = col("received_at") >= lit(last_monday).cast("timestamp_ntz")
    totals_table = SectorTotalsTable(
        resolve_output_folder(spark, work_dir) / "sector_totals", settings
    )
    totals_table.merge(landed_df.filter(~is_recent))
    totals_table.merge(landed_df.filter(is_recent))
    return totals_table.read()


def withdraw_deliveries(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    work_dir: str | None = None,
) -> DataFrame:
    """Build the totals from all deliveries, then withdraw those that contain an unparseable line."""
    landed_df = read_cell_reports(spark, data_dir)
    totals_table = DeliveryTotalsTable(
        resolve_output_folder(spark, work_dir) / "delivered_totals", settings
    )
    totals_table.merge(landed_df)
    before_df = totals_table.read()
    totals_table.withdraw(
        materialize(
            validate_deliveries(landed_df, settings)
            .filter(~col("accepted"))
            .select("delivery_id")
        )
    )
    return compute_withdrawal_impact(before_df, totals_table.read())


def alert_cases(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    work_dir: str | None = None,
) -> DataFrame:
    """Build the case table from all weeks before the latest, then merge the latest week."""
    analysis = SectorAnalysis.load(spark, data_dir, settings)
    weeks_df = analysis.dated(
        materialize(analysis.backtest.select(*EVALUATED_WEEK_COLUMNS))
    )
    case_table = CaseTable(resolve_output_folder(spark, work_dir) / "alert_cases")
    case_table.rebuild(weeks_df.filter(~in_latest_week()))
    case_table.merge_week(weeks_df.filter(in_latest_week()))
    return case_table.read()


def case_follow_up(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report each case's visit count, days to first visit and inspection result, and flag unvisited open cases."""
    return join_case_inspections(
        SectorAnalysis.load(spark, data_dir, settings).backtest,
        read_inspections(spark, data_dir),
    )
