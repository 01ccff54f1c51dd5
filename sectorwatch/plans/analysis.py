"""The sector analysis pipeline, from raw report rows to the worklist, with each intermediate stage exposed."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from sectorwatch.columns import (
    DETAIL_ROW_COLUMNS,
    LOCATION_COLUMNS,
    SECTOR_KEYS,
    SECTOR_WEEK_KEYS,
)
from sectorwatch.config import DEFAULTS, Settings
from sectorwatch.functions.sectors import sector_key, get_cell_sector
from sectorwatch.functions.weeks import label_matches_week
from sectorwatch.operators.alerts import (
    join_sector_totals,
    evaluate_all_weeks,
    evaluate_latest_week,
)
from sectorwatch.operators.baselines import (
    in_baseline_period,
    in_latest_week,
    count_rows_by_week,
    with_latest_week,
)
from sectorwatch.operators.cleaning import (
    clean_text,
    dedupe_rows,
    get_latest_versions,
    parse_rows,
)
from sectorwatch.operators.locality import repartition_by_node, get_partition_keys
from sectorwatch.operators.totals import sector_week_totals, aggregate_totals
from sectorwatch.operators.worklist import build_alert_worklist
from sectorwatch.session import materialize
from sectorwatch.sources.tables import read_cell_reports


class SectorAnalysis:
    """The stages of the analysis over one table of raw report rows, each exposed as a lazy DataFrame.

    Args:
        raw_df: Unparsed report rows with the columns ``columns.RAW_ROW_COLUMNS``. ``newest_cells``
            also requires ``columns.ARRIVAL_ORDER_COLUMNS``.
        settings: The feeds, formats and alert rule.
        distinct: Whether ``raw_df`` is already cleaned and deduplicated, which saves a shuffle.
    """

    def __init__(
        self, raw_df: DataFrame, settings: Settings = DEFAULTS, distinct: bool = False
    ):
        self.raw = raw_df
        self.settings = settings
        self.rule = settings.rule
        self._distinct = distinct
        self._materialized = False

    @classmethod
    def load(
        cls, spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
    ) -> SectorAnalysis:
        """Create an analysis of the landed report history in ``data_dir``."""
        return cls(read_cell_reports(spark, data_dir), settings)

    @cached_property
    def texts(self) -> DataFrame:
        """The raw rows of the configured feeds, with missing-value markers replaced by nulls."""
        return self.raw if self._distinct else clean_text(self.raw, self.settings)

    @cached_property
    def rows(self) -> DataFrame:
        """Typed cell rows, including duplicates from resent lines.

        Deduplication is the most expensive stage of the analysis, so aggregations unaffected by
        duplicates, such as distinct counts, min and max, start from here.
        """
        return parse_rows(self.texts, self.settings)

    @cached_property
    def cells(self) -> DataFrame:
        """Typed cell rows, deduplicated on the report text before parsing."""
        return (
            self.rows
            if self._distinct
            else parse_rows(dedupe_rows(self.texts), self.settings)
        )

    @cached_property
    def newest_cells(self) -> DataFrame:
        """Typed cell rows, keeping the most recently received version of each cell and week."""
        return get_latest_versions(self.rows)

    @cached_property
    def calendar(self) -> list[tuple[str, str]]:
        """The sorted (technology, week) pairs present in the reports.

        This triggers a Spark action. It scans two columns, and the collected result grows with the
        number of weeks, not with the size of the network.
        """
        return sorted(
            (row.tech, row.year_week)
            for row in count_rows_by_week(self.texts).collect()
        )

    @property
    def weeks(self) -> list[str]:
        """The sorted weeks in which any technology reported."""
        return sorted({week for _, week in self.calendar})

    @property
    def latest_weeks(self) -> dict[str, str]:
        """The latest week of each technology, even if that week's data is incomplete."""
        return dict(self.calendar)

    @cached_property
    def totals(self) -> DataFrame:
        """The totals per sector and week."""
        return sector_week_totals(self.cells)

    @cached_property
    def deltas(self) -> DataFrame:
        """``totals`` with baselines and deltas, plus alerts for the latest week."""
        return evaluate_latest_week(self.dated(self.totals), self.rule)

    @cached_property
    def latest_deltas(self) -> DataFrame:
        """The latest week of ``deltas``: one row per sector that reported in that week."""
        return self.judge_totals(self.totals)

    @cached_property
    def backtest(self) -> DataFrame:
        """``totals`` with point-in-time baselines, deltas and alerts for every week."""
        return evaluate_all_weeks(self.totals, self.rule)

    @cached_property
    def detail(self) -> DataFrame:
        """``cells`` joined to the totals, baselines, deltas and alert of their sector and week."""
        if self._distinct or self._materialized:
            return join_sector_totals(self.cells, self.deltas).select(
                *DETAIL_ROW_COLUMNS
            )
        return self.detail_by_node()

    def detail_by_node(self) -> DataFrame:
        """Compute ``detail`` directly from ``texts``, reusing a single shuffle for all stages.

        Only the rows of skewed nodes, which are too large for one task, are reshuffled at each stage.
        """
        sector_key_expr = sector_key(
            col("node"), get_cell_sector(col("cell"), self.settings.sector_endings)
        )
        partitioned_df, skewed_df = repartition_by_node(self.texts, sector_key_expr)
        detail_df = self._detail_of(partitioned_df)
        return (
            detail_df
            if skewed_df is None
            else detail_df.unionByName(self._detail_of(skewed_df))
        )

    @cached_property
    def latest_rows(self) -> DataFrame:
        """The latest week of ``rows``. Predicate pushdown skips other weeks where possible."""
        week_filter = lit(False)
        for week in sorted(set(self.latest_weeks.values())):
            week_filter |= label_matches_week(col("week_label"), week)
        return self.latest(
            SectorAnalysis(
                self.raw.filter(week_filter), self.settings, self._distinct
            ).rows
        )

    @cached_property
    def latest_places(self) -> DataFrame:
        """Each sector's distinct stations, locations and bands in the latest week.

        This reduces the many cells of a skewed node to a few rows before any join.
        """
        columns = (
            *SECTOR_WEEK_KEYS,
            "node",
            "station_id",
            *LOCATION_COLUMNS,
            "band",
            "excluded",
        )
        return self.latest_rows.select(*columns).distinct()

    @cached_property
    def latest_detail(self) -> DataFrame:
        """``latest_places`` joined to the totals, baselines, deltas and alert of their sector."""
        return join_sector_totals(self.latest_places, self.latest_deltas)

    def worklist(self) -> DataFrame:
        """Return the ranked sectors to inspect. Ranking is eager and executes the analysis."""
        return build_alert_worklist(self.latest_detail, self.settings)

    def materialize(self) -> SectorAnalysis:
        """Eagerly compute and store ``cells`` and ``totals`` for reuse across jobs.

        Call this first. Stages accessed earlier still recompute from the raw rows.
        """
        self.cells = materialize(self.cells)
        self.totals = materialize(self.totals)
        self._materialized = True
        return self

    def dated(self, df: DataFrame) -> DataFrame:
        """Add the ``latest_week`` of each row's technology to ``df``."""
        return with_latest_week(df, self.latest_weeks)

    def latest(self, df: DataFrame) -> DataFrame:
        """Filter ``df`` to each technology's latest week."""
        return self.dated(df).filter(in_latest_week())

    def judge_totals(
        self, totals_df: DataFrame, keys: Sequence[str] = SECTOR_KEYS
    ) -> DataFrame:
        """Evaluate the alert rule on weekly totals and return the latest week's row for each key."""
        weekly_df = self.dated(totals_df)
        if self.rule.lookback_weeks is not None:
            weekly_df = weekly_df.filter(
                in_latest_week() | in_baseline_period(self.rule)
            )
        return evaluate_latest_week(weekly_df, self.rule, keys).filter(in_latest_week())

    def judge_cells(
        self, cells_df: DataFrame, keys: Sequence[str] = SECTOR_KEYS
    ) -> DataFrame:
        """Aggregate ``cells_df`` by ``keys`` and week, then apply ``judge_totals``."""
        return self.judge_totals(aggregate_totals(cells_df, (*keys, "year_week")), keys)

    def _detail_of(self, cleaned_df: DataFrame) -> DataFrame:
        # The join cannot split a skewed sector into more partitions than there are upstream tasks.
        parallelism = cleaned_df.sparkSession.sparkContext.defaultParallelism
        cells_df = parse_rows(
            dedupe_rows(cleaned_df, min_tasks=parallelism), self.settings
        )
        totals_df = self.dated(sector_week_totals(cells_df))
        deltas_df = evaluate_latest_week(
            totals_df, self.rule, (*get_partition_keys(totals_df), *SECTOR_KEYS)
        )
        return join_sector_totals(cells_df, deltas_df).select(*DETAIL_ROW_COLUMNS)
