"""Feed arrival monitoring: daily line counts, late-arriving lines and arrival delays."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    col,
    datediff,
    isnull,
    lit,
    substring,
    to_date,
    when,
)

from sectorwatch.functions.weeks import parse_week, week_end_date
from sectorwatch.session import checkpoint
from sectorwatch.sinks.versioned import VersionedTable
from sectorwatch.streaming.base import StreamingJob

# A line is late when it arrives more than this many days after the Sunday that ends its week.
ON_TIME_DAYS = 7

_DAY_KEYS = ("arrival_month", "tech", "arrival_day")
_LINE_RANGE_KEYS = (*_DAY_KEYS, "delivery_id", "stretch")
_COUNT_COLUMNS = ("line_count", "bad_week_lines", "late_lines")
_MAX_COLUMNS = ("max_delay_days", "newest_week")


class ArrivalMonitor(StreamingJob):
    """Maintains one row of metrics per technology and arrival day.

    Lines duplicated by a retried load must be counted once. Instead of a state row per line, the
    stream keeps line number bitmaps for each 32,768-line range (``stretch``) of a delivery. This
    gives exact counts and reduces each batch before the shuffle. Because a retry can arrive at any
    time, each range retains 12 KB of state indefinitely, regardless of its line count.
    """

    output_mode = "update"

    @cached_property
    def _stretches(self) -> VersionedTable:
        return VersionedTable(self.state / "stretches", ["arrival_month"], replace=True)

    @cached_property
    def _days(self) -> VersionedTable:
        return VersionedTable(self.state / "days", ["arrival_month"], replace=True)

    def stream(self, files_per_batch: int | None) -> DataFrame:
        return aggregate_line_ranges(super().stream(files_per_batch))

    def take_batch(self, batch: DataFrame, batch_id: int) -> None:
        # Evaluate the batch exactly once, because evaluating it commits the streaming state.
        range_metrics = checkpoint(batch)
        if self._stretches.loads():
            existing_metrics = self._stretches.read_touched_by(range_metrics)
            # A line range's metrics never decrease, so the maximum is also the latest value.
            max_aggs = (
                F.max(name).alias(name) for name in (*_COUNT_COLUMNS, *_MAX_COLUMNS)
            )
            range_metrics = (
                existing_metrics.unionByName(range_metrics)
                .groupBy(*_LINE_RANGE_KEYS)
                .agg(*max_aggs)
            )
        updated_partitions = self._stretches.read(
            loads=[self._stretches.write(range_metrics)]
        )
        self._days.write(
            updated_partitions.groupBy(*_DAY_KEYS).agg(
                *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
                *(F.max(name).alias(name) for name in _MAX_COLUMNS),
            )
        )

    def read(self) -> DataFrame:
        return self._days.read().drop("arrival_month")


def aggregate_line_ranges(raw_lines: DataFrame) -> DataFrame:
    """Aggregate arrival metrics per delivery line range. Accepts batch or streaming DataFrames."""
    arrival_day = to_date("received_at")
    lines = raw_lines.withColumn(
        "year_week", parse_week(col("week_label"))
    ).withColumns(
        {
            "arrival_day": arrival_day,
            "arrival_month": substring(arrival_day.cast("string"), 1, 7),
            "stretch": bitmap_bucket_number("line_no"),
            "delay": datediff(arrival_day, week_end_date(col("year_week"))).cast(
                "bigint"
            ),
        }
    )

    def count_distinct_lines(condition: Column) -> Column:
        bit_position = when(condition, bitmap_bit_position("line_no"))
        return bitmap_count(bitmap_construct_agg(bit_position))

    return lines.groupBy(*_LINE_RANGE_KEYS).agg(
        count_distinct_lines(lit(True)).alias("line_count"),
        count_distinct_lines(isnull("year_week")).alias("bad_week_lines"),
        count_distinct_lines(col("delay") > ON_TIME_DAYS).alias("late_lines"),
        F.max("delay").alias("max_delay_days"),
        F.max("year_week").alias("newest_week"),
    )
