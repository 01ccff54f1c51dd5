"""Repartition cell rows for good shuffle compression and bounded partition sizes.

Cells at the same site share values in nearly every column. Hash partitioning on whole rows scatters them, and
a partial aggregation before the shuffle holds an entire input split in memory even though duplicates are rare.
These functions repartition first, co-locating related rows. A later aggregation or window whose keys include
the added partition column needs no further shuffle. They affect only data placement, never results.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, isnotnull, left, length, pmod, when

from sectorwatch.columns import FEED_WEEK_KEYS
from sectorwatch.functions.constants import map_lookup

SITE_KEY = "_site"
TASK_KEY = "_task"
ROWS_PER_TASK = 300_000
_SAMPLES_PER_TASK = 100
_SKEW_SHARE_THRESHOLD = 0.05
_NODE_TASKS = 24


def repartition_by_site(
    df: DataFrame, keys: Sequence[str], row_count: int | None = None, min_tasks: int = 1
) -> DataFrame:
    """Add ``SITE_KEY`` and repartition by it, co-locating rows with equal ``keys``, which must include node and cell.

    If no estimated ``row_count`` is given, ``df`` is sampled and skewed sites are spread across partitions.
    """
    site_hash = _site(keys)
    if row_count is None:
        row_count, skewed_keys = estimate_size_and_skew(df, site_hash)
        if skewed_keys:
            site_hash = when(site_hash.isin(skewed_keys), F.hash(*keys)).otherwise(
                site_hash
            )
    return repartition_by_keys(
        df.withColumn(SITE_KEY, site_hash), [SITE_KEY], row_count, min_tasks
    )


def repartition_by_node(
    df: DataFrame, sector_key: Column
) -> tuple[DataFrame, DataFrame | None]:
    """Add ``SITE_KEY`` and repartition by it, co-locating all weeks of a node's sectors.

    Rows of skewed nodes are returned unshuffled as the second element, which is None if there is no skew.
    """
    node_hash = F.hash(left(sector_key, length(sector_key) - 1))
    row_count, skewed_keys = estimate_size_and_skew(
        df, node_hash, _SKEW_SHARE_THRESHOLD
    )
    non_skewed_df = df.filter(~node_hash.isin(skewed_keys)) if skewed_keys else df
    # This stage pipelines several operations, so even a small table benefits from more than one wave of tasks.
    num_partitions = compute_partition_count(df, row_count)
    num_partitions = max(num_partitions, min(4 * num_partitions, _NODE_TASKS))
    partitioned_df = non_skewed_df.withColumn(SITE_KEY, node_hash).repartition(
        num_partitions, SITE_KEY
    )
    return partitioned_df, (
        df.filter(node_hash.isin(skewed_keys)) if skewed_keys else None
    )


def get_partition_keys(df: DataFrame) -> tuple[str, ...]:
    """Return the keys, if any, to add to an aggregation, window or join so it reuses the partitioning of ``df``."""
    return (SITE_KEY,) if SITE_KEY in df.columns else ()


def repartition_by_week(
    df: DataFrame, keys: Sequence[str], week_counts: Mapping[tuple[str, ...], int]
) -> DataFrame:
    """Add ``TASK_KEY`` and repartition by it, co-locating rows with equal technology, week and ``keys``.

    ``week_counts`` holds the row count per technology and week. Small weeks are packed into shared partitions and
    large ones are split by site, so the result can be written by week in few files without another shuffle.
    """
    total_rows = sum(week_counts.values())
    target_size = total_rows / compute_partition_count(df, total_rows)
    partition_ranges = {}
    num_partitions = 0
    remaining_capacity = 0
    for week, row_count in sorted(week_counts.items()):
        num_splits = math.ceil(row_count / ROWS_PER_TASK)
        if row_count > remaining_capacity:
            num_partitions = num_partitions + num_splits
            remaining_capacity = target_size
        partition_ranges["/".join(week)] = (num_partitions - num_splits, num_splits)
        remaining_capacity -= row_count
    partition_range = map_lookup(
        concat_ws("/", *FEED_WEEK_KEYS), partition_ranges, "array<int>"
    )
    partition_id = col("_place")[0] + pmod(_site(keys), col("_place")[1])
    return (
        df.withColumn("_place", partition_range)
        .withColumn(TASK_KEY, partition_id)
        .drop("_place")
        .repartitionById(max(num_partitions, 1), TASK_KEY)
    )


def get_week_row_counts(df: DataFrame) -> Counter[tuple[str, ...]]:
    """Return the row count per technology and week."""
    return Counter(
        {
            (tech, week): count
            for tech, week, count in df.groupBy(*FEED_WEEK_KEYS).count().collect()
        }
    )


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], row_count: int, min_tasks: int = 1
) -> DataFrame:
    """Repartition ``df`` by ``keys`` into enough partitions for ``row_count`` rows, and at least ``min_tasks``."""
    return df.repartition(max(compute_partition_count(df, row_count), min_tasks), *keys)


def compute_partition_count(df: DataFrame, row_count: int) -> int:
    """Return the partition count for ``row_count`` rows, rounded up to a multiple of the cores unless the input is small."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    required_partitions = row_count / ROWS_PER_TASK
    return max(
        2,
        min(
            math.ceil(required_partitions * 30),
            math.ceil(required_partitions / num_cores) * num_cores,
        ),
    )


def estimate_size_and_skew(
    df: DataFrame, key_hash: Column, max_share: float = 1.0
) -> tuple[int, list[int]]:
    """Sample ``df`` to estimate its row count and find ``key_hash`` values that skew a partition or exceed ``max_share``."""
    rows_per_sample = max(ROWS_PER_TASK // _SAMPLES_PER_TASK, 1)
    sample_counts = Counter(
        row[0]
        for row in df.sample(1 / rows_per_sample, seed=0).select(key_hash).collect()
    )
    skew_threshold = min(
        ROWS_PER_TASK / 10, max(max_share * sample_counts.total(), 2) * rows_per_sample
    )
    return sample_counts.total() * rows_per_sample, [
        value
        for value, count in sample_counts.items()
        if count * rows_per_sample > skew_threshold
    ]


def _site(keys: Sequence[str]) -> Column:
    """Return a hash shared by cells with the same node, station and cell name prefix."""
    cell_prefix = left("cell", length("cell") - 2)
    site_hash = F.hash(
        cell_prefix, *(key for key in keys if key in ("node", "station_id"))
    )
    return when(isnotnull("cell"), site_hash).otherwise(F.hash(*keys))
