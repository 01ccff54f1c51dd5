"""Global ranking that scales without moving all rows into a single partition."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    desc_nulls_last,
    isnotnull,
    isnull,
    max_by,
    min_by,
    monotonically_increasing_id,
    rank,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from sectorwatch.functions.constants import constant_array
from sectorwatch.functions.windows import window_by
from sectorwatch.operators.joins import join_summary
from sectorwatch.operators.locality import (
    estimate_size_and_skew,
    compute_partition_count,
)
from sectorwatch.session import checkpoint, materialize

ROWS_PER_SLICE = 500_000


def with_rank(
    df: DataFrame,
    by: Sequence[str],
    ascending: bool = False,
    rows_per_partition: int = ROWS_PER_SLICE,
) -> DataFrame:
    """Add the global rank as ``position``: 1 plus the number of rows strictly ahead, so ties share a rank.

    Rows are ordered ``by`` the given columns, nulls last. They are counted, split into range
    partitions (slices) of about ``rows_per_partition`` rows and ranked within each; only one summary
    row per partition is collected to the driver. The partitioning key is salted with a hash of the
    whole row, so even a tie that covers most of the table is spread over many partitions.
    """
    sort_columns = [
        asc_nulls_last(name) if ascending else desc_nulls_last(name) for name in by
    ]
    local_rank = rank().over(window_by("_slice").orderBy(*sort_columns)).cast("bigint")

    def rank_within_partitions(partitioned_df: DataFrame) -> DataFrame:
        return partitioned_df.withColumn("_slice", spark_partition_id()).withColumn(
            "_rank", local_rank
        )

    checkpointed_df = checkpoint(df)
    num_partitions = math.ceil(checkpointed_df.count() / rows_per_partition)
    if num_partitions <= 1:
        return rank_within_partitions(checkpointed_df.coalesce(1)).select(
            col("_rank").alias("position"), *df.columns
        )

    # Range boundaries are sampled, so checkpoint to fix them before counting rows per partition.
    ranked_df = checkpoint(
        rank_within_partitions(
            checkpointed_df.repartitionByRange(
                num_partitions, *sort_columns, xxhash64(*df.columns)
            )
        )
    )
    offsets, first_positions = _compute_slice_offsets(ranked_df, struct(*by))
    position = when(col("_rank") == 1, _lookup_by_slice(first_positions)).otherwise(
        _lookup_by_slice(offsets) + col("_rank")
    )
    return ranked_df.select(position.alias("position"), *df.columns)


def distinct_with_rank(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Deduplicate a large table and add its ascending rank as ``position``, nulls last. Ties share a rank.

    A single range shuffle serves both deduplication and row numbering. Skewed keys are salted across
    several partitions, and only their rows need a join to get their shared position.
    """
    row_count, skewed_hashes = estimate_size_and_skew(df, F.hash(*by))
    # Omit the salt when there is no skew: a constant key would stop Spark from reusing the partitioning.
    keys = (*by, "_spread") if skewed_hashes else by
    sort_columns = [asc_nulls_last(name) for name in keys]
    salted_df = df.withColumn(
        "_spread", when(F.hash(*by).isin(skewed_hashes), xxhash64(*df.columns))
    )
    sorted_df = (
        salted_df.repartitionByRange(
            compute_partition_count(df, row_count), *sort_columns
        )
        .distinct()
        .sortWithinPartitions(*sort_columns)
    )
    # The lower 33 bits of the ID are the row number within the partition.
    numbered_df = sorted_df.withColumns(
        {"_slice": spark_partition_id(), "_row": monotonically_increasing_id() % 2**33}
    )
    # Range boundaries are sampled, so materialize to fix them before counting rows per partition.
    partitioned_df = materialize(
        numbered_df.withColumn(
            "_row", F.min("_row").over(window_by(*keys))
        ).sortWithinPartitions("_row")
    )
    start_positions = dict(
        rank_keys(
            partitioned_df.select(col("_slice").alias("number")), ["number"]
        ).collect()
    )
    ranked_df = partitioned_df.withColumn(
        "position", _lookup_by_slice(start_positions) + col("_row")
    )
    skewed_df = ranked_df.filter(isnotnull("_spread"))
    reranked_df = join_summary(
        skewed_df.drop("position"),
        skewed_df.groupBy(*by).agg(F.min("position").alias("position")),
        by,
    )
    return (
        ranked_df.filter(isnull("_spread"))
        .unionByName(reranked_df)
        .select("position", *df.columns)
    )


def rank_keys(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return each distinct value of the ``by`` columns with the ascending rank of its rows as ``position``.

    This suits large or wide tables: only the keys and their counts are sorted, and the result can be joined back.
    """
    sort_columns = [asc_nulls_last(name) for name in by]
    key_counts_df = df.groupBy(*by).count().repartitionByRange(*sort_columns)
    # Range boundaries are sampled, so materialize to fix them before counting rows per partition.
    partitioned_df = materialize(
        key_counts_df.withColumn("_slice", spark_partition_id())
    )
    partition_sizes = dict(
        sorted(partitioned_df.groupBy("_slice").sum("count").collect())
    )
    offsets = dict(
        zip(partition_sizes, accumulate(partition_sizes.values(), initial=0))
    )
    local_offset = F.sum("count").over(
        window_by("_slice").orderBy(*sort_columns)
    ) - col("count")
    return partitioned_df.select(
        *by, (_lookup_by_slice(offsets) + local_offset + 1).alias("position")
    )


def _compute_slice_offsets(
    ranked_df: DataFrame, key: Column
) -> tuple[dict[int, int], dict[int, int]]:
    """Return each partition's row offset and the global rank of its first rows.

    The two differ by exactly 1 unless a tie continues from an earlier partition.
    """
    partition_stats_df = ranked_df.groupBy("_slice").agg(
        count("*"), F.max("_rank"), min_by(key, "_rank"), max_by(key, "_rank")
    )
    offsets, first_positions = {}, {}
    offset = 0
    previous_key = None
    previous_position = 0
    for partition_id, row_count, last_rank, first_key, last_key in sorted(
        partition_stats_df.collect()
    ):
        offsets[partition_id] = offset
        first_positions[partition_id] = (
            previous_position if first_key == previous_key else offset + 1
        )
        previous_position = (
            first_positions[partition_id] if last_rank == 1 else offset + last_rank
        )
        previous_key = last_key
        offset += row_count
    return offsets, first_positions


def _lookup_by_slice(values_by_partition: dict[int, int]) -> Column:
    dense_values = [
        values_by_partition.get(partition_id, 0)
        for partition_id in range(max(values_by_partition, default=0) + 1)
    ]
    return constant_array(dense_values, "bigint")[col("_slice")]
