"""Exact aggregation of cell rows.

Totals are built from decimal partial sums, which combine in any order without rounding error. They are
aggregated map-side before the shuffle regardless of group size, and can be updated by incremental loads.

Decimals hold values below 1e24, to 21 decimal places. Larger values are still included, with double
precision.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    rint,
    try_divide,
    when,
)

from sectorwatch.columns import MEASURE_COLUMNS, TOTALS_ROW_COLUMNS
from sectorwatch.functions.numbers import to_hundredths, round2
from sectorwatch.operators.cleaning import with_sector_key
from sectorwatch.operators.locality import get_partition_keys

SECTOR_WEEK_PARTS = ("tech", "node", "sector", "year_week")

_DECIMAL_OVERFLOW_THRESHOLD = 1e24
_PARTIAL_SUM_TYPES = {
    **{f"{name}_exact": "decimal(38,2)" for name in MEASURE_COLUMNS},
    **{f"{name}_beyond": "double" for name in MEASURE_COLUMNS},
    "traffic_rest": "decimal(37,21)",
    "availability_count": "bigint",
}


def aggregate_partial_totals(
    cells_df: DataFrame, keys: Sequence[str], *extra_aggregates: Column
) -> DataFrame:
    """Compute ``cell_rows``, the partial sums and any ``extra_aggregates`` for each group of cell rows.

    Volume and availability are already rounded to two places. Traffic is not rounded per cell, and no
    decimal type has both enough range and enough scale for it, so its remainder is summed separately.
    """
    sum_inputs = {}
    for name in MEASURE_COLUMNS:
        value = col(name)
        sum_inputs[f"{name}_exact"] = when(
            F.abs(value) < _DECIMAL_OVERFLOW_THRESHOLD, value
        )
        sum_inputs[f"{name}_beyond"] = when(
            F.abs(value) >= _DECIMAL_OVERFLOW_THRESHOLD, value
        )
    unrounded_traffic = when(round2(col("traffic")) != col("traffic"), col("traffic"))
    sum_inputs["traffic_rest"] = unrounded_traffic.try_cast(
        "decimal(37,21)"
    ) - unrounded_traffic.try_cast("decimal(18,2)")
    sum_inputs["availability_count"] = isnotnull("availability")
    sums = [
        F.sum(sum_inputs[name].cast(data_type)).cast(data_type).alias(name)
        for name, data_type in _PARTIAL_SUM_TYPES.items()
    ]
    return cells_df.groupBy(*keys).agg(
        count("*").alias("cell_rows"), *sums, *extra_aggregates
    )


def combine_partials(
    partials_df: DataFrame, keys: Sequence[str], *extra_aggregates: Column
) -> DataFrame:
    """Sum partial totals by ``keys`` and compute any ``extra_aggregates``."""
    column_types = {"cell_rows": "bigint", **_PARTIAL_SUM_TYPES}
    sums = [
        F.sum(name).cast(data_type).alias(name)
        for name, data_type in column_types.items()
    ]
    return partials_df.groupBy(*keys).agg(*sums, *extra_aggregates)


def negate_partials(partials_df: DataFrame, condition: Column) -> DataFrame:
    """Negate the partial totals that match ``condition``, so that combining them retracts their cell rows."""
    additive_columns = ("cell_rows", *_PARTIAL_SUM_TYPES)
    return partials_df.withColumns(
        {
            name: when(condition, -col(name)).otherwise(col(name))
            for name in additive_columns
        }
    )


def finish_totals(partials_df: DataFrame) -> DataFrame:
    """Convert partial sums to ``volume_sum``, ``traffic_sum`` and ``availability_mean``.

    When all input values are null, a sum is 0 and the mean is null.
    """
    zero = lit(0.0)
    exact_sums = {name: col(f"{name}_exact").cast("double") for name in MEASURE_COLUMNS}
    # If the sum overflows this cast, the remainder would be lost in double precision anyway.
    traffic_with_remainder = col("traffic_exact").try_cast("decimal(18,2)") + col(
        "traffic_rest"
    )
    exact_sums["traffic"] = coalesce(
        traffic_with_remainder.cast("double"), exact_sums["traffic"]
    )
    sums = {
        name: coalesce(exact_sums[name], zero) + coalesce(f"{name}_beyond", zero)
        for name in MEASURE_COLUMNS
    }
    mean_hundredths = try_divide(
        to_hundredths(sums["availability"]), "availability_count"
    )
    totals = {
        "volume_sum": round2(sums["volume"]),
        "traffic_sum": round2(sums["traffic"]),
        "availability_mean": rint(mean_hundredths) / 100 + 0.0,
    }
    return partials_df.withColumns(totals).drop(*_PARTIAL_SUM_TYPES)


def aggregate_totals(cells_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``cell_rows`` and the three totals for each group of typed cell rows."""
    return finish_totals(aggregate_partial_totals(cells_df, keys))


def sector_week_totals(cells_df: DataFrame) -> DataFrame:
    """Aggregate cell rows by physical sector and week. Missing weeks are not filled in."""
    partition_keys = get_partition_keys(cells_df)
    return with_sector_key(
        aggregate_totals(cells_df, (*partition_keys, *SECTOR_WEEK_PARTS))
    ).select(*partition_keys, *TOTALS_ROW_COLUMNS)
