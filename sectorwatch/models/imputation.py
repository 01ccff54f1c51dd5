"""Impute missing cell volumes, which otherwise count as zero and can raise false alerts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    lag,
    lead,
    lit,
    sort_array,
    when,
    xxhash64,
)

from sectorwatch.columns import CELL_KEYS, CELL_WEEK_KEYS, SECTOR_KEYS, SECTOR_WEEK_KEYS
from sectorwatch.functions.arrays import median_of_sorted
from sectorwatch.functions.constants import map_lookup
from sectorwatch.functions.numbers import clip, relative_change, round2
from sectorwatch.functions.windows import window_by
from sectorwatch.models.fitting import RobustLinearModel, from_log_load, to_log_load
from sectorwatch.operators.alerts import has_volume_alert
from sectorwatch.plans.analysis import SectorAnalysis
from sectorwatch.session import materialize

_PRIOR_COEFFICIENTS = {
    "traffic_gap": 1.0,
    "previous_gap": 0.0,
    "next_gap": 0.0,
    "log_uptime": 0.0,
}
_NEIGHBOUR_WEEKS = 3


def impute_missing_volumes(cells_df: DataFrame) -> DataFrame:
    """Return ``estimated_volume`` and ``filled_volume`` for each cell-week with a non-null node and cell.

    The estimate starts from the cell's median volume in neighbouring weeks. A robust regression then
    adjusts it, mainly by how the week's voice traffic differs from those weeks. A cell with no
    neighbouring volumes falls back to its technology's typical volume.

    Uses two-fold cross-fitting: each technology's cells are split into two folds, and each fold is
    predicted by the model trained on the other. This prevents target leakage, so rows with an
    observed volume can be used to measure out-of-sample accuracy.
    """
    training_df = materialize(
        _build_training_examples(cells_df.dropna(subset=["node", "cell"]))
    )
    model = RobustLinearModel(_PRIOR_COEFFICIENTS, by="half").fit(
        training_df, "volume_gap"
    )
    fold_means = dict(
        training_df.groupBy("half").agg(F.round(avg("log_volume"), 6)).collect()
    )

    other_fold = col("other_half")
    log_estimate = coalesce(
        col("level") + model.predict(other_fold),
        map_lookup(other_fold, fold_means, "double"),
        to_log_load(lit(0.0)),
    )
    estimates_df = training_df.select(
        *CELL_WEEK_KEYS, "volume", from_log_load(log_estimate).alias("estimated_volume")
    )
    return estimates_df.withColumn(
        "filled_volume", coalesce("volume", "estimated_volume")
    )


def find_missing_volume_alerts(analysis: SectorAnalysis) -> DataFrame:
    """Return volume alerts for sectors with at least one missing cell volume in the latest week.

    ``filled_delta`` is the sector's relative change after imputing its ``missing_cells``.
    If ``holds`` is false, the alert points to a data quality issue rather than a sector fault.
    """
    estimates_df = analysis.latest(impute_missing_volumes(analysis.newest_cells))
    # Totals include every version of a cell-week, so a volume is missing only if it is null in all of them.
    counts_df = analysis.latest_rows.groupBy(*CELL_KEYS, "sector_key").agg(
        count("volume").alias("volumes")
    )
    imputed_df = (
        counts_df.filter(col("volumes") == 0)
        .join(estimates_df, list(CELL_KEYS))
        .groupBy(*SECTOR_KEYS)
        .agg(
            count("*").alias("missing_cells"),
            round2(F.sum("estimated_volume")).alias("estimated_volume"),
        )
    )
    filled_volume = round2(col("volume_sum") + col("estimated_volume"))
    return (
        analysis.latest_deltas.filter(has_volume_alert())
        .join(imputed_df, list(SECTOR_KEYS))
        .withColumn(
            "filled_delta", relative_change(filled_volume, col("volume_baseline"))
        )
        .select(
            *SECTOR_WEEK_KEYS,
            "volume_delta",
            "missing_cells",
            "estimated_volume",
            "filled_delta",
        )
        .withColumn("holds", col("filled_delta") <= analysis.rule.max_delta)
    )


def _build_training_examples(cells_df: DataFrame) -> DataFrame:
    cell_window = window_by(*CELL_KEYS).orderBy("year_week")

    def collect_neighbours(col_name: str) -> Column:
        preceding = collect_list(col_name).over(
            cell_window.rowsBetween(-_NEIGHBOUR_WEEKS, -1)
        )
        following = collect_list(col_name).over(
            cell_window.rowsBetween(1, _NEIGHBOUR_WEEKS)
        )
        return sort_array(concat(preceding, following))

    log_cols = {
        "log_volume": to_log_load(col("volume")),
        "log_traffic": to_log_load(col("traffic")),
    }
    neighbour_cols = {
        "volumes": collect_neighbours("log_volume"),
        "traffics": collect_neighbours("log_traffic"),
        "previous": lag("log_volume").over(cell_window),
        "next": lead("log_volume").over(cell_window),
    }
    level = median_of_sorted(col("volumes"))
    traffic_gap = clip(
        col("log_traffic") - median_of_sorted(col("traffics")), -5.0, 5.0
    )
    # A change in traffic already captures an outage, so use availability only when traffic is unchanged.
    log_uptime = when(traffic_gap == 0, to_log_load(col("availability")))
    in_first_fold = xxhash64(*CELL_KEYS) < 0
    return (
        cells_df.withColumns(log_cols)
        .withColumns(neighbour_cols)
        .select(
            *CELL_WEEK_KEYS,
            "volume",
            "log_volume",
            level.alias("level"),
            (col("log_volume") - level).alias("volume_gap"),
            traffic_gap.alias("traffic_gap"),
            clip(col("previous") - level, -1.0, 1.0).alias("previous_gap"),
            clip(col("next") - level, -1.0, 1.0).alias("next_gap"),
            clip(log_uptime, -5.0, 0.0).alias("log_uptime"),
            concat_ws("/", "tech", in_first_fold).alias("half"),
            concat_ws("/", "tech", ~in_first_fold).alias("other_half"),
        )
    )
