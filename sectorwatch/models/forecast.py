"""Forecast each sector's volume in the latest week from the preceding weeks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    isnotnull,
    isnull,
    lag,
    lead,
    sort_array,
    when,
)

from sectorwatch.columns import SECTOR_KEYS
from sectorwatch.functions.numbers import clip
from sectorwatch.functions.windows import window_by
from sectorwatch.models import MIN_WEEKS
from sectorwatch.models.fitting import RobustLinearModel, from_log_load, to_log_load
from sectorwatch.operators.baselines import (
    with_baseline,
    filter_baseline_period,
    in_latest_week,
)
from sectorwatch.plans.analysis import SectorAnalysis
from sectorwatch.session import materialize

# Features are deviations from the current level: last week, the week before, the six-week mean and the overall mean.
_PRIOR_COEFFICIENTS = {
    "last_gap": 0.5,
    "previous_gap": 0.0,
    "recent_gap": 0.0,
    "overall_gap": 0.0,
}
# Larger deviations come from faults and upgrades, which are poor predictors of normal week-to-week change.
_MAX_GAP = 0.3


def sector_volume_forecast(analysis: SectorAnalysis) -> DataFrame:
    """Forecast the latest week's volume, as a more accurate alternative to the historical median.

    A sector's current level is the median of its last three reported weeks. For each technology, a
    robust regression is fitted on all history weeks to predict the next week's deviation from that level.
    The latest week's ``volume_sum`` is included for comparison only and does not affect any prediction.
    """
    examples = materialize(_build_training_examples(analysis))
    model = RobustLinearModel(_PRIOR_COEFFICIENTS, by="tech").fit(examples, "next_gap")
    return examples.filter(
        isnull("next_gap") & (col("history_weeks") >= MIN_WEEKS)
    ).select(
        *SECTOR_KEYS,
        col("latest_week").alias("year_week"),
        from_log_load(col("level") + model.predict()).alias("predicted_volume"),
        "volume_baseline",
        col("latest_volume").alias("volume_sum"),
    )


def _build_training_examples(analysis: SectorAnalysis) -> DataFrame:
    """Build features as of each history week, labelled with the next week's deviation (null for the final week)."""
    sector_window = window_by(*SECTOR_KEYS)
    ordered_window = sector_window.orderBy("year_week")
    weeks = with_baseline(analysis.dated(analysis.totals), analysis.rule).withColumns(
        {
            "latest_volume": F.max(when(in_latest_week(), col("volume_sum"))).over(
                sector_window
            ),
            "last": to_log_load(col("volume_sum")),
        }
    )
    history = filter_baseline_period(weeks, analysis.rule).withColumns(
        {
            "previous": lag("last").over(ordered_window),
            "third_last": lag("last", 2).over(ordered_window),
            "recent": avg("last").over(ordered_window.rowsBetween(-5, 0)),
            "overall": avg("last").over(ordered_window),
            "next": lead("last").over(ordered_window),
        }
    )

    def deviation_from_level(name: str) -> Column:
        return col(name.removesuffix("_gap")) - col("level")

    return (
        history.filter(isnotnull("third_last"))
        .withColumn("level", sort_array(array("last", "previous", "third_last"))[1])
        .select(
            *SECTOR_KEYS,
            "latest_week",
            "latest_volume",
            "history_weeks",
            "volume_baseline",
            "level",
            *(
                clip(deviation_from_level(name), -_MAX_GAP, _MAX_GAP).alias(name)
                for name in _PRIOR_COEFFICIENTS
            ),
            deviation_from_level("next_gap").alias("next_gap"),
        )
    )
