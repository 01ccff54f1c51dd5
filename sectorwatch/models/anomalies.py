"""Multivariate anomaly scoring and ranking of sectors in the latest week."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, lit, log1p, sqrt, struct

from sectorwatch.columns import DELTA_COLUMNS, SECTOR_KEYS, SECTOR_WEEK_KEYS
from sectorwatch.functions.constants import map_lookup
from sectorwatch.functions.numbers import clip
from sectorwatch.models.fitting import compute_weighted_moments
from sectorwatch.operators.baselines import filter_baseline_period, in_latest_week
from sectorwatch.operators.ranking import with_rank
from sectorwatch.plans.analysis import SectorAnalysis
from sectorwatch.session import materialize

# Minimum scale for each signal, so that small fluctuations in a near-constant signal, such as
# availability or 5G voice traffic, are not scored as anomalies.
_MIN_SCALES = {"volume": 0.03, "traffic": 0.03, "availability": 0.02}
_SIGNAL_COLUMNS = [f"{name}_shift" for name in _MIN_SCALES]
_INITIAL_SCALE = 0.3
# Low degrees of freedom give heavy tails, which makes the fit robust to past faults.
_DEGREES_OF_FREEDOM = 4


@dataclass(frozen=True)
class _SignalDistribution:
    """The centre and precision (inverse scatter) matrix of one technology's signals."""

    centre: np.ndarray
    precision: np.ndarray

    @classmethod
    def from_moments(cls, moments: np.ndarray) -> _SignalDistribution:
        means = moments / moments[0, 0]
        centre = means[0, 1:]
        variance_floor = np.diag(np.square(list(_MIN_SCALES.values())))
        scatter = means[1:, 1:] - np.outer(centre, centre) + variance_floor
        return cls(centre.round(6), np.linalg.inv(scatter).round(4))


def score_sector_anomalies(analysis: SectorAnalysis, passes: int = 3) -> DataFrame:
    """Score and rank every sector that has a baseline and a row in the latest week.

    Data volume and voice traffic are normally correlated, and both drop with availability. An
    unsupervised multivariate t distribution is fitted to each technology's history to capture this.
    ``score`` is the Mahalanobis distance from that distribution. It is high for large changes, and for
    moderate ones that break the correlation, such as data dropping while voice is stable. ``main_signal``
    is the measure that contributes most to the score, and ``position`` is 1 for the most anomalous sector.
    """
    output_columns = (*SECTOR_WEEK_KEYS, *DELTA_COLUMNS, "availability_mean", "alert")
    baselined_weeks = analysis.deltas.filter(isnotnull("volume_baseline"))
    weeks = materialize(
        baselined_weeks.select(*output_columns, "latest_week", *_baseline_shifts())
    )

    num_signals = len(_SIGNAL_COLUMNS)
    initial_distribution = _SignalDistribution(
        np.zeros(num_signals), np.eye(num_signals) / _INITIAL_SCALE**2
    )
    distributions = dict.fromkeys(analysis.settings.techs, initial_distribution)
    weight = (_DEGREES_OF_FREEDOM + num_signals) / (
        _DEGREES_OF_FREEDOM + col("squared_distance")
    )
    for _ in range(passes):
        history = _with_mahalanobis_distance(
            filter_baseline_period(weeks, analysis.rule), distributions
        )
        for tech, moments in compute_weighted_moments(
            history, _SIGNAL_COLUMNS, weight, "tech"
        ).items():
            distributions[tech] = _SignalDistribution.from_moments(moments)

    contributions = [
        struct(col(f"{name}_part").alias("part"), lit(name).alias("name"))
        for name in _MIN_SCALES
    ]
    scored = _with_mahalanobis_distance(
        weeks.filter(in_latest_week()), distributions
    ).select(
        *output_columns,
        F.round(sqrt(F.abs("squared_distance")), 4).alias("score"),
        greatest(*contributions)["name"].alias("main_signal"),
    )
    return with_rank(scored, by=["score"]).orderBy("position", *SECTOR_KEYS)


def _baseline_shifts() -> list[Column]:
    """Return each measure's shift from its baseline. ``log1p`` stabilizes the ratios of nearly idle sectors."""

    def clamped_log1p(name: str) -> Column:
        return log1p(greatest(name, lit(0.0)))

    shifts = [
        clip(
            clamped_log1p("volume_sum") - clamped_log1p("volume_baseline"), -20.0, 20.0
        ),
        clip(
            clamped_log1p("traffic_sum") - clamped_log1p("traffic_baseline"),
            -20.0,
            20.0,
        ),
        clip(col("availability_mean") - col("availability_baseline"), -1.0, 1.0),
    ]
    return [shift.alias(name) for shift, name in zip(shifts, _SIGNAL_COLUMNS)]


def _with_mahalanobis_distance(
    weeks: DataFrame, distributions: dict[str, _SignalDistribution]
) -> DataFrame:
    """Add ``squared_distance`` and each measure's contribution to it as ``<measure>_part``."""
    centres = {
        tech: distribution.centre for tech, distribution in distributions.items()
    }
    precisions = {
        tech: distribution.precision for tech, distribution in distributions.items()
    }
    deviations = [
        col(signal) - col("centre")[i] for i, signal in enumerate(_SIGNAL_COLUMNS)
    ]
    contributions = {}
    for i, name in enumerate(_MIN_SCALES):
        contributions[f"{name}_part"] = deviations[i] * sum(
            col("precision")[i][j] * deviation for j, deviation in enumerate(deviations)
        )
    return (
        weeks.withColumn("centre", map_lookup(col("tech"), centres, "array<double>"))
        .withColumn(
            "precision", map_lookup(col("tech"), precisions, "array<array<double>>")
        )
        .withColumns(contributions)
        .withColumn("squared_distance", sum(map(col, contributions)))
    )
