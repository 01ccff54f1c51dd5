"""Fault classification for sector-weeks, trained on field inspection outcomes."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    exp,
    isnull,
    least,
    lit,
    try_divide,
    when,
)

from sectorwatch.columns import (
    CELL_KEYS,
    CELL_WEEK_KEYS,
    DELTA_COLUMNS,
    MEASURE_COLUMNS,
    SECTOR_WEEK_KEYS,
)
from sectorwatch.functions.numbers import clip
from sectorwatch.functions.windows import window_by
from sectorwatch.operators.alerts import is_available, evaluate_all_weeks
from sectorwatch.operators.cleaning import with_sector_key
from sectorwatch.operators.locality import SITE_KEY, repartition_by_site
from sectorwatch.operators.totals import (
    SECTOR_WEEK_PARTS,
    combine_partials,
    finish_totals,
    aggregate_partial_totals,
)
from sectorwatch.plans.analysis import SectorAnalysis
from sectorwatch.session import checkpoint, materialize
from sectorwatch.tuning.verdicts import count_inspection_outcomes

# Normal variation in demand rarely reduces load by more than this fraction.
_NORMAL_DROP_THRESHOLD = 0.4


def predict_fault_probability(
    analysis: SectorAnalysis, inspections: DataFrame, scored_weeks: int = 6
) -> DataFrame:
    """Predict the ``fault_probability`` of every sector in each of the last ``scored_weeks`` weeks.

    A logistic regression is trained only on inspections from earlier weeks, and a week's features use
    no later reports. The scores are therefore point-in-time correct, with no data leakage.
    """
    features = _feature_columns(analysis)
    weeks = materialize(
        _build_weekly_features(analysis).select(
            *SECTOR_WEEK_PARTS,
            "sector_key",
            "alert",
            *(feature.alias(name) for name, feature in features.items()),
        )
    )
    is_scored = col("year_week").isin(analysis.weeks[-scored_weeks:])
    examples = (
        weeks.filter(~is_scored)
        .join(count_inspection_outcomes(inspections), list(SECTOR_WEEK_PARTS))
        .unpivot(list(features), ["faulty", "sound"], "verdict", "visits")
        .filter(col("visits") > 0)
    )
    probability = _fit_probability_model(checkpoint(examples), list(features))
    return weeks.filter(is_scored).select(
        *SECTOR_WEEK_KEYS, "alert", probability.alias("fault_probability")
    )


def _build_weekly_features(analysis: SectorAnalysis) -> DataFrame:
    """Evaluate the alert rule for all weeks, adding each sector's lowest cell delta and its node's highest sector delta."""
    cells = analysis.cells.select(*CELL_WEEK_KEYS, "sector", *MEASURE_COLUMNS)
    is_unnamed = isnull("cell")
    # Named cells share one shuffle for the totals and the history window. Null-cell rows are unbounded, so aggregate them first.
    named_cell_weeks = _compute_cell_changes(
        repartition_by_site(
            cells.filter(~is_unnamed), CELL_KEYS, analysis.texts.count()
        ),
        SITE_KEY,
    ).drop(SITE_KEY)
    cell_weeks = named_cell_weeks.unionByName(
        _compute_cell_changes(cells.filter(is_unnamed))
    )
    min_cell_delta = F.min("cell_delta").alias("weakest_cell_delta")
    totals = with_sector_key(
        finish_totals(combine_partials(cell_weeks, SECTOR_WEEK_PARTS, min_cell_delta))
    )
    max_sector_delta = F.max("volume_delta").over(
        window_by("tech", "node", "year_week")
    )
    return evaluate_all_weeks(totals, analysis.rule).withColumn(
        "best_sector_delta", max_sector_delta
    )


def _compute_cell_changes(cells: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute each cell-week's partial totals and its relative volume change from the mean of earlier weeks."""
    preceding_weeks = (
        window_by(*CELL_KEYS, *extra_keys)
        .orderBy("year_week")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    volume = col("volume_exact").cast("double")
    return aggregate_partial_totals(
        cells, (*CELL_WEEK_KEYS, "sector", *extra_keys)
    ).withColumn(
        "cell_delta", try_divide(volume, avg(volume).over(preceding_weeks)) - 1
    )


def _feature_columns(analysis: SectorAnalysis) -> dict[str, Column]:
    """Return the model's feature expressions by name. Features are never null."""
    min_delta = least(*DELTA_COLUMNS)
    excess_drop = clip(-min_delta - _NORMAL_DROP_THRESHOLD, 0.0, 1.0)
    return {
        "fall": clip(-min_delta, 0.0, 1.0),
        "deep_fall": excess_drop,
        "deep_fall_on_air": when(is_available(analysis.rule), excess_drop).otherwise(
            0.0
        ),
        "rise": clip(col("volume_delta"), 0.0, 1.0),
        "downtime": clip(1 - col("availability_mean"), 0.0, 1.0),
        "deep_fall_of_a_cell": clip(
            -col("weakest_cell_delta") - _NORMAL_DROP_THRESHOLD, 0.0, 1.0
        ),
        "change_of_best_sector": clip(col("best_sector_delta"), -1.0, 1.0),
    }


def _fit_probability_model(examples: DataFrame, feature_names: list[str]) -> Column:
    class_counts = dict(examples.groupBy("verdict").sum("visits").collect())
    if len(class_counts) < 2:
        # Training requires both classes, so fall back to the Laplace-smoothed fault rate.
        return lit(
            (class_counts.get("faulty", 0) + 1) / (sum(class_counts.values()) + 2)
        )
    training = examples.select(
        array_to_vector(array(*feature_names)).alias("features"),
        (col("verdict") == "faulty").cast("double").alias("label"),
        "visits",
    )
    regression = LogisticRegression(
        weightCol="visits", regParam=1 / sum(class_counts.values()), tol=1e-3
    )
    model = regression.fit(training)
    terms = (
        float(weight) * col(name)
        for name, weight in zip(feature_names, model.coefficients.toArray())
    )
    return 1 / (1 + exp(-sum(terms, lit(model.intercept))))
