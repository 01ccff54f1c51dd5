"""Robust linear models, fitted for a few groups at once from sufficient statistics aggregated in Spark.

Each pass over the training data collects one small matrix per group, regardless of row count. Loads
are heavy-tailed and faults are frequent, so each pass downweights rows that had large residuals in
the previous pass.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    expr,
    greatest,
    isnotnull,
    lit,
    log,
    when,
)

from sectorwatch.functions.constants import constant_array, map_lookup
from sectorwatch.functions.numbers import clip, round2

# Smallest nonzero volume in a report. Added before taking the logarithm to avoid log(0).
_LOAD_FLOOR = 0.01
# Prevents overflow, including when the load is scaled for rounding.
_MAX_LOG_LOAD = 700.0
# A residual of this size, on the log scale, halves an example's weight.
_TYPICAL_ERROR = 0.15


def to_log_load(load: Column) -> Column:
    """Convert a load to the log scale used by the models. Negative values are treated as 0; nulls are preserved."""
    return log(when(load < 0, 0.0).otherwise(load) + _LOAD_FLOOR)


def from_log_load(value: Column) -> Column:
    """Invert ``to_log_load``. The result is rounded, finite, non-null and non-negative."""
    return round2(
        greatest(
            exp(clip(value, -_MAX_LOG_LOAD, _MAX_LOG_LOAD)) - _LOAD_FLOOR, lit(0.0)
        )
    )


def compute_weighted_moments(
    df: DataFrame, columns: Sequence[str], weight: Column, by: str
) -> dict[str, np.ndarray]:
    """Compute the weighted sum of ``z z'``, with ``z = (1, *columns)``, grouped by the low-cardinality column ``by``."""
    terms = ["1D", *columns]
    upper_indices = np.triu_indices(len(terms))
    sums_sql = ", ".join(
        f"sum(_weight * {terms[i]} * {terms[j]})" for i, j in zip(*upper_indices)
    )
    aggregated = (
        df.withColumn("_weight", weight).groupBy(by).agg(expr(f"array({sums_sql})"))
    )
    moments = {}
    for group, values in aggregated.collect():
        moments[group] = np.zeros((len(terms), len(terms)))
        moments[group][upper_indices] = moments[group].T[upper_indices] = values
    return moments


@dataclass(frozen=True)
class RobustLinearModel:
    """A linear model for each value of the column ``by``.

    Attributes:
        prior: Prior coefficient for each feature column, which applies when there is little or no
            training data. Feature columns must be non-null.
        by: A low-cardinality string column to group by.
        coefficients: For each fitted group, the intercept followed by one coefficient per feature.
    """

    prior: Mapping[str, float]
    by: str
    coefficients: Mapping[str, np.ndarray] = field(default_factory=dict)

    def fit(
        self, examples: DataFrame, label: str, passes: int = 2
    ) -> RobustLinearModel:
        """Fit ``label`` by iteratively reweighted least squares, regularized towards the prior."""
        labelled = examples.filter(isnotnull(label))
        model = self
        for _ in range(passes):
            weight = 1 / (1 + F.pow((col(label) - model.predict()) / _TYPICAL_ERROR, 2))
            moments = compute_weighted_moments(
                labelled, [*self.prior, label], weight, self.by
            )
            coefficients = {
                group: self._solve(matrix) for group, matrix in moments.items()
            }
            model = replace(self, coefficients=coefficients)
        return model

    def predict(self, group: Column | None = None) -> Column:
        """Predict with the model for each row's group, or with the model selected by ``group`` if given."""
        weights = coalesce(
            map_lookup(
                col(self.by) if group is None else group,
                self.coefficients,
                "array<double>",
            ),
            constant_array(self._prior_vector(), "double"),
        )
        return sum(
            (weights[i] * col(name) for i, name in enumerate(self.prior, 1)), weights[0]
        )

    def _prior_vector(self) -> np.ndarray:
        return np.array([0.0, *self.prior.values()])

    def _solve(self, moments: np.ndarray) -> np.ndarray:
        prior = self._prior_vector()
        solution = np.linalg.solve(
            moments[:-1, :-1] + np.eye(len(prior)), moments[:-1, -1] + prior
        )
        # Round for reproducibility: the last digits depend on the order in which partial sums are merged.
        return solution.round(6)
