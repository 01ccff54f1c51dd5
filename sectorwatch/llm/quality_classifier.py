"""Document quality classifier: kernel ridge regression on text statistics, with isotonic calibration.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel with a linear model of
fixed dimension. Each partition accumulates its own normal equations, so all labelled rows are used and
only one small matrix is collected to the driver. Calibration uses leave-one-out scores, which ridge
regression gives in closed form, so it needs no holdout set.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, avg, col, stddev_pop

from sectorwatch.llm.expressions import null_to_empty
from sectorwatch.llm.shipping import ship_package
from sectorwatch.operators.joins import join_summary
from sectorwatch.session import materialize

CHARACTER_CLASSES = (
    "lower_case",
    "upper_case",
    "digits",
    "spaces",
    "sentence_marks",
    "symbols",
)
STATISTIC_NAMES = (
    *CHARACTER_CLASSES,
    "log_words",
    "log_word_bytes",
    "short_words",
    "distinct_words",
    "commonest_word",
    "log_line_words",
    "finished_lines",
    "distinct_lines",
    "compressed_size",
)

# Prevents a statistic that is nearly constant in the training data from dominating kernel distances.
MIN_STDDEV = 0.02
# Ridge scores are clipped to these limits and binned by this step before calibration.
SCORE_STEP, SCORE_LIMITS = 0.002, (-1.0, 2.0)


@dataclass(frozen=True)
class KernelSettings:
    """Model hyperparameters: the number of random ``features``, the kernel ``bandwidth`` in standard
    deviations of the statistics, and the ``ridge`` penalty."""

    features: int = 512
    bandwidth: float = 5.0
    ridge: float = 0.05
    seed: int = 0


@dataclass(frozen=True)
class FourierFeatureMap:
    """Random features whose inner products approximate a Gaussian kernel, followed by a bias term of 1."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(cls, stddevs: np.ndarray, settings: KernelSettings) -> FourierFeatureMap:
        """Sample a feature map for inputs with the given standard deviations."""
        rng = np.random.default_rng(settings.seed)
        directions = rng.standard_normal((len(stddevs), settings.features))
        phases = rng.uniform(0, 2 * np.pi, settings.features)
        return cls(directions / (settings.bandwidth * stddevs[:, None]), phases)

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        features = np.cos(statistics @ self.frequencies + self.phases) * math.sqrt(
            2 / len(self.phases)
        )
        return np.c_[features, np.ones(len(features))]


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` over Fourier ``features``, and the isotonic curve that calibrates their scores."""

    features: FourierFeatureMap
    weights: np.ndarray
    raw_scores: np.ndarray
    probabilities: np.ndarray

    def score(self, statistics: Column) -> Column:
        """Return the probability that a document is high quality, given its ``compute_text_statistics`` output."""

        @arrow_udf("double")
        def predict_probability(rows: pa.Array) -> pa.Array:
            ridge_scores = self.features(_to_matrix(rows)) @ self.weights
            return pa.array(
                np.interp(ridge_scores, self.raw_scores, self.probabilities)
            )

        return predict_probability(statistics)


def score_documents(
    docs: DataFrame, labels: DataFrame, settings: KernelSettings = KernelSettings()
) -> DataFrame:
    """Train on ``labels`` (``doc_id``, ``label``) and return ``doc_id`` and ``score`` for every row of ``docs``.

    The score is between 0 and 1 and depends only on the text. Null text is treated as empty, and long
    text is never truncated. Labels other than 0 and 1, or with a null id, are ignored; multiple labels
    for one id are averaged. Duplicate rows are each scored and used in training. With no labels, every
    score is 0.5. Other columns are dropped, and empty input gives empty output.
    """
    ship_package(docs.sparkSession)
    statistics_df = materialize(
        docs.select("doc_id", compute_text_statistics(col("text")).alias("statistics"))
    )
    valid_labels_df = labels.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
    doc_labels_df = valid_labels_df.groupBy("doc_id").agg(avg("label").alias("label"))
    model = fit_quality_model(
        join_summary(statistics_df, doc_labels_df, ["doc_id"], "inner"), settings
    )
    return statistics_df.select("doc_id", model.score(col("statistics")).alias("score"))


def compute_text_statistics(text: Column) -> Column:
    """Return a text's statistics as an array in ``STATISTIC_NAMES`` order. All but the logarithms are ratios."""

    @arrow_udf("array<double>")
    def compute_batch_statistics(texts: pa.Array) -> pa.Array:
        compressor = zstandard.ZstdCompressor(level=1)
        return pa.array(
            [_compute_statistics(text.as_py(), compressor) for text in texts],
            pa.list_(pa.float64()),
        )

    return compute_batch_statistics(null_to_empty(text))


def fit_quality_model(
    examples: DataFrame, settings: KernelSettings = KernelSettings()
) -> QualityModel:
    """Fit the model to all ``examples``, which have ``statistics`` and a ``label`` between 0 and 1."""
    ship_package(examples.sparkSession)
    examples = materialize(examples.select("statistics", col("label").cast("double")))
    stddevs = examples.agg(
        *(stddev_pop(col("statistics")[i]) for i in range(len(STATISTIC_NAMES)))
    ).first()
    feature_map = FourierFeatureMap.draw(
        np.array([max(stddev or 0, MIN_STDDEV) for stddev in stddevs]), settings
    )
    equations = _compute_normal_equations(examples, feature_map)
    # Avoid LU decomposition: the multithreaded OpenBLAS implementation can hang in a process that has forked.
    eigenvalues, eigenvectors = np.linalg.eigh(equations[:, :-1])
    inverse = (eigenvectors / (eigenvalues + settings.ridge)) @ eigenvectors.T
    weights = inverse @ equations[:, -1]

    @arrow_udf("double")
    def compute_leave_one_out_score(statistics: pa.Array, label: pa.Array) -> pa.Array:
        features = feature_map(_to_matrix(statistics))
        leverage = np.einsum("ij,ij->i", features @ inverse, features)
        score = (features @ weights - leverage * label.to_numpy()) / (1 - leverage)
        return pa.array(
            np.rint(np.clip(score, *SCORE_LIMITS) / SCORE_STEP) * SCORE_STEP
        )

    binned_scores_df = examples.select(
        compute_leave_one_out_score("statistics", "label").alias("score"), "label"
    )
    score_bins = (
        binned_scores_df.groupBy("score").agg(F.count("*"), F.sum("label")).collect()
    )
    return QualityModel(feature_map, weights, *fit_isotonic_curve(score_bins))


def fit_isotonic_curve(
    score_bins: Iterable[tuple[float, float, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a non-decreasing curve to (score, count, positives) bins by pooling adjacent violators.

    Return the mean score and positive rate of each pool.
    """
    pools: list[np.ndarray] = []
    for score, count, positives in sorted(score_bins):
        pool = np.array([score * count, count, positives], float)
        while pools and pools[-1][2] * pool[1] > pool[2] * pools[-1][1]:
            pool += pools.pop()
        pools.append(pool)
    score_sums, counts, positive_counts = np.array(pools or [(0.0, 1.0, 0.5)]).T
    return score_sums / counts, positive_counts / counts


def _compute_normal_equations(
    examples: DataFrame, feature_map: FourierFeatureMap
) -> np.ndarray:
    """Return the augmented matrix ``[X^T X | X^T y]`` for features ``X`` and labels ``y``."""
    width = len(feature_map.phases) + 1
    schema = "equation bigint, sums array<double>"

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((width, width + 1))
        for batch in batches:
            features = feature_map(_to_matrix(batch["statistics"]))
            sums += features.T @ np.c_[features, batch["label"].to_numpy()]
        yield pa.record_batch({"equation": np.arange(width), "sums": list(sums)})

    def merge_partial_sums(partial_sums: pa.Table) -> pa.Table:
        sums = _to_matrix(partial_sums["sums"].combine_chunks(), width + 1).sum(axis=0)
        return pa.table({"equation": partial_sums["equation"][:1], "sums": [sums]})

    # Coalesce to at most one partition per core to bound the number of partial sums per equation.
    num_cores = examples.sparkSession.sparkContext.defaultParallelism
    partial_sums_df = examples.coalesce(num_cores).mapInArrow(
        aggregate_partition, schema
    )
    equations = np.zeros((width, width + 1))
    for equation_index, sums in (
        partial_sums_df.groupBy("equation")
        .applyInArrow(merge_partial_sums, schema)
        .collect()
    ):
        equations[equation_index] = sums
    return equations


def _to_matrix(rows: pa.ListArray, width: int = len(STATISTIC_NAMES)) -> np.ndarray:
    return rows.flatten().to_numpy().reshape(-1, width)


def _compute_statistics(text: str, compressor: zstandard.ZstdCompressor) -> list[float]:
    encoded = text.encode()
    words = encoded.split()
    if not words:
        return [0.0] * len(STATISTIC_NAMES)
    char_classes = _build_character_class_table().take(
        np.frombuffer(text.encode("utf-32-le"), "<u4"), mode="clip"
    )
    word_lengths = np.fromiter(map(len, words), np.int64, len(words))
    word_counts = Counter(words)
    lines = [line for line in map(bytes.strip, encoded.split(b"\n")) if line]
    return [
        *(
            np.bincount(char_classes, minlength=len(CHARACTER_CLASSES)) / len(text)
        ).tolist(),
        math.log(len(words)),
        math.log(word_lengths.mean()),
        np.count_nonzero((word_lengths > 1) & (word_lengths <= 3)) / len(words),
        len(word_counts) / len(words),
        (max(word_counts.values()) - 1) / len(words),
        math.log(len(words) / len(lines)),
        sum(line.endswith((b".", b"!", b"?", b'"')) for line in lines) / len(lines),
        len(set(lines)) / len(lines),
        min(len(compressor.compress(encoded)) / len(encoded), 1.0),
    ]


@cache
def _build_character_class_table() -> np.ndarray:
    """Build a lookup table of character classes for the Basic Multilingual Plane.

    Higher code points are clipped to the last entry, so they count as symbols.
    """

    def classify_character(character: str) -> str:
        if unicodedata.category(character)[0] in "LM":
            return "upper_case" if character.isupper() else "lower_case"
        if character.isdigit():
            return "digits"
        if character.isspace():
            return "spaces"
        return "sentence_marks" if character in ".,;:'\"-。、，" else "symbols"

    return np.array(
        [
            CHARACTER_CLASSES.index(classify_character(chr(code_point)))
            for code_point in range(0x10000)
        ],
        np.uint8,
    )
