from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from sectorwatch.llm.quality_classifier import (
    STATISTIC_NAMES,
    FourierFeatureMap,
    KernelSettings,
    fit_quality_model,
    fit_isotonic_curve,
    score_documents,
)
from sectorwatch.llm.queries import quality_scores, read_table
from tests.llm.corpus import collect_by_id, documents, generate_text

LABELS_SCHEMA = "doc_id long, label int"
SMALL_KERNEL_SETTINGS = KernelSettings(features=64)


def test_predicts_held_out_labels_without_leakage(spark, sample_dir, tmp_path):
    scores = collect_by_id(quality_scores(spark, sample_dir))
    assert all(
        row.held_out == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in scores.items()
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
        for row in scores.values()
    )
    labels = read_table(spark, sample_dir, "labels")
    for quality in (0, 1):
        class_rows = [
            scores[row.doc_id]
            for row in labels.filter(col("quality") == quality).collect()
        ]
        assert (
            np.mean([row.predicted == quality for row in class_rows if row.held_out])
            >= 0.9
        )

    is_held_out = col("doc_id").isin(
        [doc_id for doc_id, row in scores.items() if row.held_out]
    )
    flipped = labels.withColumn(
        "quality", when(is_held_out, 1 - col("quality")).otherwise(col("quality"))
    )
    flipped.write.parquet(str(tmp_path / "labels.parquet"))
    texts = read_table(spark, sample_dir, "documents").select("doc_id", "text")
    texts.write.parquet(str(tmp_path / "documents.parquet"))
    rescored = collect_by_id(quality_scores(spark, str(tmp_path)))
    assert [rescored[doc_id].score for doc_id in scores] == pytest.approx(
        [row.score for row in scores.values()], abs=1e-6
    )


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(1).standard_normal((20, 4))
    features = FourierFeatureMap.draw(
        np.ones(4), KernelSettings(features=20_000, bandwidth=2)
    )(points)[:, :-1]
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 8)
    assert np.abs(features @ features.T - kernel).max() < 0.03


def test_distributed_normal_equations_match_local_ridge_solution(spark):
    points = np.random.default_rng(1).standard_normal((300, len(STATISTIC_NAMES)))
    labels = (np.abs(points[:, 0]) > 0.7).astype(float)
    examples = spark.createDataFrame(
        zip(points.tolist(), labels.tolist()), "statistics array<double>, label double"
    )
    model = fit_quality_model(examples.repartition(5), SMALL_KERNEL_SETTINGS)
    design_matrix = np.vstack(
        [model.features(points), np.sqrt(SMALL_KERNEL_SETTINGS.ridge) * np.eye(65)]
    )
    assert model.weights == pytest.approx(
        np.linalg.lstsq(design_matrix, np.r_[labels, np.zeros(65)])[0], abs=1e-8
    )


def test_isotonic_calibration_pools_adjacent_violators():
    scores, positive_rates = fit_isotonic_curve(
        [(3.0, 2, 2), (0.0, 4, 0), (1.0, 1, 1), (2.0, 3, 0)]
    )
    assert (scores.tolist(), positive_rates.tolist()) == ([0, 1.75, 3], [0, 0.25, 1])


def test_handles_edge_case_rows_and_invalid_labels(spark):
    # Synthetic low-quality examples: ordinary words in uppercase with exclamation marks.
    texts = [
        (
            generate_text(seed)
            if seed % 2
            else generate_text(seed).upper().replace(" ", "!! ")
        )
        for seed in range(30)
    ]
    duplicate = {"doc_id": 99, "text": generate_text(99)}
    edge_cases = [
        None,
        "",
        generate_text(40, 50_000),
        "😀" * 50,
        duplicate,
        duplicate,
        {"doc_id": None, "text": texts[0]},
    ]
    docs = documents(spark, texts + edge_cases).withColumns(
        {name: lit("x") for name in ("score", "label", "statistics")}
    )
    labels = [(seed, seed % 2) for seed in range(30)] + [
        (1, 1),
        (None, 1),
        (2, None),
        (4, 7),
        (500, 0),
    ]
    rows = score_documents(
        docs, spark.createDataFrame(labels, LABELS_SCHEMA), SMALL_KERNEL_SETTINGS
    ).collect()
    assert len(rows) == 37 and all(0 <= row.score <= 1 for row in rows)
    assert [row.score > 0.5 for row in rows if row.doc_id == 99] == [True, True]
    assert [row.score < 0.5 for row in rows if row.doc_id is None] == [True]


def test_handles_empty_labels_and_empty_corpus(spark):
    empty_labels = spark.createDataFrame([], LABELS_SCHEMA)
    assert (
        score_documents(
            documents(spark, [generate_text(1)]), empty_labels, SMALL_KERNEL_SETTINGS
        )
        .first()
        .score
        == 0.5
    )
    assert (
        score_documents(
            documents(spark, []), empty_labels, SMALL_KERNEL_SETTINGS
        ).count()
        == 0
    )
