"""Tests for the ML models: accuracy on held-out data and absence of data leakage."""

from __future__ import annotations

import random
from statistics import median

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr

from sectorwatch import SectorAnalysis
from sectorwatch.models import queries as models
from sectorwatch.models.anomalies import score_sector_anomalies
from sectorwatch.models.faults import predict_fault_probability
from sectorwatch.models.fitting import RobustLinearModel
from sectorwatch.models.forecast import sector_volume_forecast
from sectorwatch.models.imputation import (
    find_missing_volume_alerts,
    impute_missing_volumes,
)
from sectorwatch.sources.tables import read_cell_reports, read_inspections
from tests.network import generate_messy_lines
from tests.support import (
    INSPECTIONS_SCHEMA,
    assert_same_rows,
    landed,
    line,
    collect_rows,
    series,
    run_sql_statement,
    week_label,
)


def median_relative_error(estimates: pd.Series, actual: pd.Series) -> float:
    return (estimates / actual - 1).abs().median()


def test_regression_is_robust_to_outliers(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=2000)
    y = (
        0.1
        + 0.8 * x
        + rng.normal(scale=0.05, size=2000)
        + np.where(rng.random(2000) < 0.2, -8, 0)
    )
    train_df = spark.createDataFrame(pa.table({"group": ["a"] * 2000, "x": x, "y": y}))
    model = RobustLinearModel({"x": 0.5}, by="group").fit(train_df, "y", passes=3)
    assert model.coefficients["a"] == pytest.approx([0.1, 0.8], abs=0.01)


def test_forecast_outperforms_median_baseline(spark, sample_dir):
    forecast = models.sector_volume_forecast(spark, sample_dir).toPandas()
    eligible = [
        row
        for row in run_sql_statement(sample_dir, "sector_baselines")
        if row["history_weeks"] >= 8
    ]
    assert_same_rows(
        forecast[["tech", "sector_key", "year_week", "volume_baseline"]].itertuples(
            index=False
        ),
        [
            (row["tech"], row["sector_key"], row["latest_week"], row["volume_baseline"])
            for row in eligible
        ],
    )
    observed = forecast[forecast.volume_sum > 0]
    assert len(observed) >= 500
    baseline_error = median_relative_error(
        observed.volume_baseline, observed.volume_sum
    )
    assert (
        median_relative_error(observed.predicted_volume, observed.volume_sum)
        < 0.7 * baseline_error
    )


def test_forecast_has_no_leakage_from_latest_week(spark):
    def get_predictions(lines):
        forecast = sector_volume_forecast(SectorAnalysis(landed(spark, lines)))
        return sorted(collect_rows(forecast, "tech", "sector_key", "predicted_volume"))

    lines = generate_messy_lines()
    modified_lines = [
        row | {"volume": "77.777"} if row["week_label"] == "W13/2021" else row
        for row in lines
    ]
    original_predictions = get_predictions(lines)
    assert original_predictions == get_predictions(modified_lines)
    assert all(0 <= volume < float("inf") for *_, volume in original_predictions)


def test_volume_estimates_are_close_to_known_volumes(spark, sample_dir):
    imputed = models.missing_volume_estimates(spark, sample_dir).toPandas()
    named_cells = [
        row
        for row in run_sql_statement(sample_dir, "cell_week_upsert")
        if row["node"] and row["cell"]
    ]
    assert len(imputed) == len(named_cells)
    assert (
        np.isfinite(imputed.estimated_volume).all()
        and (imputed.estimated_volume >= 0).all()
    )
    assert imputed.filled_volume.equals(imputed.volume.fillna(imputed.estimated_volume))
    known = imputed[imputed.volume >= 1]
    assert median_relative_error(known.estimated_volume, known.volume) < 0.11


def test_volume_imputation_has_no_target_leakage(spark):
    def get_estimates(volume):
        lines = generate_messy_lines() + series("PROBE", [4000, 5000, volume, 6000])
        cells = SectorAnalysis(
            landed(spark, lines + series("LONE", [volume], tech="5G"))
        ).newest_cells
        is_target = (col("volume") == volume) & col("node").isin("PROBE", "LONE")
        return dict(
            collect_rows(
                impute_missing_volumes(cells).where(is_target),
                "node",
                "estimated_volume",
            )
        )

    small_input_estimates = get_estimates(5100)
    large_input_estimates = get_estimates(1e12)
    assert (
        small_input_estimates == large_input_estimates
        and len(small_input_estimates) == 2
    )


def test_alerts_with_missing_volume_are_rechecked_after_imputation(spark):
    latest_fields = {"week_label": week_label(3), "volume": "NA"}
    lines = [
        *series("BLANK", [100] * 3),
        line(node="BLANK", cell="BLANKA", **latest_fields),
    ]
    lines += [
        *series("REAL", [100] * 3),
        line(node="REAL", cell="REALA", traffic="1", **latest_fields),
    ]
    lines += series("COMPLETE", [100, 100, 100, 1])
    alerts = find_missing_volume_alerts(SectorAnalysis(landed(spark, lines)))
    assert_same_rows(
        collect_rows(alerts, "sector_key", "missing_cells", "filled_delta", "holds"),
        [("BLANK1", 1, 0.0, False), ("REAL1", 1, -0.9, True)],
    )


def test_clusters_have_low_inertia_and_correct_centroid_distances(spark, sample_dir):
    totals = pd.DataFrame(run_sql_statement(sample_dir, "sector_week_totals"))
    volumes = totals.pivot(
        index=["tech", "sector_key"], columns="year_week", values="volume_sum"
    )
    volumes = volumes[(volumes.count(axis=1) >= 8) & (volumes.median(axis=1) > 0)]
    profiles = volumes.div(volumes.median(axis=1), axis=0).clip(0, 3).fillna(1)

    clustered = models.sector_profile_clusters(spark, sample_dir).toPandas()
    clustered = clustered.set_index(["tech", "sector_key"]).sort_index()
    assert clustered.weeks.equals(volumes.count(axis=1))
    assert set(clustered.cluster) == set(range(6))
    centroids = profiles.groupby(clustered.cluster).mean().to_numpy()
    distances = np.linalg.norm(profiles.to_numpy()[:, None] - centroids, axis=2)
    assert clustered.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(clustered)), clustered.cluster]
    )
    assert (distances.argmin(axis=1) == clustered.cluster).mean() >= 0.98
    assert (clustered.distance**2).sum() <= 0.75 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


def test_faulty_sectors_rank_above_healthy_sectors_in_holdout_weeks(spark, sample_dir):
    scores = models.fault_likelihood(spark, sample_dir).toPandas()
    backtest = pd.DataFrame(run_sql_statement(sample_dir, "alert_backtest"))
    holdout = backtest[backtest.year_week.isin(sorted(set(backtest.year_week))[-6:])]
    keys = ["tech", "sector_key", "year_week", "alert"]
    assert_same_rows(
        scores[keys].itertuples(index=False), holdout[keys].itertuples(index=False)
    )
    assert scores.fault_probability.between(0, 1).all()

    inspections = pd.read_parquet(f"{sample_dir}/inspections.parquet").dropna()
    inspections = inspections.assign(
        sector_key=inspections.node + inspections.sector
    ).merge(scores)
    faulty_scores, healthy_scores = (
        inspections.fault_probability[inspections.fault_found == label].to_numpy()
        for label in (True, False)
    )
    assert min(len(faulty_scores), len(healthy_scores)) >= 50
    assert (faulty_scores[:, None] > healthy_scores).mean() >= 0.82


def test_fault_scores_have_no_leakage_from_future_reports_or_holdout_labels(
    spark, messy_dir
):
    def score_earlier_weeks(reports, inspections):
        scores = predict_fault_probability(SectorAnalysis(reports), inspections).where(
            "year_week < '2021W13'"
        )
        return {row[:3]: row.fault_probability for row in scores.collect()}

    reports = read_cell_reports(spark, messy_dir)
    inspections = read_inspections(spark, messy_dir)
    modified_reports = reports.withColumn(
        "volume", expr("if(week_label = 'W13/2021', '0', volume)")
    )
    modified_inspections = inspections.withColumn(
        "fault_found", expr("fault_found = (year_week < '2021W08')")
    )
    assert score_earlier_weeks(modified_reports, modified_inspections) == pytest.approx(
        score_earlier_weeks(reports, inspections)
    )


def test_fault_probability_is_constant_without_labels(spark):
    analysis = SectorAnalysis(
        landed(spark, series("N1", [100] * 7 + [1], availability=None))
    )
    scores = predict_fault_probability(
        analysis, spark.createDataFrame(INSPECTIONS_SCHEMA.empty_table())
    )
    assert collect_rows(scores, "fault_probability") == [(0.5,)] * 6


def test_diverging_metrics_are_more_anomalous_than_larger_correlated_change(spark):
    def make_line(node, week, volume_factor, traffic_factor):
        metrics = {
            "volume": str(round(1000 * volume_factor)),
            "traffic": str(round(500 * traffic_factor)),
        }
        return line(node=node, week_label=week_label(week), **metrics)

    rng = random.Random(8)
    demands = {
        (f"N{index}", week): rng.lognormvariate(0, 0.3)
        for index in range(30)
        for week in range(13)
    }
    lines = [
        make_line(node, week, demand, demand * rng.uniform(0.97, 1.03))
        for (node, week), demand in demands.items()
    ]
    for node, factors in (("APART", (0.7, 1.0)), ("JOINT", (0.5, 0.5))):
        lines += [make_line(node, week, 1, 1) for week in range(12)] + [
            make_line(node, 12, *factors)
        ]
    lines += series("ODD", [5, -3, 5], tech="5G", availability=None, traffic=None)

    ranked = score_sector_anomalies(SectorAnalysis(landed(spark, lines))).collect()
    scores = {row.sector_key: row.score for row in ranked}
    assert (ranked[0].position, ranked[0].sector_key, ranked[0].main_signal) == (
        1,
        "APART1",
        "volume",
    )
    assert scores["APART1"] > 2 * scores["JOINT1"] > 2 * median(scores.values())
    assert len(scores) == 33 and None not in scores.values()
