"""Tests that compare the exact per-sector algorithms and the sketches with brute-force reference results."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from fractions import Fraction
from statistics import mean, median

import pytest

from sectorwatch import SectorAnalysis
from sectorwatch.models import queries as models
from sectorwatch.models.level_shifts import sector_level_shifts, find_segment_bounds
from sectorwatch.tuning.fault_free import compute_fault_free_baselines
from tests.network import generate_messy_lines
from tests.support import (
    assert_same_rows,
    landed,
    collect_rows,
    series,
    run_sql_statement,
)


def grouped(rows, *keys):
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row["year_week"]):
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def round2(value):
    return round(value * 100) / 100


@pytest.fixture(scope="module")
def totals(messy_dir):
    return run_sql_statement(messy_dir, "sector_week_totals")


@pytest.fixture(scope="module")
def sample_cells(sample_dir):
    return run_sql_statement(sample_dir, "cell_weeks")


def test_fault_free_baselines_match_iterative_reference(spark):
    def compute_baseline(weeks):
        return round2(
            median(
                week["volume_sum"] for week in weeks for _ in range(week["cell_rows"])
            )
        )

    edge_cases = series("STEEP", [3**power for power in range(16)]) + series(
        "TINY", [0, 0.01, 0.01, -5]
    )
    analysis = SectorAnalysis(landed(spark, generate_messy_lines() + edge_cases))
    expected = []
    for (tech, key), weeks in grouped(
        analysis.totals.collect(), "tech", "sector_key"
    ).items():
        history = baseline_weeks = [
            week for week in weeks if week["year_week"] < analysis.latest_weeks[tech]
        ]
        if not history:
            continue
        iterations = 0
        while (baseline := compute_baseline(baseline_weeks)) > 0:
            healthy_weeks = [
                week
                for week in baseline_weeks
                if round2(week["volume_sum"] / baseline - 1) > -0.6
            ]
            if healthy_weeks == baseline_weeks:
                break
            baseline_weeks, iterations = healthy_weeks, iterations + 1
        delta = (
            round2(weeks[-1]["volume_sum"] / baseline - 1)
            if baseline and weeks != history
            else None
        )
        counts = (len(baseline_weeks), len(history) - len(baseline_weeks), iterations)
        expected.append(
            (tech, key, compute_baseline(history), baseline, *counts, delta)
        )

    assert max(row[-2] for row in expected) >= 4
    assert_same_rows(collect_rows(compute_fault_free_baselines(analysis)), expected)


def segments_by_brute_force(values):
    def squared_error(segment):
        segment_mean = sum(segment) / len(segment)
        return sum((value - segment_mean) ** 2 for value in segment)

    splits = [
        (squared_error(values[:split]) + squared_error(values[split:]), split)
        for split in range(3, len(values) - 2)
    ]
    if splits:
        min_error, split = min(splits)
        low, high = sorted((mean(values[:split]), mean(values[split:])))
        if (
            min_error <= squared_error(values) * Fraction(7, 10)
            and high > 0
            and high >= low * Fraction(8, 5)
        ):
            return segments_by_brute_force(values[:split]) + segments_by_brute_force(
                values[split:]
            )
    return [values]


def test_segment_bounds_are_exact_for_ties_thresholds_and_large_values():
    rng = random.Random(6)
    for _ in range(400):
        scale, choices = rng.choice([1, 10**30]), rng.choice(
            [(5, 8), (0, 1), (-4, 0, 5, 8, 9), (7,)]
        )
        values = [
            rng.choice(choices) * scale
            for _ in range(rng.randint(1, 5))
            for _ in range(3)
        ]
        bounds = find_segment_bounds(values)
        expected = segments_by_brute_force([Fraction(value) for value in values])
        assert [values[start:end] for start, end in zip(bounds, bounds[1:])] == expected


def test_level_shifts_match_recursive_reference(spark, messy_dir, totals):
    expected = []
    for sector, weeks in grouped(totals, "tech", "sector_key").items():
        segments = segments_by_brute_force(
            [Fraction(str(week["volume_sum"])) for week in weeks]
        )
        for segment_no, segment in enumerate(segments, 1):
            segment_weeks, weeks = weeks[: len(segment)], weeks[len(segment) :]
            expected.append(
                (
                    *sector,
                    segment_no,
                    segment_weeks[0]["year_week"],
                    segment_weeks[-1]["year_week"],
                    len(segment_weeks),
                    float(mean(segment)),
                )
            )
    assert_same_rows(
        collect_rows(models.sector_level_shifts(spark, messy_dir)), expected
    )


def test_level_shifts_handle_volume_overflow(spark):
    totals = SectorAnalysis(
        landed(spark, series("N1", [1, 1, 1, 1.7e308, 9, 9]))
    ).totals
    assert collect_rows(sector_level_shifts(totals), "weeks") == [(6,)]


def test_sector_and_week_effects_match_median_polish_reference(
    spark, messy_dir, totals
):
    rows = [row | {"week_effect": 0.0} for row in totals if row["volume_sum"] > 0]
    for _ in range(10):
        for effect, other_effect, key in (
            ("sector_effect", "week_effect", "sector_key"),
            ("week_effect", "sector_effect", "year_week"),
        ):
            for group in grouped(rows, "tech", key).values():
                median_residual = median(
                    math.log(row["volume_sum"]) - row[other_effect] for row in group
                )
                for row in group:
                    row[effect] = median_residual
    expected = []
    for row in rows:
        volume = row["volume_sum"]
        level = math.exp(row["sector_effect"])
        factor = math.exp(row["week_effect"])
        expected.append(
            (
                row["tech"],
                row["sector_key"],
                row["year_week"],
                volume,
                level,
                factor,
                volume / level / factor,
            )
        )
    assert_same_rows(
        collect_rows(models.sector_and_week_effects(spark, messy_dir)), expected
    )
