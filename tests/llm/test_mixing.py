from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from sectorwatch.llm.mixing import plan_mixture
from tests.llm.corpus import assert_no_python_udfs, documents


def water_filling(sizes: dict, weights: dict, max_epochs: float = 3) -> dict:
    targets, budget = {}, sum(sizes.values())
    while remaining := [source for source in sizes if source not in targets]:
        level = (budget - sum(targets.values())) / sum(
            weights[source] for source in remaining
        )
        capped = [
            source
            for source in remaining
            if level * weights[source] > max_epochs * sizes[source]
        ]
        targets |= {
            source: max_epochs * sizes[source] if capped else level * weights[source]
            for source in capped or remaining
        }
    return targets


@pytest.fixture(scope="module")
def skewed(spark):
    """Build a skewed corpus where redistributing the small sources' excess budget pushes others over the epoch cap."""
    rng = random.Random(1)
    counts = {"B": 2, "a": 120, "b": 1500, "é": 170, "\uffff": 0, "😀": 300, None: 3}
    rows = [
        {"source": name, "text": "w " * rng.randint(1, 40)}
        for name, n in counts.items()
        for _ in range(n)
    ]
    rows += [
        {"source": "\uffff", "text": None},
        {"source": "a", "text": ""},
        {"source": "b", "text": "w " * 3000},
    ]
    docs = documents(spark, rows)
    return docs, plan_mixture(docs, (5, 2, 1)), dict(zip(counts, (5, 2, 1) * 3))


def test_allocation_meets_water_filling_targets_within_half_a_document(skewed):
    _, mixture, weights = skewed
    assert_no_python_udfs(mixture.allocation())
    rows = mixture.allocation().collect()
    sizes = {
        source: sum(row.size for row in rows if row.source == source)
        for source in weights
    }
    targets = water_filling(sizes, weights)
    assert sum(targets[source] == 3 * sizes[source] for source in sizes) == 5
    for source, target in targets.items():
        source_rows = [row for row in rows if row.source == source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        copies = [row.copies for row in source_rows]
        assert max(copies) <= min(3, min(copies) + 1)


def test_mixture_matches_allocation_regardless_of_partitioning(skewed):
    docs, mixture, _ = skewed
    allocated = Counter(
        {row.doc_id: row.copies for row in mixture.allocation().collect()}
    )
    repartitioned = docs.repartition(5).withColumns(
        {name: lit("own") for name in ("size", "draw", "row", "passes")}
    )
    mixed = plan_mixture(repartitioned, (5, 2, 1)).apply(repartitioned)
    assert mixed.columns == repartitioned.columns
    assert (
        Counter(row.doc_id for row in mixed.filter("draw = 'own'").collect())
        == allocated
    )
    assert (
        Counter(
            row.doc_id
            for row in plan_mixture(docs, (5, 2, 1), seed=1).apply(docs).collect()
        )
        != allocated
    )


def test_handles_named_weights_edge_case_rows_and_budget_above_epoch_caps(spark):
    duplicate = {"doc_id": 7, "source": "a", "text": "one two"}
    rows = [
        duplicate,
        duplicate,
        {"doc_id": None, "source": None, "text": "one"},
        {"source": "other", "text": "one"},
    ]
    mixture = plan_mixture(
        documents(spark, rows), {"a": 1, None: 1}, max_epochs=2, budget_share=10
    )
    allocated = Counter(
        (row.source, row.copies) for row in mixture.allocation().collect()
    )
    assert allocated == {("a", 2): 2, (None, 2): 1, ("other", 0): 1}


def test_handles_empty_input_and_rejects_negative_weights(spark):
    empty_docs = documents(spark, [])
    assert plan_mixture(empty_docs, (1,)).apply(empty_docs).count() == 0
    with pytest.raises(ValueError):
        plan_mixture(empty_docs, (1, -1))
