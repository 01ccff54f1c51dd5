from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import lit

from sectorwatch.llm.neighbours import ForestSettings, PrefixForest, search_neighbours

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def collect_neighbours(df) -> dict[int, list]:
    neighbours = defaultdict(list)
    for row in sorted(df.collect()):
        neighbours[row.query_id].append(row)
        assert row.rank == len(neighbours[row.query_id])
    return neighbours


def test_recall_against_brute_force_on_unnormalized_vectors(spark):
    rng = np.random.default_rng(1)
    points = rng.standard_normal((6000, 24)) * rng.uniform(0.5, 2, (6000, 1))
    vectors = spark.createDataFrame(enumerate(points.tolist()), VECTORS_SCHEMA)
    settings = ForestSettings(
        trees=32, sample_queries=60, shard_rows=2500, block_rows=200
    )
    neighbours = collect_neighbours(
        search_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), 10, settings)
    )
    hits = 0
    for query_id in range(0, 6000, 20):
        scores = points @ points[query_id]
        scores[query_id] = -math.inf
        ids = [row.vec_id for row in neighbours[query_id]]
        assert len(ids) == 10 and ids == sorted(ids, key=lambda vec_id: -scores[vec_id])
        assert [row.score for row in neighbours[query_id]] == pytest.approx(
            scores[ids], rel=1e-12
        )
        hits += len(set(ids) & set(np.argsort(-scores)[:10]))
    assert hits / 3000 >= 0.93


def test_search_prunes_candidates_and_reports_exact_minimum_effort():
    rng = np.random.default_rng(1)
    points = np.repeat(
        rng.standard_normal((200, 32)), 20, axis=0
    ) + 0.2 * rng.standard_normal((4000, 32))
    forest = PrefixForest(
        points / np.linalg.norm(points, axis=1, keepdims=True), ForestSettings(trees=16)
    )
    query_hashes = forest.hash_queries(points[:1])

    def get_candidates(effort: int) -> set[int]:
        return set(next(forest.candidates(query_hashes, effort)).tolist())

    assert set(range(20)) <= get_candidates(400) and len(get_candidates(400)) < 800
    for row_index in (5, 100, 3000):
        effort = forest.effort_to_reach(query_hashes, np.array([row_index]))[0]
        assert row_index in get_candidates(effort) and row_index not in get_candidates(
            effort - 1
        )


def test_handles_ties_invalid_rows_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (1, [2.0, 1.0]),
        (1, [2.0, 1.0]),
        (2, [-1.0, 0.0]),
        (4, [5.0, 9.0]),
    ]
    invalid_embeddings = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [*valid_rows, *enumerate(invalid_embeddings, 10), (None, [9.0, 9.0])]
    vectors = spark.createDataFrame(rows, VECTORS_SCHEMA).withColumns(
        {name: lit("x") for name in ("score", "shard")}
    )
    neighbours = collect_neighbours(search_neighbours(vectors, vectors, 20))
    assert sorted(neighbours) == [0, 1, 2, 3, 4]
    assert [(row.vec_id, row.score) for row in neighbours[0]] == [
        (4, 5),
        (1, 2),
        (3, 2),
        (2, -1),
    ]
    assert search_neighbours(vectors.limit(0), vectors, 20).count() == 0
