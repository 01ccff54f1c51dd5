"""Approximate nearest neighbour search by inner product, using an LSH Forest.

Implements the LSH Forest of Bawa, Condie and Ganesan (2005) over random-hyperplane hashes. Vectors are
hash-partitioned by id into shards of bounded size, so duplicate vectors do not cause task skew. Each shard
builds a forest and processes the queries in blocks, and the top results from all shards are merged.

The number of index entries a search must visit (its *effort*) depends on the data, so it is calibrated first:
a sample of the queries is searched by brute force, and the effort that reaches the target recall is chosen.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from sectorwatch.llm.shipping import ship_package
from sectorwatch.session import materialize

HASH_BITS = 64
# Bitmasks for the suffix that remains after a prefix of 0, 1, ... 64 bits.
_SUFFIX_MASKS = np.array(
    [(1 << (HASH_BITS - depth)) - 1 for depth in range(HASH_BITS + 1)], np.uint64
)
_CHUNK_ROWS = 512
_RESULT_SCHEMA = "query_id bigint, vec_id bigint, score double, effort bigint"


@dataclass(frozen=True)
class ForestSettings:
    """LSH Forest settings: the number of ``trees`` and the target ``recall`` on ``sample_queries`` queries.

    A task holds about ``shard_rows`` vectors and ``block_rows`` queries.
    """

    trees: int = 96
    recall: float = 0.97
    sample_queries: int = 256
    shard_rows: int = 8192
    block_rows: int = 32768
    seed: int = 0


class PrefixForest:
    """LSH Forest index for one shard. Each tree is stored as a sorted array of vector hashes."""

    def __init__(self, vectors: np.ndarray, settings: ForestSettings) -> None:
        shape = (vectors.shape[1] + 1, settings.trees * HASH_BITS)
        self._planes = np.random.default_rng(settings.seed).standard_normal(
            shape, np.float32
        )
        # Add a coordinate that gives all vectors the same norm, so ranking by angle matches ranking by inner product.
        scaled = vectors / np.abs(vectors).max()
        squared_norms = np.einsum("ij,ij->i", scaled, scaled)
        hashes = self._hash(scaled, np.sqrt(squared_norms.max() - squared_norms))
        self._rows = np.argsort(hashes, axis=1)
        self._strings = np.take_along_axis(hashes, self._rows, axis=1)
        self._strings_by_row = hashes

    def hash_queries(self, queries: np.ndarray) -> np.ndarray:
        """Return the hashes of ``queries``, with one row per tree."""
        return self._hash(
            queries / np.abs(queries).max(axis=1, keepdims=True), np.zeros(len(queries))
        )

    def candidates(self, query_hashes: np.ndarray, effort: int) -> Iterator[np.ndarray]:
        """Yield each query's candidate rows, shortening the hash prefix until it matches ``effort`` entries.

        The search starts at the longest prefix matched in any tree. All trees then ascend synchronously,
        so no tree adds a shorter prefix match while another still has a longer one.
        """
        num_trees, num_rows = self._rows.shape
        start, end = self._below(
            query_hashes, np.full(query_hashes.shape[1], HASH_BITS)
        )
        while len(
            pending := np.flatnonzero(
                (end - start).sum(axis=0) < min(effort, num_trees * num_rows)
            )
        ):
            depth = self._longest_match_outside(
                query_hashes[:, pending], start[:, pending], end[:, pending]
            )
            start[:, pending], end[:, pending] = self._below(
                query_hashes[:, pending], depth
            )
        for offsets, counts in zip(
            start.T + num_rows * np.arange(num_trees), (end - start).T
        ):
            entries = np.repeat(
                offsets - np.cumsum(counts) + counts, counts
            ) + np.arange(counts.sum())
            seen = np.zeros(num_rows, bool)
            seen[self._rows.take(entries)] = True
            yield np.flatnonzero(seen)

    def effort_to_reach(self, query_hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the minimum effort each query needs to retrieve its corresponding entry in ``rows``."""
        depth = _common_prefix_length(query_hashes, self._strings_by_row[:, rows]).max(
            axis=0
        )
        start, end = self._below(query_hashes, np.minimum(depth + 1, HASH_BITS))
        return np.where(depth == HASH_BITS, 0, (end - start).sum(axis=0)) + 1

    def _hash(self, vectors: np.ndarray, extra_coordinate: np.ndarray) -> np.ndarray:
        augmented = np.c_[vectors, extra_coordinate].astype(np.float32)
        chunks = np.split(augmented, range(_CHUNK_ROWS, len(augmented), _CHUNK_ROWS))
        bits = np.concatenate(
            [np.packbits(chunk @ self._planes > 0, axis=1) for chunk in chunks]
        )
        return np.ascontiguousarray(bits.view(">u8").T, np.uint64)

    def _longest_match_outside(
        self, query_hashes: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> np.ndarray:
        """Return each query's longest prefix match outside the visited ranges. Only adjacent entries need checking."""
        depths = []
        for adjacent in (start - 1, end):
            clipped = np.clip(adjacent, 0, self._strings.shape[1] - 1)
            depths.append(
                _common_prefix_length(
                    query_hashes, np.take_along_axis(self._strings, clipped, 1)
                )
                * (clipped == adjacent)
            )
        return np.max(depths, axis=(0, 1))

    def _below(
        self, query_hashes: np.ndarray, depth: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index range in each tree of the entries that share a ``depth``-bit prefix with each query."""
        mask = _SUFFIX_MASKS[depth]
        start = [
            np.searchsorted(tree, hashes & ~mask)
            for tree, hashes in zip(self._strings, query_hashes)
        ]
        end = [
            np.searchsorted(tree, hashes | mask, "right")
            for tree, hashes in zip(self._strings, query_hashes)
        ]
        return np.array(start), np.array(end)


def search_neighbours(
    vectors_df: DataFrame,
    queries_df: DataFrame,
    k: int,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Find the approximate ``k`` nearest vectors for each query. Both inputs need ``vec_id`` and ``embedding``.

    The result has ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``, the inner product in double
    precision. Ties are broken by the smaller ``vec_id``, and a query never matches its own id. If there are
    ``k`` candidates or fewer, all of them are returned.

    Rows are excluded if their id or vector is null, or the vector is all zeros, has a null or non-finite
    component, or does not have the most common dimension. Duplicate ids keep the lexicographically smallest
    vector. Other columns are dropped, and empty input returns an empty DataFrame.
    """
    ship_package(vectors_df.sparkSession)
    vectors_df = materialize(_filter_valid_vectors(vectors_df))
    dimension_counts_df = vectors_df.groupBy(size("embedding").alias("length")).count()
    dimension, num_rows = dimension_counts_df.orderBy(
        desc("count"), "length"
    ).first() or (0, 0)
    matches_dimension = size("embedding") == dimension
    queries_df = materialize(
        _filter_valid_vectors(queries_df).filter(matches_dimension)
    )
    search = _ShardedSearch(vectors_df.filter(matches_dimension), num_rows, k, settings)

    sample_df = queries_df.orderBy(
        xxhash64("vec_id", lit(settings.seed)), "vec_id"
    ).limit(settings.sample_queries)
    required_efforts = [
        row.effort
        for row in search.exactly(materialize(sample_df)).select("effort").collect()
    ]
    calibrated_effort = np.quantile(
        required_efforts or [0], settings.recall, method="higher"
    )
    # The lower bound visits enough entries per shard to find k distinct vectors besides the query itself.
    effort = max(
        int(calibrated_effort), math.ceil((k + 1) / search.shards) * settings.trees
    )
    return search.by_forest(queries_df, effort).select(
        "query_id", "rank", "vec_id", "score"
    )


@dataclass(frozen=True)
class _ShardedSearch:
    vectors: DataFrame
    rows: int
    k: int
    settings: ForestSettings

    @property
    def shards(self) -> int:
        return max(math.ceil(self.rows / self.settings.shard_rows), 1)

    def exactly(self, queries_df: DataFrame) -> DataFrame:
        """Return the exact neighbours by brute force, each with the effort the forest needs to retrieve it."""
        return self._run(
            queries_df,
            lambda forest, hashes, num_rows: [np.arange(num_rows)] * hashes.shape[1],
        )

    def by_forest(self, queries_df: DataFrame, effort: int) -> DataFrame:
        """Return the top ``k`` candidates across all shards' forests for the given ``effort``."""
        return self._run(
            queries_df,
            lambda forest, hashes, num_rows: forest.candidates(hashes, effort),
            effort,
        )

    def _run(
        self, queries_df: DataFrame, get_candidates: Callable, effort: int | None = None
    ) -> DataFrame:
        k, settings = self.k, self.settings

        def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
            if not shard.num_rows or not block.num_rows:
                return _build_result_table([], [], [], [])
            (ids, vectors), (query_ids, query_vectors) = _to_numpy_arrays(
                shard
            ), _to_numpy_arrays(block)
            forest = PrefixForest(vectors, settings)
            scorer = _Scorer(vectors, k)
            hashes = forest.hash_queries(query_vectors)
            top_k = [
                scorer.best(rows[ids[rows] != query_id], query)
                for query_id, query, rows in zip(
                    query_ids, query_vectors, get_candidates(forest, hashes, len(ids))
                )
            ]
            query_indices = np.repeat(
                np.arange(len(top_k)), [len(rows) for rows, _ in top_k]
            )
            rows, scores = map(np.concatenate, zip(*top_k))
            efforts = (
                np.full(len(rows), effort)
                if effort
                else forest.effort_to_reach(hashes[:, query_indices], rows)
            )
            return _build_result_table(
                query_ids[query_indices], ids[rows], scores, efforts
            )

        num_blocks = max(math.ceil(queries_df.count() / settings.block_rows), 1)
        # Each (shard, block) group is small but compute-heavy, so fix the partition count to stop Spark coalescing them.
        num_partitions = min(
            4 * self.shards * num_blocks,
            16 * queries_df.sparkSession.sparkContext.defaultParallelism,
        )
        grouped_vectors, grouped_queries = (
            df.repartition(num_partitions, "shard", "block").groupBy("shard", "block")
            for df in (
                _partition_and_replicate(
                    self.vectors, "shard", self.shards, "block", num_blocks
                ),
                _partition_and_replicate(
                    queries_df, "block", num_blocks, "shard", self.shards
                ),
            )
        )
        rank = row_number().over(
            Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        )
        results_df = grouped_vectors.cogroup(grouped_queries).applyInArrow(
            search_shard, _RESULT_SCHEMA
        )
        return results_df.withColumn("rank", rank).filter(col("rank") <= k)


def _filter_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    typed_df = vectors_df.select(
        col("vec_id").cast("bigint"), col("embedding").cast("array<double>")
    )
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    valid_df = typed_df.filter(
        col("vec_id").isNotNull()
        & is_finite
        & exists("embedding", lambda value: value != 0)
    )
    return valid_df.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def _partition_and_replicate(
    df: DataFrame,
    bucket_col: str,
    num_buckets: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    """Hash each row's id into ``bucket_col``, and replicate the row for every value of ``replica_col``."""
    return df.select(
        "vec_id",
        "embedding",
        pmod(xxhash64("vec_id"), lit(num_buckets)).cast("int").alias(bucket_col),
        explode(sequence(lit(0), lit(num_replicas - 1))).alias(replica_col),
    )


def _to_numpy_arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    table = table.sort_by("vec_id")
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    return table["vec_id"].to_numpy(), values.reshape(table.num_rows, -1)


class _Scorer:
    """Ranks candidates exactly, after a float32 pass prunes those that miss the top k by more than rounding error."""

    def __init__(self, vectors: np.ndarray, k: int) -> None:
        self.vectors, self.k = vectors, k
        self.rough = (vectors / np.abs(vectors).max()).astype(np.float32)
        self.gathered = np.empty_like(self.rough)
        self.rounding = (vectors.shape[1] + 2) * np.finfo(np.float32).eps

    def best(
        self, rows: np.ndarray, query: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` rows and their scores. ``rows`` must be sorted in ascending order."""
        if len(rows) > self.k:
            scaled_query = (query / np.abs(query).max()).astype(np.float32)
            approx_scores = (
                self.rough.take(
                    rows, axis=0, out=self.gathered[: len(rows)], mode="clip"
                )
                @ scaled_query
            )
            rows = rows[
                approx_scores
                >= np.partition(approx_scores, -self.k)[-self.k]
                - 2 * self.rounding * np.abs(scaled_query).sum()
            ]
        # Unlike a matrix product, cumsum adds every row from left to right, so identical vectors tie exactly.
        scores = np.cumsum(self.vectors[rows] * query, axis=1)[:, -1]
        order = np.argsort(-scores, kind="stable")[: self.k]
        return rows[order], scores[order]


def _build_result_table(*columns: np.ndarray | list) -> pa.Table:
    column_types = {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "effort": pa.int64(),
    }
    return pa.table(list(columns), pa.schema(column_types))


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return HASH_BITS - np.searchsorted(_SUFFIX_MASKS[::-1], left ^ right)
