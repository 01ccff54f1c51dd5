"""Candidate generation for the set similarity join, using the Chosen Path algorithm.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (2018). A *run*
starts with all sets in one bucket. Each bucket samples 1 / threshold signature positions on average,
and for each position partitions its sets into child buckets by their token at that position. A pair
at the threshold therefore collides in one child on average, while dissimilar sets separate quickly.

Splitting stops when a bucket is small enough to search by brute force, or when most of its sets are
similar, so that splitting would not shrink it. Runs are added until the recall, computed from the
depth each run reached, meets the target.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    lit,
    pmod,
    sequence,
    sort_array,
    xxhash64,
)

from sectorwatch.llm.frames import materialize_lookup_table, union_all
from sectorwatch.llm.jaccard.shingles import find_component_roots
from sectorwatch.operators.joins import join_summary
from sectorwatch.session import materialize

SIGNATURE_TOKENS = 128
# Number of bucket splits between consecutive shuffles.
SPLITS_PER_PASS = 4
# Approximate sample size for testing if a large bucket is mostly similar. Results do not depend on the sample.
BUCKET_SAMPLE_SIZE = 32


@dataclass(frozen=True)
class JoinSettings:
    """Configuration for the Jaccard similarity join.

    Two texts are linked if their shingles of ``shingle_words`` words have a similarity of at least
    ``threshold``. ``recall`` is the minimum probability of finding a pair exactly at the threshold; more
    similar pairs are far less likely to be missed. ``bucket_sets`` and ``block_bytes`` limit how much
    data one task compares by brute force.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.999
    bucket_sets: int = 1024
    block_bytes: int = 4 * 1024 * 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("threshold must lie in (0, 1] and recall in (0, 1)")

    @cached_property
    def agreement_odds(self) -> np.ndarray:
        """Binomial distribution of the number of matching signature tokens for a pair at the threshold."""
        num_tokens = SIGNATURE_TOKENS
        match_prob = self.threshold
        return np.array(
            [
                math.comb(num_tokens, n)
                * match_prob**n
                * (1 - match_prob) ** (num_tokens - n)
                for n in range(num_tokens + 1)
            ]
        )

    @cached_property
    def least_agreement(self) -> int:
        """Minimum matching tokens for a candidate pair. Uses a tenth of the false-negative budget."""
        return int(
            np.searchsorted(np.cumsum(self.agreement_odds), (1 - self.recall) / 10)
        )

    def recall_of(self, depths: list[int]) -> float:
        """Return a lower bound on recall at the threshold, given the split depth of each run."""
        match_counts = np.arange(SIGNATURE_TOKENS + 1)
        extra_branch_prob, min_branches = math.modf(1 / self.threshold)
        miss_prob = np.ones(len(match_counts))
        for depth in depths:
            hit_prob = (match_counts >= self.least_agreement).astype(float)
            for _ in range(depth):
                branch_miss_prob = 1 - hit_prob * match_counts / SIGNATURE_TOKENS
                hit_prob = 1 - branch_miss_prob**min_branches * (
                    1 - extra_branch_prob + extra_branch_prob * branch_miss_prob
                )
            miss_prob *= 1 - hit_prob
        return 1 - float(self.agreement_odds @ miss_prob)


def find_candidate_edges(sets: DataFrame, settings: JoinSettings) -> DataFrame:
    """Return edges (``a``, ``b``) connecting potentially similar ``sets`` (``set_id``, ``signature``).

    A bucket emits at most one edge per member instead of all pairs, so two similar sets end up in the
    same connected component but may not share an edge.
    """
    depths: list[int] = []
    small_buckets, similar_bucket_edges = [], []
    while settings.recall_of(depths) < settings.recall:
        active_runs = list(
            range(len(depths), len(depths) + _count_additional_runs(depths, settings))
        )
        depths += [0] * len(active_runs)
        frontier = sets.select(
            "set_id", "signature", explode(lit(active_runs)).alias("run")
        )
        frontier = frontier.withColumn("path", xxhash64(lit(settings.seed), "run"))
        while active_runs:
            for run in active_runs:
                depths[run] += SPLITS_PER_PASS
            members = _filter_multi_member_buckets(
                _extend_paths(frontier, settings.threshold)
            )
            small_buckets.append(members.filter(col("size") <= settings.bucket_sets))
            large_buckets = members.filter(col("size") > settings.bucket_sets)
            if large_buckets.isEmpty():
                break
            similarity_flags = _check_bucket_similarity(large_buckets, sets, settings)
            large_buckets = join_summary(
                large_buckets, similarity_flags, ["run", "path"], "inner"
            )
            similar_bucket_edges.append(
                large_buckets.filter("alike").select(
                    col("set_id").alias("a"), col("first").alias("b")
                )
            )
            frontier = large_buckets.filter("NOT alike").join(sets, "set_id")
            active_runs = [
                row.run
                for row in similarity_flags.filter("NOT alike")
                .select("run")
                .distinct()
                .collect()
            ]
    return union_all(
        [
            _search_small_buckets(union_all(small_buckets), sets, settings),
            *similar_bucket_edges,
        ]
    )


def _count_additional_runs(depths: list[int], settings: JoinSettings) -> int:
    expected_depth = max(depths, default=2 * SPLITS_PER_PASS)
    count = 1
    while settings.recall_of(depths + [expected_depth] * count) < settings.recall:
        count += 1
    return count


def _extend_paths(frontier: DataFrame, threshold: float) -> DataFrame:
    """Extend each set's paths by one pass. A path is a hash that also seeds its bucket's sampling."""
    extra_branch_prob, min_branches = math.modf(1 / threshold)
    num_branches = int(min_branches) + (
        pmod("path", lit(1 << 16)) < extra_branch_prob * (1 << 16)
    ).cast("int")
    position = pmod(xxhash64("path", "branch"), lit(SIGNATURE_TOKENS))
    child_path = xxhash64("path", "branch", col("signature")[position])
    for _ in range(SPLITS_PER_PASS):
        frontier = frontier.withColumn(
            "branch", explode(sequence(lit(1), num_branches))
        )
        frontier = frontier.withColumn("path", child_path).drop("branch")
    return frontier.select("run", "path", "set_id")


def _filter_multi_member_buckets(members: DataFrame) -> DataFrame:
    """Drop singleton buckets and add each bucket's ``size`` and minimum set id (``first``) to its members."""
    buckets = members.groupBy("path").agg(
        F.count("*").alias("size"), F.min("set_id").alias("first")
    )
    return materialize(
        join_summary(
            members,
            materialize_lookup_table(buckets.filter(col("size") > 1)),
            ["path"],
            "inner",
        )
    )


def _check_bucket_similarity(
    large_buckets: DataFrame, sets: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Flag each large bucket as ``alike`` if its median sampled pair already qualifies as a candidate."""
    min_matches = settings.least_agreement

    def check_sample(sample: pa.Table) -> pa.Table:
        signatures = _to_signature_matrix(sample)
        match_counts = (signatures[:, None] == signatures).sum(axis=2)[
            np.triu_indices(len(signatures), 1)
        ]
        is_similar = len(match_counts) > 0 and np.median(match_counts) >= min_matches
        return sample.select(["run", "path"])[:1].append_column(
            "alike", [[bool(is_similar)]]
        )

    is_sampled = pmod(xxhash64("path", "set_id"), "size") < BUCKET_SAMPLE_SIZE
    samples = sets.join(
        materialize_lookup_table(
            large_buckets.filter(is_sampled | (col("set_id") == col("first")))
        ),
        "set_id",
    )
    return materialize(
        samples.groupBy("path").applyInArrow(
            check_sample, "run int, path bigint, alike boolean"
        )
    )


def _search_small_buckets(
    members: DataFrame, sets: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Compare signatures within each bucket, after deduplicating buckets with identical members."""
    min_matches = settings.least_agreement

    def find_edges(bucket: pa.Table) -> pa.Table:
        bucket = bucket.sort_by("set_id")
        ids = bucket["set_id"].to_numpy()
        signatures = _to_signature_matrix(bucket)
        roots = find_component_roots(
            len(ids),
            lambda i, others: (signatures[others] == signatures[i]).sum(1)
            >= min_matches,
        )
        is_non_root = roots != np.arange(len(ids))
        return pa.table({"a": ids[is_non_root], "b": ids[roots[is_non_root]]})

    buckets = members.groupBy("path").agg(
        sort_array(collect_list("set_id")).alias("set_ids")
    )
    distinct_buckets = buckets.groupBy("set_ids").agg(F.min("path").alias("path"))
    bucket_signatures = distinct_buckets.select(
        "path", explode("set_ids").alias("set_id")
    ).join(sets, "set_id")
    return bucket_signatures.groupBy("path").applyInArrow(
        find_edges, "a bigint, b bigint"
    )


def _to_signature_matrix(table: pa.Table) -> np.ndarray:
    return (
        table["signature"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, SIGNATURE_TOKENS)
    )
