"""Cluster near-duplicate documents and deduplicate a corpus to one document per cluster."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    first,
    left,
    lit,
    monotonically_increasing_id,
    sha2,
    struct,
    unhex,
)

from sectorwatch.llm.expressions import WORD_PATTERN
from sectorwatch.llm.frames import materialize_lookup_table
from sectorwatch.llm.jaccard.chosen_path import (
    SIGNATURE_TOKENS,
    JoinSettings,
    find_candidate_edges,
)
from sectorwatch.llm.jaccard.shingles import shingle_sets, signature
from sectorwatch.llm.jaccard.verification import verify_candidates
from sectorwatch.llm.shipping import ship_package
from sectorwatch.operators.components import connected_components
from sectorwatch.operators.joins import join_summary
from sectorwatch.session import materialize


def cluster_by_jaccard(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Cluster documents by Jaccard similarity, returning ``doc_id``, ``class_id`` and ``n_links`` per row.

    ``n_links`` counts the other rows whose full ``text`` meets the threshold (inclusive), including
    exact duplicates. There are no false positives. A cluster is a connected component of these links,
    and its ``class_id`` is its minimum ``doc_id``.

    Text that is null or has no words has no links. Repeated rows count as duplicates of each other,
    and rows with a null id are treated like any other. Other columns are dropped, and empty input
    returns an empty DataFrame.
    """
    rows = join_summary(
        docs.select("doc_id", _text_hash_key()),
        _cluster_distinct_texts(docs, settings, count_links=True),
        ["text_key"],
    )
    n_links = coalesce("n_links", lit(0))
    return rows.select(
        "doc_id",
        coalesce("class_id", "doc_id").alias("class_id"),
        n_links.alias("n_links"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Keep exactly one row, with all its columns, per cluster found by ``cluster_by_jaccard``.

    The row with the minimum ``doc_id`` is kept, nulls last. If that id repeats, any one such row is kept.
    """
    rows = docs.select(struct("*").alias("row"), "doc_id", _text_hash_key())
    rows = join_summary(
        rows, _cluster_distinct_texts(docs, settings, count_links=False), ["text_key"]
    )
    representatives = rows.filter(
        col("leads") & col("doc_id").eqNullSafe(col("class_id"))
    )
    singletons = rows.filter(col("leads").isNull())
    return singletons.unionByName(representatives.dropDuplicates(["text_key"])).select(
        "row.*"
    )


def _text_hash_key() -> Column:
    return unhex(left(sha2("text", 256), lit(32))).alias("text_key")


def _cluster_distinct_texts(
    docs: DataFrame, settings: JoinSettings, count_links: bool
) -> DataFrame:
    """Assign a cluster to each distinct text that has links. ``leads`` flags the cluster's representative."""
    ship_package(docs.sparkSession)
    sets = _build_distinct_sets(docs, settings)
    candidate_groups = connected_components(
        find_candidate_edges(sets.select("set_id", "signature"), settings)
    )
    links = verify_candidates(
        _get_candidate_texts(docs, sets, candidate_groups), settings, count_links
    )
    clusters = connected_components(
        links.select(col("set_id").alias("a"), col("linked_to").alias("b"))
    )

    link_counts = links.groupBy("set_id").agg(F.sum("n_links").alias("to_others"))
    linked_sets = materialize(
        sets.drop("signature")
        .join(link_counts, "set_id", "left")
        .join(clusters.withColumnRenamed("vertex", "set_id"), "set_id", "left")
        .withColumn("root", coalesce("root", "set_id"))
        .withColumn("n_links", coalesce("to_others", lit(0)) + col("copies") - 1)
        .filter(col("n_links") > 0)
    )
    sort_key = struct(col("doc_id").isNull().alias("nameless"), "doc_id", "text_key")
    representatives = linked_sets.groupBy("root").agg(F.min(sort_key).alias("leader"))
    is_representative = col("text_key") == col("leader.text_key")
    return materialize_lookup_table(
        join_summary(linked_sets, representatives, ["root"]).select(
            "text_key",
            col("leader.doc_id").alias("class_id"),
            "n_links",
            is_representative.alias("leads"),
        )
    )


def _build_distinct_sets(docs: DataFrame, settings: JoinSettings) -> DataFrame:
    """Deduplicate texts that have words, giving each a ``set_id``, minimum ``doc_id``, row count and signature."""
    multipliers = (
        np.random.default_rng(settings.seed).integers(
            2**32, size=SIGNATURE_TOKENS, dtype=np.uint32
        )
        | 1
    )

    @arrow_udf("array<smallint>")
    def compute_signatures(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, settings.shingle_words)
        return pa.array(
            [signature(shingles, multipliers) for shingles in sets],
            pa.list_(pa.int16()),
        )

    signatures = docs.filter(col("text").rlike(WORD_PATTERN)).select(
        "doc_id", _text_hash_key(), compute_signatures("text").alias("signature")
    )
    distinct_sets = signatures.groupBy("text_key").agg(
        F.min("doc_id").alias("doc_id"),
        count("*").alias("copies"),
        first("signature").alias("signature"),
    )
    # Sort so that a retried task assigns the same ids.
    return materialize(
        distinct_sets.sortWithinPartitions("text_key").withColumn(
            "set_id", monotonically_increasing_id()
        )
    )


def _get_candidate_texts(
    docs: DataFrame, sets: DataFrame, groups: DataFrame
) -> DataFrame:
    """Return one row with the text of each set that belongs to a candidate group."""
    members = groups.select("vertex", "root").union(
        groups.select("root").distinct().select("root", "root")
    )
    candidate_sets = sets.drop("signature").join(
        members.toDF("set_id", "group"), "set_id"
    )
    texts = join_summary(
        docs.select("doc_id", _text_hash_key(), "text"),
        materialize_lookup_table(candidate_sets),
        ["doc_id", "text_key"],
        "inner",
    )
    return materialize(texts.select("group", "set_id", "copies", "text").distinct())
