"""Verify candidate groups with exact Jaccard similarity, counting links without emitting every pair.

Each group is partitioned into blocks of bounded size, and a task compares one pair of blocks (a *tile*).
Most groups fit in one block. In a larger group, the texts within half the maximum distance of the
group's centre form its *core*. Jaccard distance satisfies the triangle inequality, so core texts are all
linked to each other and need no comparison. A large group of near-identical texts therefore takes linear
time, and only pairs involving a non-core (*fringe*) text are compared in tiles.

When only clusters are needed, the core has to be connected but need not be a clique. It then contains
all texts linked to the one nearest the centre, so looser variants of one text also take linear time.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from sectorwatch.llm.frames import materialize_lookup_table
from sectorwatch.llm.jaccard.chosen_path import JoinSettings
from sectorwatch.llm.jaccard.shingles import (
    find_component_roots,
    shingle_sets,
    pairwise_jaccard,
)
from sectorwatch.operators.joins import join_summary
from sectorwatch.session import materialize

# Each text counts as at least this many bytes, which bounds the number of texts per block.
MIN_TEXT_BYTES = 8192
# Approximate sample size for a group's centre, the set of shingles found in most sampled members.
# A poor centre affects performance, never correctness.
CENTRE_SAMPLE_SIZE = 16

_EDGE_SCHEMA = "set_id bigint, linked_to bigint, n_links bigint"


def verify_candidates(
    candidates: DataFrame, settings: JoinSettings, count_links: bool = True
) -> DataFrame:
    """Compare the ``candidates`` (``group``, ``set_id``, ``copies``, ``text``) within each group.

    Returns one or more rows per linked set. Their ``n_links`` sum to the total ``copies`` of all sets it
    is linked to, and the ``linked_to`` edges form the same connected components as the full link graph.
    If ``count_links`` is false, the sum only indicates whether the set has any link.
    """
    core = _find_core_members(candidates, settings, count_links)
    core_flags = core.select("set_id", lit(True).alias("core"))
    marked = candidates.join(
        materialize_lookup_table(core_flags), "set_id", "left"
    ).fillna({"core": False})
    tiles = _tiles(marked, settings).groupBy("group", "low", "high")
    tile_edges = tiles.applyInArrow(
        lambda tile: _compare_tile(tile, settings), _EDGE_SCHEMA
    )

    core_stats = core.groupBy("group").agg(
        F.min("set_id").alias("linked_to"), F.sum("copies").alias("all_copies")
    )
    n_links = (col("all_copies") - col("copies")).alias("n_links")
    core_edges = join_summary(core, core_stats, ["group"]).select(
        "set_id", "linked_to", n_links
    )
    return materialize(tile_edges.unionByName(core_edges))


def _count_blocks(condition: Column, settings: JoinSettings) -> Column:
    text_bytes = greatest(octet_length("text"), lit(MIN_TEXT_BYTES))
    return ceil(F.sum(when(condition, text_bytes).otherwise(0)) / settings.block_bytes)


def _find_core_members(
    candidates: DataFrame, settings: JoinSettings, require_clique: bool
) -> DataFrame:
    to_shingle_sets = partial(shingle_sets, width=settings.shingle_words)

    def find_centre(sample: pa.Table) -> pa.Table:
        shingles, doc_freqs = np.unique(
            np.concatenate(list(to_shingle_sets(sample["text"]))), return_counts=True
        )
        centre = shingles[2 * doc_freqs > sample.num_rows]
        return pa.table({"group": sample["group"][:1], "centre": [centre.tobytes()]})

    @arrow_udf("double")
    def compute_similarity(texts: pa.Array, centres: pa.Array) -> pa.Array:
        similarities = []
        for shingles, centre_bytes in zip(to_shingle_sets(texts), centres):
            centre = np.frombuffer(centre_bytes.as_py(), np.uint64)
            intersection_size = len(
                np.intersect1d(shingles, centre, assume_unique=True)
            )
            similarities.append(
                intersection_size / (len(shingles) + len(centre) - intersection_size)
            )
        return pa.array(similarities, pa.float64())

    def score_against_centres(sample: DataFrame) -> DataFrame:
        centres = sample.groupBy("group").applyInArrow(
            find_centre, "group bigint, centre binary"
        )
        with_centres = join_summary(
            large_groups, materialize_lookup_table(centres), ["group"], "inner"
        )
        return materialize(
            with_centres.select(
                "group",
                "set_id",
                "copies",
                compute_similarity("text", "centre").alias("similarity"),
            )
        )

    group_sizes = candidates.groupBy("group").agg(
        count("*").alias("members"), _count_blocks(lit(True), settings).alias("blocks")
    )
    large_groups = join_summary(
        candidates,
        materialize_lookup_table(group_sizes.filter(col("blocks") > 1)),
        ["group"],
        "inner",
    )
    scored = score_against_centres(
        large_groups.filter(pmod(xxhash64("set_id"), "members") < CENTRE_SAMPLE_SIZE)
    )
    # The epsilon prevents floating-point error from including a text just outside the core radius.
    is_core = col("similarity") > (1 + settings.threshold) / 2 + 1e-9
    if require_clique or scored.filter(~is_core).isEmpty():
        return scored.filter(is_core)
    nearest_ids = scored.groupBy("group").agg(
        F.max(struct("similarity", "set_id"))["set_id"].alias("set_id")
    )
    nearest_texts = candidates.join(
        materialize_lookup_table(nearest_ids.select("set_id")), "set_id"
    )
    return score_against_centres(nearest_texts).filter(
        col("similarity") >= settings.threshold
    )


def _tiles(marked: DataFrame, settings: JoinSettings) -> DataFrame:
    """Replicate each text to every tile (``low``, ``high``) of its ``block``. Fringe blocks are numbered first."""
    is_core = col("core")
    block = col("block")
    other_block = col("other")
    fringe_blocks = col("fringe_blocks")
    core_blocks = col("core_blocks")
    block_counts = marked.groupBy("group").agg(
        _count_blocks(~is_core, settings).alias("fringe_blocks"),
        _count_blocks(is_core, settings).alias("core_blocks"),
    )
    set_hash = xxhash64("set_id", "group")
    assigned_block = when(
        is_core, fringe_blocks + pmod(set_hash, core_blocks)
    ).otherwise(pmod(set_hash, fringe_blocks))
    max_other_block = fringe_blocks + when(is_core, 0).otherwise(core_blocks) - 1
    replicated = (
        join_summary(
            marked,
            materialize_lookup_table(block_counts.filter(fringe_blocks > 0)),
            ["group"],
            "inner",
        )
        .withColumn("block", assigned_block)
        .withColumn("other", explode(sequence(lit(0), max_other_block)))
    )
    tile_key = (
        least(block, other_block).alias("low"),
        greatest(block, other_block).alias("high"),
    )
    return replicated.select("group", *tile_key, "block", "set_id", "copies", "text")


def _compare_tile(tile: pa.Table, settings: JoinSettings) -> pa.Table:
    """Find the links in a tile. Diagonal tiles count within-block links; others count only cross-block links."""
    tile = tile.sort_by("set_id")
    ids, blocks, copies = (
        tile[name].to_numpy() for name in ("set_id", "block", "copies")
    )
    adjacency = (
        pairwise_jaccard(list(shingle_sets(tile["text"], settings.shingle_words)))
        >= settings.threshold
    )
    roots = find_component_roots(len(ids), lambda i, others: adjacency[i, others])
    counted_links = (
        adjacency
        if tile["low"][0] == tile["high"][0]
        else adjacency & (blocks[:, None] != blocks)
    )
    edges = pa.table(
        {"set_id": ids, "linked_to": ids[roots], "n_links": counted_links @ copies}
    )
    return edges.filter(adjacency.any(axis=1))
