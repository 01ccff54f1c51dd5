from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from sectorwatch.llm.jaccard import verification
from sectorwatch.llm.jaccard.chosen_path import JoinSettings
from sectorwatch.llm.jaccard.join import drop_near_duplicates, cluster_by_jaccard
from sectorwatch.operators import joins
from tests.llm.corpus import collect_by_id, documents, generate_text, words_of


def brute_force_clusters(texts: list[str | None]) -> dict[int, tuple[int, int]]:
    """Compute each text's cluster ID and link count by comparing all pairs."""
    shingles = [
        (
            {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
            if words
            else set()
        )
        for words in map(words_of, texts)
    ]
    links = [
        [
            j
            for j, right in enumerate(shingles)
            if j != i and left and 5 * len(left & right) >= 4 * len(left | right)
        ]
        for i, left in enumerate(shingles)
    ]
    cluster_ids: dict[int, int] = {}
    for root in range(len(texts)):
        stack = [root]
        while stack:
            if (i := stack.pop()) not in cluster_ids:
                cluster_ids[i] = root
                stack += links[i]
    return {i: (cluster_ids[i], len(links[i])) for i in cluster_ids}


def mutate_text(text: str, num_edits: int, seed: int) -> str:
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}"
    return " ".join(words)


def numbered_tokens(prefix: str, start: int, stop: int) -> str:
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


def test_clusters_and_link_counts_match_brute_force(spark):
    """Low limits force buckets to be split again and groups to be tiled."""
    texts = [
        None,
        None,
        "",
        " ",
        "two words",
        "two\twords",
        generate_text(1, 40_000),
        mutate_text(generate_text(1, 40_000), 500, 1),
    ]
    texts += [generate_text(2)] * 30 + [mutate_text(generate_text(2), 1, 1)] * 3
    texts += [mutate_text(generate_text(3, 300), seed % 7, seed) for seed in range(120)]
    texts += [numbered_tokens("chain", 5 * step, 5 * step + 100) for step in range(40)]
    texts += [
        f"{generate_text(4, 80)} {generate_text(seed, 40)}" for seed in range(100, 160)
    ]
    texts += [
        numbered_tokens(f"at{pair}-", 0, num_words)
        for pair in range(10)
        for num_words in (44, 54)
    ]
    texts += [
        numbered_tokens(f"below{pair}-", 0, num_words)
        for pair in range(10)
        for num_words in (44, 55)
    ]
    settings = JoinSettings(
        bucket_sets=40, block_bytes=25 * verification.MIN_TEXT_BYTES
    )
    rows = collect_by_id(cluster_by_jaccard(documents(spark, texts), settings))
    expected = brute_force_clusters(texts)
    assert {
        doc_id: (row.class_id, row.n_links) for doc_id, row in rows.items()
    } == expected
    deduplicated = collect_by_id(
        drop_near_duplicates(documents(spark, texts), settings)
    )
    assert set(deduplicated) == {cluster_id for cluster_id, _ in expected.values()}


def test_large_group_of_near_duplicates_skips_tiling(spark, monkeypatch):
    rows = [
        (0, seed, 1, mutate_text(generate_text(1, 400), 2, seed)) for seed in range(200)
    ]
    candidates = spark.createDataFrame(
        rows, "group long, set_id long, copies long, text string"
    )
    tiles, build_tiles = [], verification._tiles
    monkeypatch.setattr(
        verification,
        "_tiles",
        lambda *args: tiles.append(build_tiles(*args)) or tiles[0],
    )
    links = verification.verify_candidates(
        candidates, JoinSettings(block_bytes=100_000)
    )
    assert {(row.linked_to, row.n_links) for row in links.collect()} == {(0, 199)}
    assert tiles[0].isEmpty()


def test_variants_of_one_document_skip_tiling_when_links_are_not_counted(
    spark, monkeypatch
):
    rows = [
        (0, seed, 1, mutate_text(generate_text(1, 400), 0 if seed == 77 else 8, seed))
        for seed in range(200)
    ]
    candidates = spark.createDataFrame(
        rows, "group long, set_id long, copies long, text string"
    )
    tiles, build_tiles = [], verification._tiles
    monkeypatch.setattr(
        verification,
        "_tiles",
        lambda *args: tiles.append(build_tiles(*args)) or tiles[0],
    )
    links = verification.verify_candidates(
        candidates, JoinSettings(block_bytes=100_000), count_links=False
    )
    assert {(row.set_id, row.linked_to) for row in links.collect()} == {
        (seed, 0) for seed in range(200)
    }
    assert tiles[0].isEmpty()


def test_estimated_recall_decreases_with_run_depth():
    settings = JoinSettings()
    assert settings.recall_of([]) == pytest.approx(0, abs=1e-9)
    assert (
        settings.recall_of([16] * 8)
        < settings.recall_of([4] * 8)
        < settings.recall
        < settings.recall_of([4] * 12)
    )


@pytest.mark.parametrize("broadcast_limit", [joins.BROADCAST_LIMIT_BYTES, -1])
def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    rows = [
        (5, generate_text(1, 200)),
        (5, generate_text(1, 200)),
        (5, mutate_text(generate_text(1, 200), 1, 1)),
        (9, generate_text(1, 200)),
    ]
    rows += [
        (None, generate_text(2)),
        (8, generate_text(2)),
        (None, generate_text(3)),
        (None, generate_text(3)),
        (8, generate_text(4)),
        (1, None),
        (2, None),
    ]
    docs = documents(spark, [{"doc_id": doc_id, "text": text} for doc_id, text in rows])
    docs = docs.withColumns(
        {name: lit("own") for name in ("class_id", "text_key", "row", "leads", "group")}
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert Counter(
        row.doc_id for row in deduplicated.filter("leads = 'own'").collect()
    ) == {5: 1, 8: 2, None: 1, 1: 1, 2: 1}


def test_handles_empty_input(spark):
    assert cluster_by_jaccard(documents(spark, [])).count() == 0
