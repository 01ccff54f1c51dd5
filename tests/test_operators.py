"""Tests that compare the generic DataFrame operators with brute-force reference results."""

from __future__ import annotations

import random
import statistics

import pyarrow as pa
import pytest

from sectorwatch.operators import statistics as group_statistics
from sectorwatch.operators.components import connected_components
from sectorwatch.operators.ranking import with_rank
from sectorwatch.operators.shaping import (
    with_default_column,
    merge_results,
    suffix_columns,
)
from tests.support import assert_same_rows, collect_rows


def make_df(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


@pytest.mark.parametrize("slice_rows", [1000, 15])
@pytest.mark.parametrize("ascending", [False, True])
def test_rank_handles_ties_across_partitions(spark, slice_rows, ascending):
    rng = random.Random(2)
    keys = [(5.0, 1)] * 120 + [
        (rng.choice([None, 1.5, 5.0, 7.0]), rng.choice([None, *range(30)]))
        for _ in range(180)
    ]
    df = make_df(
        spark, id=range(len(keys)), a=[a for a, _ in keys], b=[b for _, b in keys]
    )

    def sort_key(key):
        return [
            (1, 0) if value is None else (0, value if ascending else -value)
            for value in key
        ]

    expected = [
        (row_id, 1 + sum(sort_key(other) < sort_key(key) for other in keys))
        for row_id, key in enumerate(keys)
    ]
    assert_same_rows(
        collect_rows(
            with_rank(df, ["a", "b"], ascending, slice_rows), "id", "position"
        ),
        expected,
    )


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    rng = random.Random(3)
    chain = rng.sample(range(200), 200)
    edges = [("4G", a, b) for a, b in zip(chain, chain[1:])]
    edges += [("4G", 999, leaf) for leaf in range(300, 400)] + [("4G", 7000, 7000)]
    edges += [("5G", rng.randrange(150), rng.randrange(150)) for _ in range(110)] * 2

    components = {}
    for tech, a, b in edges:
        merged = components.get((tech, a), {a}) | components.get((tech, b), {b})
        components.update({(tech, vertex): merged for vertex in merged})
    expected = [
        (tech, vertex, min(members))
        for (tech, vertex), members in components.items()
        if vertex != min(members)
    ]

    edges_df = make_df(spark, **dict(zip(("tech", "a", "b"), zip(*edges))))
    assert_same_rows(collect_rows(connected_components(edges_df, ["tech"])), expected)


def test_medians_are_exact_with_sketch_based_pruning(spark, monkeypatch):
    monkeypatch.setattr(group_statistics, "SMALL_GROUP_ROWS", 0)
    rng = random.Random(4)
    groups = {
        "even": [rng.lognormvariate(0, 2) for _ in range(5000)],
        "odd": [rng.gauss(0, 1) for _ in range(4001)],
        "two peaks": [0.0] * 1000 + [10.0] * 1000,
        None: [1.0, 2.0],
        **{
            f"size {size}": [rng.random() for _ in range(size)]
            for size in range(65, 80)
        },
    }
    pairs = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = make_df(
        spark, name=[name for name, _ in pairs], value=[value for _, value in pairs]
    ).repartition(5)
    medians = group_statistics.exact_medians(df, ["name"], "value", largest_group=5000)
    expected = {
        name: (len(values), statistics.median(values))
        for name, values in groups.items()
    }
    assert {
        name: (count, median) for name, count, median in medians.collect()
    } == expected


def test_mode_breaks_ties_by_smallest_value(spark):
    df = make_df(
        spark, key=[1] * 7 + [2], value=["b", "b", "a", "a", None, None, None, None]
    )
    summary = group_statistics.summarize_value_counts(df, ["key"], "value")
    assert_same_rows(collect_rows(summary), [(1, 3, "a", 5), (2, 1, None, 1)])


def test_merge_results_unions_by_name_and_deduplicates(spark):
    merged = merge_results(
        [
            make_df(spark, a=[1, 1], b=[2, 2]),
            make_df(spark, c=[None, 5], b=[2, 2], a=[1, 1]),
        ]
    )
    assert_same_rows(collect_rows(merged), [(1, 2, None), (1, 2, 5)])


def test_with_default_column_adds_missing_column_and_preserves_nulls(spark):
    df = make_df(spark, traffic=[None, "1"])
    result = with_default_column(with_default_column(df, "traffic", "0"), "volume", "0")
    assert collect_rows(result) == [(None, "0"), ("1", "0")]


def test_suffix_columns_skips_key_columns(spark):
    df = make_df(spark, key=[1], volume=[2])
    assert suffix_columns(df, "4g", keep=["key"]).columns == ["key", "volume_4g"]
