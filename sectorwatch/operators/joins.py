"""Join helpers that tolerate skewed keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, lit, pmod, xxhash64

from sectorwatch.functions.windows import order_keys_by_selectivity

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
_BYTES_PER_HASH = 32
_KEYS_PER_WORD = 4


def join_summary(
    df: DataFrame,
    summary_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    never_null: Sequence[str] = (),
    within: Sequence[str] = (),
) -> DataFrame:
    """Join ``df`` to ``summary_df``, which must have one row per key, using null-safe equality.

    Use this instead of a window when group size is unbounded. Adaptive query execution splits a
    skewed key across tasks, but only if the join does not share its shuffle with an upstream or
    downstream aggregation. A null-safe key guarantees this, so at least one key must stay null-safe.
    Keys in ``never_null`` use plain equality, which allows predicate pushdown to both sides.

    ``within`` lists additional non-null join keys with low cardinality per value of ``keys``. They are
    compared after the shuffle, so rows that differ only in these keys stay in the same partition.
    """
    aliases = {
        key: f"_summary_{key}" for key in order_keys_by_selectivity(*keys, *within)
    }
    join_conditions = [
        col(key) == col(alias) if key in never_null else col(key).eqNullSafe(col(alias))
        for key, alias in aliases.items()
        if key not in within
    ]
    # Use a range predicate, because Spark would add any equi-join key to the shuffle keys.
    join_conditions += [
        col(key).between(col(aliases[key]), col(aliases[key])) for key in within
    ]
    return df.join(summary_df.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def broadcast_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    """Hint a broadcast join if the measured size of ``df`` is within the limit, else a sort-merge join."""
    return broadcast(df) if size_bytes <= BROADCAST_LIMIT_BYTES else df.hint("merge")


def fits_broadcast(hash_count: int) -> bool:
    """Check whether ``hash_count`` hashes or IDs fit within the broadcast limit."""
    return hash_count * _BYTES_PER_HASH <= BROADCAST_LIMIT_BYTES


def prefilter_by_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], lookup_count: int
) -> DataFrame:
    """Drop rows whose keys are not in ``lookup_df`` (of ``lookup_count`` rows), without shuffling ``df``.

    The filter is approximate and only reduces the input to an exact step. Keys are compared by hash, and
    if there are too many hashes to broadcast, it falls back to a Bloom filter with more false positives.
    """
    if not fits_broadcast(lookup_count):
        return split_by_keys(df, lookup_df, keys, lookup_count)[0]
    hashes_df = broadcast(lookup_df.select(xxhash64(*keys).alias("_digest")))
    return df.join(hashes_df, xxhash64(*keys) == col("_digest"), "left_semi")


def split_by_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], lookup_count: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches against ``lookup_df`` on ``keys``.

    ``df`` is not shuffled. Each lookup key sets four bits of one word in a broadcast Bloom filter, sized from
    the row count ``lookup_count``. The size is capped: beyond it, more keys only raise the false positive rate.
    """
    num_words = max(
        1, min(lookup_count // _KEYS_PER_WORD, BROADCAST_LIMIT_BYTES // _BYTES_PER_HASH)
    )
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(_digest, {shift}) & 63))"
        for shift in (40, 46, 52, 58)
    )
    key_hash = xxhash64(*keys)
    word_idx = pmod("_digest", lit(num_words))
    mask = expr(mask_sql)
    bloom_df = (
        lookup_df.select(key_hash.alias("_digest"))
        .groupBy(word_idx.alias("_word"))
        .agg(bit_or(mask).alias("_bits"))
    )
    probed_df = df.withColumn("_digest", key_hash).join(
        broadcast(bloom_df), word_idx == col("_word"), "left"
    )
    might_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed_df.filter(might_match).select(*df.columns), probed_df.filter(
        ~might_match
    ).select(*df.columns)
