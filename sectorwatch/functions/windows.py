"""Helpers that order window partition keys and join keys for faster sorting."""

from __future__ import annotations

from pyspark.sql import Window, WindowSpec

_LOW_CARDINALITY_KEYS = ("tech", "year_week", "level")


def order_keys_by_selectivity(*keys: str) -> list[str]:
    """Return ``keys`` with the low-cardinality keys last.

    Spark resolves most sort comparisons using an eight-byte prefix of the first key. If that key has
    low cardinality, like ``tech``, nearly every comparison falls back to fetching and comparing full rows.
    """
    return sorted(keys, key=_LOW_CARDINALITY_KEYS.__contains__)


def window_by(*keys: str) -> WindowSpec:
    """Return a window partitioned by ``keys``."""
    return Window.partitionBy(*order_keys_by_selectivity(*keys))
