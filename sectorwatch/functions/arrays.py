"""Column expressions for small arrays of doubles, such as a sector's weekly values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, get, lit, shiftright, sqrt, zip_with


def median_of_sorted(values: Column) -> Column:
    """Return the median of a sorted array without nulls, or null if the array is empty."""
    size = F.size(values)
    return (get(values, shiftright(size - 1, 1)) + get(values, shiftright(size, 1))) / 2


def euclidean_distance(left: Column, right: Column) -> Column:
    """Return the Euclidean distance between two arrays of equal length."""
    squared_diffs = zip_with(left, right, lambda x, y: (x - y) * (x - y))
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
