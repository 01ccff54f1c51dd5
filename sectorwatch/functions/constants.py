"""Embed small Python collections in a query plan as literals."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit, try_element_at


def constant_array(values: Iterable[object], element_type: str = "string") -> Column:
    """Return ``values`` as an array literal."""
    return _typed_literal(list(values), f"array<{element_type}>")


def map_lookup(
    key: Column, mapping: Mapping[object, object], value_type: str = "string"
) -> Column:
    """Look up ``key`` in a small mapping, returning null if it is missing."""
    return try_element_at(
        _typed_literal(dict(mapping), f"map<string,{value_type}>"), key.cast("string")
    )


def _typed_literal(value: object, data_type: str) -> Column:
    # Serializing to JSON sends the collection to the JVM in one call instead of one per element.
    # Spark then constant-folds it into a literal. NumPy arrays are serialized as lists.
    return from_json(lit(json.dumps(value, default=list)), data_type)
