"""Pack and unpack unknown report columns, which are stored in the single string column ``extras``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    nullif,
    sort_array,
    to_json,
    zip_with,
)

from sectorwatch.columns import encode_unknown_header
from sectorwatch.config import DEFAULTS, Settings
from sectorwatch.functions.text import join_labels


def pack_extras(
    headers: Column, values: Column, settings: Settings = DEFAULTS
) -> Column:
    """Serialize the non-null ``values`` and their ``headers`` as sorted pairs, or null if there are none.

    The default ``header=value|header=value`` format is readable but ambiguous if a value contains ``|``.
    With ``keep_unknown_columns``, JSON is used instead so that the pairs can be unpacked into columns.
    """
    if not settings.keep_unknown_columns:
        return join_labels(
            sort_array(zip_with(headers, values, lambda h, v: concat(h, lit("="), v)))
        )
    pairs = F.filter(
        zip_with(headers, values, lambda h, v: array(h, v)),
        lambda pair: pair[1].isNotNull(),
    )
    return nullif(to_json(sort_array(pairs)), lit("[]"))


def unpack_extras(df: DataFrame, headers: Iterable[str]) -> DataFrame:
    """Replace the JSON-encoded ``extras`` column with one column per header."""

    def get_value(header: str) -> Column:
        return get(F.filter("extras", lambda pair: pair[0] == header), 0)[1]

    parsed_df = df.withColumn("extras", from_json("extras", "array<array<string>>"))
    return parsed_df.withColumns(
        {encode_unknown_header(header): get_value(header) for header in headers}
    ).drop("extras")
