"""Column expressions for report text: null markers, labels and ``;``-separated fields."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    concat,
    concat_ws,
    length,
    lit,
    nullif,
    octet_length,
    regexp_extract_all,
    replace,
    size,
    split,
    substring,
    transform,
    when,
)

from sectorwatch.functions.constants import constant_array

SEPARATOR = ";"

# Matches a quoted or unquoted field followed by its separator. The quantifiers are possessive, so a
# field of any length matches without backtracking.
_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^;]*+);'


def null_if_missing(text: Column, null_markers: Collection[str]) -> Column:
    """Replace ``text`` with null where it exactly matches one of ``null_markers``."""
    exceeds_marker_length = octet_length(text) > max(
        (len(marker.encode()) for marker in null_markers), default=0
    )
    # With `isin`, the code generated for all fields of a report is too long for the JVM to compile.
    return when(
        exceeds_marker_length | ~array_contains(constant_array(null_markers), text),
        text,
    )


def join_labels(*labels: Column) -> Column:
    """Join the non-null labels or array elements with ``|``. Return null if there are none."""
    return nullif(concat_ws("|", *labels), lit(""))


def split_fields(line: Column) -> Column:
    """Split a line into an array of unquoted fields, preserving whitespace.

    Separators inside quotes are treated as data, and a trailing separator adds an empty field. An
    unclosed quote is treated as a literal character.
    """
    unquoted_fields = transform(_extract_raw_fields(line), _unquote)
    return when(line.contains('"'), unquoted_fields).otherwise(split(line, SEPARATOR))


def count_fields(line: Column) -> Column:
    """Count the fields that ``split_fields`` would return, without splitting lines that have no quotes."""
    separator_count = octet_length(line) - octet_length(replace(line, lit(SEPARATOR)))
    return when(line.contains('"'), size(_extract_raw_fields(line))).otherwise(
        separator_count + 1
    )


def quote_if_needed(text: Column) -> Column:
    """Quote and escape ``text`` only if it contains a separator, a quote or a line break."""
    quote = lit('"')
    quoted = concat(quote, replace(text, quote, lit('""')), quote)
    return when(text.rlike(r'[;"\r\n]'), quoted).otherwise(text)


def _extract_raw_fields(line: Column) -> Column:
    return regexp_extract_all(concat(line, lit(SEPARATOR)), lit(_FIELD_PATTERN))


def _unquote(field: Column) -> Column:
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unescaped).otherwise(field)
