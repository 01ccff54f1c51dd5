"""Column expressions for parsing, rounding, converting and formatting numeric report values."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    call_function,
    coalesce,
    concat,
    greatest,
    least,
    lit,
    nanvl,
    raise_error,
    replace,
    rint,
    try_divide,
    when,
)

from sectorwatch.config import DEFAULTS, Feed, NumberFormat
from sectorwatch.functions.constants import map_lookup

# The shortest representation of a double never has more than 340 decimal places.
_FULL_PRECISION_FORMAT = "0.0" + "#" * 339


def to_hundredths(value: Column) -> Column:
    """Convert ``value`` to whole hundredths. Integer-valued doubles sum exactly in any row order."""
    return rint(value * 100)


def round2(value: Column) -> Column:
    """Round to two decimal places, half to even on the scaled double. Negative zero becomes 0.0."""
    return to_hundredths(value) / 100 + 0.0


def null_if_not_finite(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    # The modulo turns infinity into NaN. A conditional would make Spark evaluate `value` twice.
    return nanvl(value % math.inf, lit(None)) + 0.0


def parse_number(
    text: Column,
    number_format: NumberFormat = DEFAULTS.number_format,
    strict: bool = False,
) -> Column:
    """Parse a finite decimal number with an optional sign, exponent and surrounding spaces.

    Invalid input returns null, or fails the job if ``strict`` is set. Null input always returns null.
    """
    normalized = replace(text, lit(number_format.grouping), lit(""))
    normalized = replace(normalized, lit(number_format.decimal), lit("."))
    # A cast alone would also accept "12d", hexadecimal numbers and control characters.
    invalid_char_pattern = (
        f"[^0123456789{re.escape(number_format.decimal + number_format.grouping)}eE+ -]"
    )
    number = null_if_not_finite(
        when(~text.rlike(invalid_char_pattern), normalized.try_cast("double"))
    )
    if not strict:
        return number
    parse_error = raise_error(concat(lit("not a number: "), text))
    return coalesce(number, when(text.isNotNull(), parse_error))


def strip_percent(text: Column) -> Column:
    """Strip ``%`` and parentheses from both ends. In these reports, parentheses do not mean a negative value."""
    return btrim(text, lit("()%"))


def percent_to_fraction(percent: Column) -> Column:
    """Convert a percentage to a fraction rounded to two decimal places, e.g. 97.6 to 0.98."""
    return round2(percent / 100)


def volume_in_gb(
    volume: Column, tech: Column, feeds: Iterable[Feed] = DEFAULTS.feeds
) -> Column:
    """Convert a volume from its feed's unit to gigabytes, rounded to two decimal places."""
    return round2(
        volume
        / map_lookup(tech, {feed.tech: feed.units_per_gb for feed in feeds}, "double")
    )


def relative_change(value: Column, baseline: Column) -> Column:
    """Return the rounded change relative to ``baseline`` (-0.6 for a 60% drop), or null if the baseline is zero."""
    return round2(try_divide(value, baseline) - 1)


def clip(value: Column, low: float, high: float) -> Column:
    """Clip ``value`` to the range from ``low`` to ``high``, treating null as 0."""
    return greatest(least(coalesce(value, lit(0.0)), lit(high)), lit(low))


def format_number(value: Column, decimal: str = ",") -> Column:
    """Format a double at full precision, with at least one decimal place and no exponent or digit grouping."""
    text = (value + 0.0).cast("string")
    # Casting is much faster, but uses scientific notation for very large and very small numbers.
    fixed_point_text = call_function(
        "format_number", value, lit(_FULL_PRECISION_FORMAT)
    )
    return replace(
        when(text.contains("E"), fixed_point_text).otherwise(text),
        lit("."),
        lit(decimal),
    )
