"""Column expressions for ISO weeks, represented as strings like ``2021W04`` that sort chronologically."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat_ws,
    date_from_unix_date,
    floor,
    format_string,
    lit,
    make_date,
    substring,
    unix_date,
    weekofyear,
    when,
)


def _build_53_week_year_pattern() -> str:
    """Build a regex that matches years with 53 ISO weeks. The calendar repeats every 400 years."""
    patterns = []
    for century in range(20, 24):
        century_prefixes = (f"{prefix:02d}" for prefix in range(century % 4, 100, 4))
        last_week_dates = (date(century * 100 + year, 12, 28) for year in range(100))
        year_suffixes = (
            f"{day:%y}" for day in last_week_dates if day.isocalendar().week == 53
        )
        patterns.append(
            f"(?:{'|'.join(century_prefixes)})(?:{'|'.join(year_suffixes)})"
        )
    return "|".join(patterns)


# Every report row is validated against this, and a single regex is much cheaper than date arithmetic.
_ISO_WEEK_PATTERN = rf"\A(?!0000)(?:\d{{4}}W(?:0[1-9]|[1-4]\d|5[0-2])|(?:{_build_53_week_year_pattern()})W53)\z"


def week_key(label: Column) -> Column:
    """Convert a week label to a sortable key: ``W04/2021`` and ``W04 de 2021`` both become ``2021W04``.

    The result is never null and is not validated; check it with ``is_iso_week``.
    """
    return concat_ws("", substring(label, -4, 4), substring(label, 1, 3))


def label_matches_week(label: Column, week: str) -> Column:
    """Return whether a label's ``week_key`` equals ``week``, as a predicate Spark can push down to a Parquet scan."""
    return label.startswith(week[4:]) & label.endswith(week[:4])


def is_iso_week(week: Column) -> Column:
    """Return whether ``week`` is a valid ISO week. Week 53 is valid only in some years."""
    return week.rlike(_ISO_WEEK_PATTERN)


def parse_week(label: Column) -> Column:
    """Parse ``label`` into an ISO week, or return null if it is invalid."""
    week = week_key(label)
    return when(is_iso_week(week), week)


def week_index(week: Column) -> Column:
    """Return the number of weeks since ``1970W01``, so consecutive weeks differ by 1 across year boundaries."""
    # 4 January is always in week 1, and epoch day 0 is the Thursday of 1970W01.
    january_4 = make_date(substring(week, 1, 4).try_cast("int"), lit(1), lit(4))
    first_week_index = floor((unix_date(january_4) + 3) / 7)
    return first_week_index + substring(week, 6, 2).try_cast("int") - 1


def week_from_index(index: Column) -> Column:
    """Convert a ``week_index`` value back to an ISO week."""
    thursday = date_from_unix_date((index * 7).cast("int"))
    return format_string("%04dW%02d", F.year(thursday), weekofyear(thursday))


def week_end_date(week: Column) -> Column:
    """Return the date of the Sunday that ends ``week``."""
    return date_from_unix_date((week_index(week) * 7 + 3).cast("int"))
