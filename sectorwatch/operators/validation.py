"""Validation of week labels and measures in raw report rows."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from sectorwatch.columns import MEASURE_COLUMNS
from sectorwatch.config import DEFAULTS, Settings
from sectorwatch.functions.text import null_if_missing
from sectorwatch.operators.cleaning import has_valid_week, parse_measure

VALIDATED_FIELDS = ("week_label", *MEASURE_COLUMNS)


def with_validation_errors(
    raw_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add a ``<field>_problem`` column for each of ``VALIDATED_FIELDS``; it is null where the field is valid.

    The error codes are ``bad_week``, ``not_a_number``, ``negative`` and, for availability,
    ``over_100``. A missing week is an error, but a missing measure is not.
    """
    lenient_settings = replace(settings, strict=False)
    text_columns = {
        name: null_if_missing(col(name), settings.missing_marks)
        for name in MEASURE_COLUMNS
    }
    parsed_columns = {
        f"_{name}": parse_measure(name, text, lenient_settings)
        for name, text in text_columns.items()
    }
    error_columns = {"week_label_problem": when(~has_valid_week(), "bad_week")}
    for name, text in text_columns.items():
        parsed_value = col(f"_{name}")
        is_unparseable = text.isNotNull() & parsed_value.isNull()
        error_code = when(is_unparseable, "not_a_number").when(
            parsed_value < 0, "negative"
        )
        if name == "availability":
            error_code = error_code.when(parsed_value > 100, "over_100")
        error_columns[f"{name}_problem"] = error_code
    return (
        raw_df.withColumns(parsed_columns)
        .withColumns(error_columns)
        .drop(*parsed_columns)
    )


def has_invalid_week() -> Column:
    """Return whether a row from ``with_validation_errors`` has a missing or invalid week label."""
    return isnotnull("week_label_problem")


def has_unparseable_number() -> Column:
    """Return whether a row from ``with_validation_errors`` has a measure that is present but cannot be parsed."""
    error_columns = (col(f"{name}_problem") for name in MEASURE_COLUMNS)
    return lit("not_a_number").isin(*error_columns).eqNullSafe(True)


def find_invalid_rows(
    cleaned_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the cleaned rows that the analysis drops or only partially parses, with a ``problem`` code."""
    lenient_settings = replace(settings, strict=False)
    is_valid = has_valid_week()
    for name in MEASURE_COLUMNS:
        is_valid &= (
            isnull(name) | parse_measure(name, col(name), lenient_settings).isNotNull()
        )
    error_code = when(has_valid_week(), "not_a_number").otherwise("bad_week")
    return cleaned_df.filter(~is_valid).select(
        error_code.alias("problem"), *cleaned_df.columns
    )
