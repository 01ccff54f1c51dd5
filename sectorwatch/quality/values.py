"""Value-level validation of raw lines, and strict loading that quarantines invalid deliveries."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    regexp_replace,
    struct,
    when,
)

from sectorwatch.columns import LINE_KEYS, MEASURE_COLUMNS
from sectorwatch.config import DEFAULTS, Settings
from sectorwatch.filesystem import HadoopPath
from sectorwatch.functions.numbers import parse_number, strip_percent
from sectorwatch.operators.joins import join_summary
from sectorwatch.operators.validation import (
    VALIDATED_FIELDS,
    has_invalid_week,
    has_unparseable_number,
    with_validation_errors,
)
from sectorwatch.session import materialize
from sectorwatch.sinks.publishing import write_table


def find_invalid_values(raw_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return one row per raw line and invalid field, with the ``problem`` and the raw value."""

    def build_error_struct(name: str) -> Column:
        return struct(
            lit(name).alias("field"),
            "tech",
            col(f"{name}_problem").alias("problem"),
            col(name).alias("raw_value"),
        )

    fields_df = with_validation_errors(raw_df, settings).select(
        *LINE_KEYS, inline(array(*map(build_error_struct, VALIDATED_FIELDS)))
    )
    return fields_df.filter(isnotnull("problem")).distinct()


def validate_deliveries(raw_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Count the unparseable lines in each delivery and mark it ``accepted`` only if there are none.

    Missing, negative and out-of-range values still parse, so they do not block a delivery.
    """
    flagged_df = with_validation_errors(raw_df, settings).select(
        *LINE_KEYS,
        has_invalid_week().alias("bad_week"),
        has_unparseable_number().alias("bad_number"),
    )
    return (
        flagged_df.distinct()
        .groupBy("delivery_id")
        .agg(
            count("*").alias("line_count"),
            count_if("bad_week").alias("bad_week_lines"),
            count_if("bad_number").alias("bad_number_lines"),
        )
        .withColumn("accepted", col("bad_week_lines") + col("bad_number_lines") == 0)
    )


def load_deliveries(
    raw_df: DataFrame, target_path: HadoopPath, settings: Settings = DEFAULTS
) -> DataFrame:
    """Write each delivery in full to either the ``status=published`` or the ``status=quarantined`` partition.

    Both partitions replace ``target_path`` atomically, so readers never see a partial delivery. Returns
    the output of ``validate_deliveries`` with the ``published_lines`` count read back after the write.
    """
    validation_df = materialize(validate_deliveries(raw_df, settings))
    status = when(col("accepted"), "published").otherwise("quarantined").alias("status")
    lines_df = join_summary(
        raw_df.distinct(), validation_df.select("delivery_id", status), ["delivery_id"]
    )
    written_df = write_table(lines_df, target_path, partition_by=["status"])
    published_counts_df = (
        written_df.filter(col("status") == "published")
        .groupBy("delivery_id")
        .agg(count("*").alias("published_lines"))
    )
    return validation_df.join(published_counts_df, "delivery_id", "left").fillna(
        0, ["published_lines"]
    )


def profile_number_formats(
    text_df: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count values per feed, measure and format pattern (``shape``), masking each run of digits as a 9.

    ``misgrouped`` counts values with a thousands separator that is not followed by exactly three digits.
    These parse without error, so a feed that switched to ``12.5`` would silently report 125.
    """
    value = col("value")
    values_df = text_df.unpivot("tech", list(MEASURE_COLUMNS), "field", "value").filter(
        value.isNotNull()
    )
    stripped_value = when(
        col("field") == "availability", strip_percent(value)
    ).otherwise(value)
    thousands_sep = settings.number_format.grouping
    is_misgrouped = (
        value.rlike(rf"{re.escape(thousands_sep)}(?!\d{{3}}(?!\d))")
        if thousands_sep
        else lit(False)
    )
    return values_df.groupBy(
        "tech", "field", regexp_replace(value, r"\d+", "9").alias("shape")
    ).agg(
        count("*").alias("landed_values"),
        count_if(parse_number(stripped_value, settings.number_format).isNull()).alias(
            "unreadable"
        ),
        count_if(is_misgrouped).alias("misgrouped"),
    )
