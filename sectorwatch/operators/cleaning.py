"""Clean and parse raw report text into typed cell rows with normalised units."""

from __future__ import annotations

from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    concat_ws,
    desc,
    isnotnull,
    lit,
    row_number,
    when,
)

from sectorwatch.columns import (
    ARRIVAL_ORDER_COLUMNS,
    CELL_WEEK_KEYS,
    MEASURE_COLUMNS,
    RAW_ROW_COLUMNS,
    REPORT_FIELDS,
)
from sectorwatch.config import DEFAULTS, Settings
from sectorwatch.functions.numbers import (
    parse_number,
    percent_to_fraction,
    strip_percent,
    volume_in_gb,
)
from sectorwatch.functions.sectors import sector_key, get_cell_sector
from sectorwatch.functions.text import null_if_missing
from sectorwatch.functions.weeks import is_iso_week, week_key
from sectorwatch.functions.windows import window_by
from sectorwatch.operators.exclusions import mark_excluded
from sectorwatch.operators.locality import (
    SITE_KEY,
    repartition_by_site,
    get_partition_keys,
)


def clean_text(raw_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Keep rows from known feeds and replace missing-value markers with null."""
    # Without an explicit null check, a later join would infer one on a single branch. The two subplans
    # would then differ, preventing exchange reuse, and Spark would scan and shuffle the rows twice.
    is_known_feed = isnotnull("tech") & col("tech").isin(settings.techs)
    return raw_df.filter(is_known_feed).withColumns(
        _cleaned_columns(settings, raw_df.sparkSession.sparkContext)
    )


def dedupe_rows(text_df: DataFrame, min_tasks: int = 1) -> DataFrame:
    """Deduplicate report rows on their unparsed text.

    This runs before parsing, so a resent line counts once, while a cell-week that is restated or
    only reformatted (``30`` and ``30,0``) counts once per version.
    Unless ``text_df`` is already partitioned, its name columns are scanned eagerly to size the partitions.
    """
    if partition_keys := get_partition_keys(text_df):
        return text_df.select(*partition_keys, *RAW_ROW_COLUMNS).distinct()
    return (
        repartition_by_site(
            text_df.select(*RAW_ROW_COLUMNS), RAW_ROW_COLUMNS, min_tasks=min_tasks
        )
        .distinct()
        .drop(SITE_KEY)
    )


def has_valid_week() -> Column:
    """Check whether a report row's ``week_label`` is a valid ISO week. Never null."""
    return is_iso_week(week_key(col("week_label")))


def parse_measure(name: str, text: Column, settings: Settings = DEFAULTS) -> Column:
    """Parse the text of measure ``name`` as a number, without converting units."""
    numeric_text = strip_percent(text) if name == "availability" else text
    return parse_number(numeric_text, settings.number_format, settings.strict)


def parse_rows(text_df: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Parse cleaned report text. Rows with an invalid week are dropped, or raise in strict mode.

    Converts availability to a fraction and volume to gigabytes, and adds ``year_week``, ``sector``,
    ``sector_key`` and ``excluded``. Non-report columns pass through unchanged.
    """
    parsed_cols = _parsed_columns(settings, text_df.sparkSession.sparkContext)
    typed_df = _keep_valid_weeks(text_df, settings.strict).withColumns(parsed_cols)
    return drop_helper_columns(
        mark_excluded(with_sector_key(typed_df), settings.exclusions)
    )


def with_sector_key(df: DataFrame) -> DataFrame:
    """Add or overwrite ``sector_key``, derived from ``node`` and ``sector``."""
    return df.withColumn("sector_key", sector_key(col("node"), col("sector")))


def drop_helper_columns(df: DataFrame) -> DataFrame:
    """Drop the report fields that distinguish raw rows but are not used in the analysis."""
    return df.drop("week_label", "radio", "metric")


def get_latest_versions(
    df: DataFrame,
    keys: tuple[str, ...] = CELL_WEEK_KEYS,
    by: tuple[str, ...] = ARRIVAL_ORDER_COLUMNS,
) -> DataFrame:
    """Deduplicate landed rows on ``keys``, keeping the latest according to the ``by`` columns.

    Spark applies the row number filter within each input partition before the shuffle, so a key
    with many versions shuffles only one row per partition.
    """
    latest_first_window = window_by(*keys).orderBy(*map(desc, by))
    ranked_df = df.withColumn("_version", row_number().over(latest_first_window))
    return ranked_df.filter(col("_version") == 1).drop("_version")


# Cache the next two sets of expressions: every job and micro-batch needs them, and building them takes
# thousands of Py4J calls. They are bound to the JVM, so the SparkContext is part of the cache key.
@lru_cache(maxsize=16)
def _cleaned_columns(settings: Settings, _context: SparkContext) -> dict[str, Column]:
    return {
        name: null_if_missing(col(name), settings.missing_marks)
        for name in (*REPORT_FIELDS, "extras")
    }


@lru_cache(maxsize=16)
def _parsed_columns(settings: Settings, _context: SparkContext) -> dict[str, Column]:
    tech = col("tech")
    is_data_only = tech.isin(
        [feed.tech for feed in settings.feeds if not feed.carries_voice]
    )
    availability, volume, traffic = (
        parse_measure(name, col(name), settings) for name in MEASURE_COLUMNS
    )
    return {
        "year_week": week_key(col("week_label")),
        "availability": percent_to_fraction(availability),
        "volume": volume_in_gb(volume, tech, settings.feeds),
        "traffic": coalesce(traffic, when(is_data_only, 0.0)),
        "sector": get_cell_sector(col("cell"), settings.sector_endings),
    }


def _keep_valid_weeks(text_df: DataFrame, strict: bool) -> DataFrame:
    if not strict:
        return text_df.filter(has_valid_week())
    message = concat_ws("", lit("not an ISO week: "), "week_label")
    return text_df.filter(assert_true(has_valid_week(), message).isNull())
