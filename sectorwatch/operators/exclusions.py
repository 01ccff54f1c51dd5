"""Flag cells that are excluded from the worklist.

Excluded cells still count towards their sector's totals and baselines.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import asdict
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit

from sectorwatch.config import Exclusion
from sectorwatch.operators.joins import join_summary

SCOPE_COLUMNS = ("tech", "area_code", "band")
RULE_KEYS = (*SCOPE_COLUMNS, "year_week")


def mark_excluded(cells_df: DataFrame, exclusions: Iterable[Exclusion]) -> DataFrame:
    """Set ``excluded`` on cell rows that match any of the configured exclusions."""
    is_excluded = lit(False)
    for exclusion in exclusions:
        condition = _in_effective_range(
            lit(exclusion.first_week), lit(exclusion.last_week)
        )
        for name, value in asdict(exclusion).items():
            if name in SCOPE_COLUMNS and value is not None:
                condition &= col(name).eqNullSafe(value)
        is_excluded |= condition
    return cells_df.withColumn("excluded", is_excluded)


def mark_excluded_by_table(cells_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Set ``excluded`` from a rules table containing ``rule_id`` and the fields of ``Exclusion``."""
    matched_df = match_rules(
        cells_df.select(*RULE_KEYS).distinct(), rules_df, "left_semi"
    )
    flags_df = matched_df.select(*RULE_KEYS, lit(True).alias("excluded")).distinct()
    return join_summary(cells_df.drop("excluded"), flags_df, RULE_KEYS).fillna(
        {"excluded": False}
    )


def match_rules(
    groups_df: DataFrame, rules_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join ``groups_df``, which must contain ``RULE_KEYS``, to the ``rule_id`` of each matching rule.

    Each group is exploded into all eight wildcard combinations of its scope. This turns the match
    into an equi-join, so it scales to a rules table of any size.
    """
    wildcard = lit(None).cast("string")
    scope_variants = [
        array(*scope)
        for scope in product(*((col(name), wildcard) for name in SCOPE_COLUMNS))
    ]
    rule_scopes_df = rules_df.select(
        "rule_id", array(*SCOPE_COLUMNS).alias("rule_scope"), "first_week", "last_week"
    )
    join_condition = (col("scope") == col("rule_scope")) & _in_effective_range(
        col("first_week"), col("last_week")
    )
    exploded_df = groups_df.withColumn("scope", explode(array(*scope_variants)))
    return exploded_df.join(rule_scopes_df, join_condition, how).drop(
        "scope", "rule_scope", "first_week", "last_week"
    )


def _in_effective_range(first_week: Column, last_week: Column) -> Column:
    week = col("year_week")
    return (first_week.isNull() | (first_week <= week)) & (
        last_week.isNull() | (week <= last_week)
    )
