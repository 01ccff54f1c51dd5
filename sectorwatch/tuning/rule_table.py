"""Audit the manually maintained exclusion rules table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_distinct, isnull, when

from sectorwatch.columns import SECTOR_KEYS
from sectorwatch.operators.alerts import has_alert
from sectorwatch.operators.baselines import in_latest_week
from sectorwatch.operators.exclusions import RULE_KEYS, SCOPE_COLUMNS, match_rules
from sectorwatch.operators.joins import join_summary
from sectorwatch.plans.analysis import SectorAnalysis

_RULE_DEFINITION_COLUMNS = (*SCOPE_COLUMNS, "first_week", "last_week")


def audit_exclusion_rules(analysis: SectorAnalysis, rules: DataFrame) -> DataFrame:
    """Return each exclusion rule's status and the number of alerted sectors it affects.

    ``status`` is the first that applies: ``reversed`` (ends before it starts), ``repeated``
    (duplicates a rule with a lower ID), ``unmatched`` (never matched a reported cell, often due to
    a typo), ``lapsed`` (no match in the latest week) or ``active``. ``alerted_sectors`` counts the
    alerted sectors with at least one cell matching the rule.
    """
    reported_keys = analysis.dated(analysis.rows.select(*RULE_KEYS).distinct())
    match_stats = (
        match_rules(reported_keys, rules)
        .groupBy("rule_id")
        .agg(
            F.max("year_week").alias("last_matched_week"),
            bool_or(in_latest_week()).alias("in_use"),
        )
    )
    alerted_keys = (
        analysis.latest_detail.filter(has_alert())
        .select(*RULE_KEYS, "sector_key")
        .distinct()
    )
    alert_counts = (
        match_rules(alerted_keys, rules)
        .groupBy("rule_id")
        .agg(count_distinct(*SECTOR_KEYS).alias("alerted_sectors"))
    )
    original_ids = rules.groupBy(*_RULE_DEFINITION_COLUMNS).agg(
        F.min("rule_id").alias("original_id")
    )
    status = (
        when(col("last_week") < col("first_week"), "reversed")
        .when(col("original_id") < col("rule_id"), "repeated")
        .when(isnull("last_matched_week"), "unmatched")
        .when(~col("in_use"), "lapsed")
        .otherwise("active")
    )
    return (
        join_summary(rules, original_ids, _RULE_DEFINITION_COLUMNS)
        .join(match_stats, "rule_id", "left")
        .join(alert_counts, "rule_id", "left")
        .select(
            "rule_id", status.alias("status"), "last_matched_week", "alerted_sectors"
        )
        .fillna(0, ["alerted_sectors"])
    )
