"""URL classification using manual rules, with a learned tree of path templates as the fallback.

Each host has a tree that is built one split at a time, with no depth limit. Variable segments become
wildcards, and sibling branches with statistically indistinguishable labels are merged, so their subtrees
pool their counts. A template is blocked when its smoothed bad-page rate (its *purity*) is high.

Pages are first aggregated by host and normalized path (``shape``), and the tree is built with aggregations
and joins over those counts. No task has to hold all of a host's data in memory.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_max,
    array_remove,
    btrim,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    flatten,
    floor,
    format_string,
    get,
    least,
    lit,
    posexplode,
    regexp_extract,
    regexp_replace,
    sha2,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    substring_index,
    transform,
    translate,
    try_divide,
    unhex,
    when,
)

from sectorwatch.functions.constants import map_lookup
from sectorwatch.llm.expressions import bind_once, null_to_empty
from sectorwatch.llm.frames import materialize_lookup_table, union_all
from sectorwatch.operators.joins import join_summary
from sectorwatch.operators.shaping import create_empty_df
from sectorwatch.session import materialize

ALLOW, BLOCK = "allow", "block"

# Wildcard for low-frequency segments. Merged branches are labelled by their first segment, e.g. "<news|...>".
RARE_SEGMENT_WILDCARD = "<any>"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_IDENTIFIER_PATTERN = r"(?<![\w-])(?=[\p{XDigit}-]*[a-fA-F])(?=[\p{XDigit}-]*\d)[\p{XDigit}-]{8,}+(?![\w-])"
_COUNT_COLUMNS = ("pages", "labelled", "bad")


@dataclass(frozen=True)
class UrlRule:
    """A verdict for URLs on a lower-case ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class TemplateSettings:
    """Parameters for building and scoring the template tree.

    A segment with fewer than ``min_pages`` pages becomes a wildcard. Siblings are merged unless their
    bad-page rate differs from the pooled sibling rate by at least ``min_z`` standard errors. Those that
    differ are bucketed by rate into bins of ``band_width`` and merged within each bin. Rates are smoothed
    with ``prior_pages`` pseudo-counts at the rate of the surrounding branches, and a template is blocked
    when its smoothed rate is at least ``max_purity``.
    """

    min_pages: int = 5
    min_z: float = 2.58
    band_width: float = 0.15
    prior_pages: float = 5.0
    max_purity: float = 0.7


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    settings: TemplateSettings = TemplateSettings(),
) -> DataFrame:
    """Classify ``pages`` (``page_id``, ``url``, and ``bad``: true, false, or null if unlabelled).

    Returns ``page_id``, ``host``, ``path``, the longest matching ``rule``, the ``verdict``, and the URL's
    ``template`` and ``purity``. Ties between rules of equal length go to the blocking rule.

    A URL that is null or lacks ``://`` gets an empty host and path. URLs are never truncated, and
    duplicate rows are each counted and classified. Without labels, only rules can block. Other columns
    are dropped, and empty input produces empty output.
    """
    host, path = (
        regexp_extract(null_to_empty("url"), _HOST_AND_PATH_PATTERN, group)
        for group in (1, 2)
    )
    host = translate(host, string.ascii_uppercase, string.ascii_lowercase)
    parsed = pages.select(
        "page_id",
        "bad",
        host.alias("host"),
        path.alias("path"),
        _normalize_path(path).alias("shape"),
    )
    shape_counts = parsed.groupBy("host", "shape").agg(
        count("*").alias("pages"),
        count("bad").alias("labelled"),
        count_if("bad").alias("bad"),
    )
    templates = materialize_lookup_table(build_url_templates(shape_counts, settings))
    matched = join_summary(parsed, templates, ["host", "shape"]).withColumn(
        "fit", _match_longest_rule(rules)
    )
    template_verdict = when(col("purity") >= settings.max_purity, BLOCK).otherwise(
        ALLOW
    )
    verdict = coalesce("fit.verdict", template_verdict).alias("verdict")
    return matched.select(
        "page_id", "host", "path", "fit.rule", verdict, "template", "purity"
    )


def build_url_templates(
    shape_counts: DataFrame, settings: TemplateSettings = TemplateSettings()
) -> DataFrame:
    """Compute the ``template`` and ``purity`` of each ``host`` and ``shape`` from their page counts."""
    # Append an empty segment so that paths ending at an internal node get their own leaf.
    segments = array_append(array_remove(split("shape", "/"), ""), "")
    shape_counts = materialize(shape_counts.withColumn("segments", segments))
    labelled, bad = shape_counts.agg(F.sum("labelled"), F.sum("bad")).first()
    # Cap the prior so that a high global bad-page rate alone cannot block a host.
    global_prior = min(bad / labelled, 0.5) if labelled else 0.0
    frontier = shape_counts.withColumns(
        {"template": col("host"), "prior": lit(global_prior)}
    )
    at_leaf = size("segments") == 0
    completed_dfs = [create_empty_df(frontier.sparkSession, frontier.schema)]
    while not frontier.isEmpty():
        advanced = materialize(_advance_past_next_split(frontier, settings))
        completed_dfs.append(advanced.filter(at_leaf))
        frontier = advanced.filter(~at_leaf)
    assignments = union_all(completed_dfs)
    purity = _smoothed_bad_rate(col("bad"), col("labelled"), settings).alias("purity")
    leaves = _aggregate_counts(assignments, "template").select("template", purity)
    return join_summary(
        assignments.select("host", "shape", "template"), leaves, ["template"]
    )


def _normalize_path(path: Column) -> Column:
    """Collapse and trim slashes, and replace IDs and numbers with wildcards."""
    trimmed = btrim(regexp_replace(path, "/+", "/"), lit("/"))
    return regexp_replace(
        regexp_replace(trimmed, _IDENTIFIER_PATTERN, "<id>"), "[0-9]+", "<n>"
    )


def _advance_past_next_split(
    frontier: DataFrame, settings: TemplateSettings
) -> DataFrame:
    """Advance each shape past the next level where its template splits or ends, consuming ``segments``.

    Until that level, all shapes in a template follow the same branches and keep their prior, so a common
    prefix of any length takes a single iteration.
    """
    # Key nodes by hash to avoid copying the template string for every segment of a long path.
    nodes = frontier.withColumn("node", unhex(sha2("template", 256)))
    exploded = nodes.select(
        "node",
        "prior",
        *_COUNT_COLUMNS,
        posexplode("segments").alias("level", "segment"),
    )
    assignments, branches = _build_branches(exploded, settings)
    shared_labels = sort_array(
        collect_list(when(~col("forks"), struct("level", "label")))
    )
    split_level = F.min(when(col("forks"), col("level")))
    prefixes = branches.groupBy("node").agg(
        split_level.alias("level"),
        F.slice(shared_labels["label"], 1, split_level).alias("stem"),
    )
    transitions = join_summary(assignments, branches, ["node", "level", "name"])
    at_split = join_summary(nodes, prefixes, ["node"]).withColumn(
        "segment", get("segments", "level")
    )
    updates = {
        "template": concat_ws("/", "template", "stem", "label"),
        "prior": coalesce("branch_prior", "prior"),
        "segments": F.slice("segments", col("level") + 2, size("segments")),
    }
    return (
        join_summary(at_split, transitions, ["node", "level", "segment"])
        .withColumns(updates)
        .select(frontier.columns)
    )


def _build_branches(
    exploded: DataFrame, settings: TemplateSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the branch ``name`` for each ``node``, ``level`` and ``segment``, and the branches themselves.

    Each branch has a ``label``, a prior, and a ``forks`` flag that is true if it has siblings or ends the
    path. The prior excludes the branch's own labelled pages, so none is double-counted down the tree.
    """
    segment = col("segment")
    children = materialize(_aggregate_counts(exploded, "node", "level", "segment"))
    level_totals = children.groupBy("node", "level").agg(
        *(F.sum(name).alias(f"family_{name}") for name in _COUNT_COLUMNS)
    )
    labelled, bad = col("labelled"), col("bad")
    sibling_labelled = col("family_labelled") - labelled
    sibling_bad = col("family_bad") - bad

    pooled_rate = try_divide("family_bad", "family_labelled")
    std_error = sqrt(
        pooled_rate
        * (1 - pooled_rate)
        * labelled
        * try_divide(sibling_labelled, "family_labelled")
    )
    is_significant = (
        try_divide(F.abs(bad - labelled * pooled_rate), std_error) >= settings.min_z
    )
    branch_name = (
        when(segment == "", segment)
        .when(
            col("pages") < least("family_pages", lit(settings.min_pages)),
            RARE_SEGMENT_WILDCARD,
        )
        .when(
            is_significant,
            format_string(
                "band %d", floor(try_divide(bad, labelled) / settings.band_width)
            ),
        )
        .otherwise("like the family")
    )
    assignments = join_summary(children, level_totals, ["node", "level"]).withColumn(
        "name", branch_name
    )
    merged = assignments.groupBy(
        "node", "level", "name", "family_pages", "family_labelled", "family_bad"
    ).agg(
        *_count_aggregations(),
        F.min("segment").alias("first_segment"),
        count("*").alias("segments"),
    )
    label = (
        when(col("name") == RARE_SEGMENT_WILDCARD, RARE_SEGMENT_WILDCARD)
        .when(col("segments") == 1, col("first_segment"))
        .otherwise(format_string("<%s|...>", "first_segment"))
    )
    branches = merged.select(
        "node",
        "level",
        "name",
        label.alias("label"),
        ((col("pages") < col("family_pages")) | (col("name") == "")).alias("forks"),
        _smoothed_bad_rate(sibling_bad, sibling_labelled, settings).alias(
            "branch_prior"
        ),
    )
    return assignments.select("node", "level", "segment", "name"), branches


def _count_aggregations() -> list[Column]:
    return [
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS),
        F.max("prior").alias("prior"),
    ]


def _aggregate_counts(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(*_count_aggregations())


def _smoothed_bad_rate(
    bad: Column, labelled: Column, settings: TemplateSettings
) -> Column:
    return try_divide(
        bad + settings.prior_pages * col("prior"), labelled + settings.prior_pages
    )


def _match_longest_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the longest ``rule`` matching ``host`` and ``path``, with its ``verdict``, via host suffix lookup."""
    rules_by_host: dict[str, list[dict]] = {}
    for rule in rules:
        name = rule.host + rule.path
        entry = {
            "length": len(name),
            "verdict": rule.verdict,
            "rule": name,
            "path": rule.path,
        }
        rules_by_host.setdefault(rule.host, []).append(entry)
    max_host_labels = max((host.count(".") + 1 for host in rules_by_host), default=1)
    suffixes = array(
        *(
            substring_index("host", ".", -num_labels)
            for num_labels in range(1, max_host_labels + 1)
        )
    )
    entry_type = "array<struct<length:int,verdict:string,rule:string,path:string>>"
    host_rules = flatten(
        array_compact(
            transform(
                suffixes, lambda suffix: map_lookup(suffix, rules_by_host, entry_type)
            )
        )
    )
    return bind_once(
        col("path"),
        lambda path: array_max(
            F.filter(host_rules, lambda r: path.startswith(r["path"]))
        ),
    )
