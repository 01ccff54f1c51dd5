"""Mix sources to target weights using capped water-filling.

Each source is allocated a share of the word budget proportional to its weight, capped at ``max_epochs``
epochs. Budget that a capped source cannot supply is redistributed to the others until none exceeds its cap.
Each source is then repeated for its full epochs, and the remainder is sampled in seeded hash order.

The plan has one row per source. Applying it needs only a document's source and id, so large sources
do not cause task skew.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    shiftright,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from sectorwatch.functions.constants import constant_array, map_lookup
from sectorwatch.llm.expressions import WORD_PATTERN, null_to_empty
from sectorwatch.llm.frames import materialize_lookup_table
from sectorwatch.operators.joins import join_summary
from sectorwatch.operators.ranking import with_rank
from sectorwatch.session import materialize

Weights = Mapping[str | None, float] | Sequence[float]

SAMPLE_HASH_BITS = 48
# Number of leading hash bits resolved after each step of the radix search for a source's sampling threshold.
RADIX_PREFIX_BITS = (8, 24, SAMPLE_HASH_BITS)


@dataclass(frozen=True)
class MixturePlan:
    """A sampling plan that determines how many copies of each document the mixture contains.

    ``sources`` has ``source``, ``weight``, ``source_size``, ``target``, ``passes`` (full epochs) and
    ``last_draw`` (the highest sampling hash that gets an extra copy). ``sizes`` has each document's
    word count (``size``) and sampling hash (``draw``).
    """

    sources: DataFrame
    sizes: DataFrame
    seed: int

    def allocation(self) -> DataFrame:
        """Return each document's ``size``, ``copies`` and words ``taken``, with its source's size and target."""
        return join_summary(self.sizes, self.sources, ["source"]).select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (col("size") * _copy_count()).alias("taken"),
            "source",
            _copy_count().alias("copies"),
        )

    def apply(self, docs_df: DataFrame) -> DataFrame:
        """Return the mixed corpus, with each row of ``docs_df`` repeated unchanged by its planned copy count."""
        hashed_df = docs_df.select(
            struct("*").alias("row"), "source", _sample_hash(self.seed)
        )
        copies = explode(array_repeat(lit(True), _copy_count()))
        return (
            join_summary(hashed_df, self.sources, ["source"])
            .select("row", copies)
            .select("row.*")
        )


def plan_mixture(
    docs_df: DataFrame,
    weights: Weights,
    max_epochs: float = 3,
    budget_share: float = 1,
    seed: int = 0,
) -> MixturePlan:
    """Plan a mixture of ``docs_df`` with ``budget_share`` times its total word count.

    ``weights`` maps sources to weights, and unlisted sources get weight 0. A sequence is assigned round-robin
    to the sources in code-point order, null last. If the caps make the budget unreachable, every source with
    a positive weight is sampled to its cap. Each source ends up within half a document of its target.

    A null source is treated like any other. Null or empty texts have size 0, and long texts are not
    truncated. Rows with the same ``doc_id`` are all counted and share one sampling hash; if the id is null,
    the text is hashed instead. Empty input gives an empty mixture. Other columns are left unchanged.
    """
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, max_epochs, budget_share) < 0:
        raise ValueError(
            "give at least one weight; weights, epochs and budget cannot be negative"
        )
    word_count = regexp_count(null_to_empty("text"), lit(WORD_PATTERN)).cast("bigint")
    sizes_df = materialize(
        docs_df.select("doc_id", "source", word_count.alias("size"), _sample_hash(seed))
    )
    sources_df = materialize(
        _assign_weights(
            sizes_df.groupBy("source").agg(F.sum("size").alias("source_size")), weights
        )
    )

    cap = col("source_size") * float(max_epochs)
    target = least(
        cap, col("weight") * _compute_words_per_weight(sources_df, cap, budget_share)
    )
    full_epochs = floor(target / greatest("source_size", lit(1))).cast("int")
    sources_df = sources_df.withColumns({"target": target, "passes": full_epochs})
    remainder_df = sources_df.select(
        "source", (col("target") - col("passes") * col("source_size")).alias("owed")
    )
    thresholds_df = _find_sampling_thresholds(
        sizes_df, remainder_df.filter(col("owed") > 0)
    )
    return MixturePlan(
        materialize_lookup_table(join_summary(sources_df, thresholds_df, ["source"])),
        sizes_df,
        seed,
    )


def _sample_hash(seed: int) -> Column:
    hash_key = coalesce(col("doc_id").cast("string"), "text")
    return shiftrightunsigned(
        xxhash64(lit(seed), hash_key), 64 - SAMPLE_HASH_BITS
    ).alias("draw")


def _copy_count() -> Column:
    return col("passes") + when(col("draw") <= col("last_draw"), 1).otherwise(0)


def _assign_weights(sources_df: DataFrame, weights: Weights) -> DataFrame:
    source = col("source")
    if isinstance(weights, Mapping):
        mapped_weight = map_lookup(
            source,
            {name: value for name, value in weights.items() if name is not None},
            "double",
        )
        weight = when(source.isNull(), float(weights.get(None, 0))).otherwise(
            mapped_weight
        )
        return sources_df.withColumn("weight", coalesce(weight, lit(0.0)))
    weight = constant_array(weights, "double")[(col("position") - 1) % len(weights)]
    return (
        with_rank(sources_df, ["source"], ascending=True)
        .withColumn("weight", weight)
        .drop("position")
    )


def _compute_words_per_weight(
    sources_df: DataFrame, cap: Column, budget_share: float
) -> float:
    """Return the words allocated per unit of weight to sources below their ``cap`` (the water-filling level)."""
    level = 0.0
    while True:
        is_capped = cap <= col("weight") * level
        total_words, capped_words, uncapped_weight = sources_df.agg(
            F.sum("source_size"),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        next_level = (
            (total_words * budget_share - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return level
        level = next_level


def _find_sampling_thresholds(
    sizes_df: DataFrame, remainder_df: DataFrame
) -> DataFrame:
    """Find each source's hash threshold at which the cumulative word count is closest to its remainder (``owed``).

    Uses radix selection. Each step sums word counts by hash prefix and narrows to the bucket where the
    running total exceeds the remainder, so no window runs over all of a source's documents.
    """
    boundary_df = remainder_df.withColumn("prefix", lit(0).cast("bigint"))
    suffix_bits = SAMPLE_HASH_BITS
    words_before = F.sum("words").over(
        Window.partitionBy("source").orderBy("prefix")
    ) - col("words")
    for prefix_bits in RADIX_PREFIX_BITS:
        prefixed_df = sizes_df.withColumn("prefix", shiftright("draw", suffix_bits))
        matched_df = join_summary(
            prefixed_df,
            materialize_lookup_table(boundary_df),
            ["source", "prefix"],
            "inner",
        )
        suffix_bits = SAMPLE_HASH_BITS - prefix_bits
        buckets_df = matched_df.groupBy(
            "source", shiftright("draw", suffix_bits).alias("prefix")
        ).agg(F.sum("size").alias("words"), F.max("owed").alias("owed"))
        boundary_df = buckets_df.withColumn("owed", col("owed") - words_before).filter(
            (col("owed") >= 0) & (col("owed") < col("words"))
        )
    overshoots = 2 * col("owed") < col("words")
    return boundary_df.select(
        "source", (col("prefix") - overshoots.cast("int")).alias("last_draw")
    )
