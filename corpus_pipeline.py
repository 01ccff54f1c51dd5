"""Pipeline that turns raw documents into the token IDs of a training mixture.

Every stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All but
the last return the document columns, with ``n_chars`` recomputed whenever the text changes.

All columns are nullable: documents with null text are rejected in the first stage, a null source is
mixed like any other source, and other nulls pass through. Duplicate rows are deduplicated. Extra
columns are dropped regardless of name. Empty input produces empty output at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from sectorwatch.llm.bpe import encode_documents
from sectorwatch.llm.frames import repartition_if_small
from sectorwatch.llm.jaccard.join import drop_near_duplicates
from sectorwatch.llm.mixing import plan_mixture
from sectorwatch.llm.pii.spans import redact_personal_data
from sectorwatch.llm.quality_rules import clean_documents
from sectorwatch.llm.queries import (
    SOURCE_WEIGHTS,
    production_ranks,
    read_table,
    token_digests,
)
from sectorwatch.session import materialize_result

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules and remove failing lines from the rest."""
    valid_docs = clean_documents(_prepare_documents(docs)).filter("kept")
    return _recompute_char_counts(valid_docs.withColumn("text", col("clean_text")))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each group."""
    return drop_near_duplicates(_prepare_documents(docs))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholder tags. No documents are dropped."""
    return _recompute_char_counts(redact_personal_data(_prepare_documents(docs)))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the source weights, emitting zero to three rows for each."""
    docs = _prepare_documents(docs)
    return plan_mixture(docs, SOURCE_WEIGHTS).apply(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row. ``decoded_sha256`` is the digest of the text decoded back from ``ids``."""
    tokens = encode_documents(
        _prepare_documents(docs), production_ranks(), round_trip=True
    )
    return tokens.select("doc_id", *token_digests(), "ids")


STAGES = [
    ("quality_rules", filter_quality),
    ("near_duplicates", remove_near_duplicates),
    ("personal_data", redact),
    ("source_mix", mix_sources),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run ``STAGES`` on the ``documents`` table in ``sf_dir``, materializing each result as Parquet.

    Once a stage's result is written, its intermediate tables and the previous result are released.
    """

    def run_stages(num_stages: int) -> DataFrame:
        if not num_stages:
            return read_table(spark, sf_dir, "documents")
        _, stage = STAGES[num_stages - 1]
        return materialize_result(
            lambda: stage(spark, run_stages(num_stages - 1), sf_dir)
        )

    return run_stages(len(STAGES))


def _prepare_documents(docs: DataFrame) -> DataFrame:
    return repartition_if_small(docs.select(*DOCUMENT_COLUMNS))


def _recompute_char_counts(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", length("text").cast("bigint")).select(
        *DOCUMENT_COLUMNS
    )
