"""Batch jobs that run the corpus operators over full tables with production settings.

The tables are stored in one directory as ``<name>.parquet``: ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, quality, toxic), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

import os
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_sort,
    bool_or,
    col,
    concat,
    concat_ws,
    crc32,
    regexp_extract,
    sha2,
    size,
    substring_index,
    transform,
)

from sectorwatch.filesystem import HadoopPath
from sectorwatch.llm.bpe import encode_documents, read_ranks
from sectorwatch.llm.frames import repartition_if_small
from sectorwatch.llm.jaccard.join import cluster_by_jaccard
from sectorwatch.llm.licenses.scan import scan_licenses
from sectorwatch.llm.mixing import plan_mixture
from sectorwatch.llm.neighbours import search_neighbours
from sectorwatch.llm.pii.detectors import DETECTORS
from sectorwatch.llm.pii.spans import find_personal_data
from sectorwatch.llm.quality_classifier import score_documents
from sectorwatch.llm.quality_rules import LINE_RULES, clean_documents
from sectorwatch.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from sectorwatch.llm.warc.files import (
    read_archives,
    build_response_records,
    write_archives,
)
from sectorwatch.llm.warc.revisits import deduplicate, resolve_revisits
from sectorwatch.operators.joins import join_summary
from sectorwatch.session import resolve_output_folder

URL_RULES = (
    UrlRule(ALLOW, "com"),
    UrlRule(BLOCK, "example.com", "/en/"),
    UrlRule(ALLOW, "www.example.com", "/en/"),
    UrlRule(BLOCK, "net", "/es/"),
    UrlRule(BLOCK, "net", "/fr/"),
)
SOURCE_WEIGHTS = (5, 2, 1)
VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table by name, repartitioning it if it is small."""
    return repartition_if_small(
        spark.read.parquet((HadoopPath(spark, data_dir) / f"{name}.parquet").pattern)
    )


def production_ranks(tokenizer_dir: str | None = None) -> dict[bytes, int]:
    """Load the multilingual vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return read_ranks(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked.

    A page whose path ends in the id of a labelled document inherits that label: it is ``bad`` if the
    document is low quality or toxic. All other pages are unlabelled.
    """
    is_bad = (col("quality") == 0) | (col("toxic") == 1)
    labels = read_table(spark, data_dir, "labels").filter(col("doc_id").isNotNull())
    doc_labels_df = labels.groupBy("doc_id").agg(bool_or(is_bad).alias("bad"))
    doc_id = regexp_extract(
        "url", r"^[^?#]*/([0-9]++)(?:\.\w++|/)?(?:[?#]|\z)", 1
    ).try_cast("bigint")
    pages = read_table(spark, data_dir, "pages").select(
        "page_id", "url", doc_id.alias("doc_id")
    )
    return classify_urls(join_summary(pages, doc_labels_df, ["doc_id"]), URL_RULES)


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 neighbours by inner product for every vector whose id is divisible by 20."""
    vectors = read_table(spark, data_dir, "embeddings")
    return search_neighbours(vectors, vectors.filter(col("vec_id") % 20 == 0), k=20)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation, with source weights cycling through 5, 2, 1 and at most three epochs."""
    return plan_mixture(
        read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS
    ).allocation()


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being high quality, holding out a third of the labels for evaluation."""
    is_held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out)
    scores = score_documents(
        read_table(spark, data_dir, "documents"),
        labels.select("doc_id", col("quality").alias("label")),
    )
    predicted = (col("score") >= 0.5).cast("int")
    return scores.select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count, with digests of its token ids and decoded bytes."""
    docs = read_table(spark, data_dir, "documents")
    return encode_documents(
        docs, production_ranks(tokenizer_dir), round_trip=True
    ).select("doc_id", *token_digests())


def token_digests() -> list[Column]:
    """Return columns for the token count and the SHA-256 digests of ``ids`` and ``decoded``."""
    return [
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    ]


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives with deduplicated payloads, then read back and list the records."""
    output_path = resolve_output_folder(spark, output_dir).path
    records = build_response_records(
        read_table(spark, data_dir, "pages"), f"{datetime.now(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    write_archives(deduplicate(records), output_path)
    digest = substring_index("payload_digest", ":", -1).alias("payload_digest")
    resolved_df = resolve_revisits(read_archives(spark, output_path))
    return resolved_df.select(
        "page_id", "payload_bytes", digest, "record_type", "refers_to"
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's cluster and link count, at a Jaccard threshold of 0.8 on five-word shingles."""
    return cluster_by_jaccard(read_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics, whether it passes the quality rules, and how much cleaning removes."""
    return clean_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "lost_share",
        *(f"n_{rule}_lines" for rule in LINE_RULES),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest of the ``certain`` spans."""

    def filter_by_kind(spans: Column, kind: str) -> Column:
        return F.filter(spans, lambda span: span["kind"] == kind)

    def format_spans(spans: Column) -> Column:
        kinds = dict.fromkeys(detector.kind for detector in DETECTORS)
        ordered_spans = concat(*(filter_by_kind(spans, kind) for kind in kinds))
        entries = transform(
            ordered_spans,
            lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return array_join(entries, ",")

    certain_spans = F.filter("spans", lambda span: span["certain"])
    certain_kinds = [detector.kind for detector in DETECTORS if detector.certain]
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            size(filter_by_kind(certain_spans, kind)).cast("bigint").alias(f"n_{kind}")
            for kind in certain_kinds
        ),
        sha2(format_spans(certain_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document, with every match formatted as ``license:start:end``."""
    licenses = array_sort(array_distinct(col("findings.license")))
    spans = transform(
        "findings",
        lambda finding: concat_ws(
            ":", finding["license"], finding["start"], finding["end"]
        ),
    )
    reworded_findings = F.filter(
        "findings",
        lambda finding: size(concat(finding["missing_words"], finding["added_words"]))
        > 0,
    )
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        array_join(licenses, ",").alias("licenses"),
        size("findings").cast("bigint").alias("n_statements"),
        size(reworded_findings).cast("bigint").alias("n_reworded"),
        array_join(spans, ",").alias("spans"),
    )
