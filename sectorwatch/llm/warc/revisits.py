"""Deduplicate WARC payloads using revisit records, and resolve revisits to their originals.

Only headers are shuffled by digest, and map-side aggregation first reduces them to one per digest in
each task. This avoids skew even when a third of all records share the same payload.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, first, length, lit, struct, when

from sectorwatch.llm.frames import materialize_lookup_table
from sectorwatch.llm.warc.files import WARC_HEADER_FIELDS, payload_digest, record_id
from sectorwatch.operators.joins import join_summary
from sectorwatch.session import materialize

# Profile URI that the WARC standard defines for revisits with an identical payload digest.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

_RECORD_COLUMNS = (*WARC_HEADER_FIELDS, "http_head", "payload")


def deduplicate(records: DataFrame, min_payload_bytes: int = 0) -> DataFrame:
    """Keep the response with the largest ``page_id`` for each payload and convert the others to revisits.

    Each revisit gets a new record ID, keeps its HTTP headers and has an empty payload. Existing revisits
    are updated to reference the retained response. Payloads smaller than ``min_payload_bytes`` and other
    record types are unchanged.

    A null ``page_id`` sorts lowest, and ties are broken by latest date, then greatest record ID. Exact
    duplicates of a record are either all retained or all converted. Columns outside the record schema
    are dropped, and empty input produces empty output.
    """
    is_response, is_revisit = (
        col("record_type") == record_type for record_type in ("response", "revisit")
    )
    digest = coalesce(
        "payload_digest", when(is_response, payload_digest(col("payload")))
    )
    records = records.select(*_RECORD_COLUMNS).withColumn("payload_digest", digest)
    is_eligible = is_revisit | is_response & (length("payload") >= min_payload_bytes)
    duplicate_digests = (
        records.filter(is_eligible)
        .groupBy("payload_digest")
        .agg(
            F.max(when(is_response, _record_precedence())).alias("original"),
            count("*").alias("holders"),
        )
        .filter((col("holders") > 1) & col("original").isNotNull())
    )
    revisit_values = {
        "record_type": lit("revisit"),
        "record_id": record_id(
            "record_id", col("original.record_id").alias("original")
        ),
        "profile": lit(IDENTICAL_PAYLOAD_PROFILE),
        "refers_to_record": col("original.record_id"),
        "refers_to_url": col("original.url"),
        "refers_to_date": col("original.date"),
        "payload": lit(b""),
    }
    payload_record_id = when(is_revisit, col("refers_to_record")).otherwise(
        col("record_id")
    )
    needs_update = (
        is_eligible
        & col("original").isNotNull()
        & ~payload_record_id.eqNullSafe(col("original.record_id"))
    )
    updates = {
        name: when(needs_update, value).otherwise(col(name))
        for name, value in revisit_values.items()
    }
    return (
        join_summary(
            records, materialize_lookup_table(duplicate_digests), ["payload_digest"]
        )
        .withColumns(updates)
        .select(*_RECORD_COLUMNS)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Return each record's header fields and its full payload size as ``payload_bytes``.

    For a revisit, ``payload_bytes`` and ``refers_to`` are the payload size and ``page_id`` of the response
    with the same digest. If several responses match, the one that ``deduplicate`` would keep is used.
    Both columns are null if none matches.
    """
    headers = materialize(
        records.select(
            *WARC_HEADER_FIELDS, length("payload").cast("bigint").alias("stored_bytes")
        )
    )
    originals = _group_responses_by_digest(headers).agg(
        F.max(_record_precedence())["page_id"].alias("original_id"),
        F.max("stored_bytes").alias("original_bytes"),
    )
    is_revisit = col("record_type") == "revisit"
    return join_summary(headers, originals, ["payload_digest"]).select(
        *WARC_HEADER_FIELDS,
        when(is_revisit, col("original_bytes"))
        .otherwise(col("stored_bytes"))
        .alias("payload_bytes"),
        when(is_revisit, col("original_id")).alias("refers_to"),
    )


def restore_payloads(records: DataFrame) -> DataFrame:
    """Fill in each revisit's payload from its original response, or with null if the original is missing."""
    records = records.select(*_RECORD_COLUMNS)
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = materialize(records.filter(is_revisit).drop("payload"))
    matching_records = join_summary(
        records,
        materialize_lookup_table(revisits.select("payload_digest").distinct()),
        ["payload_digest"],
        "inner",
    )
    payloads = _group_responses_by_digest(matching_records).agg(
        first("payload").alias("payload")
    )
    return records.filter(~is_revisit).unionByName(
        join_summary(revisits, payloads, ["payload_digest"])
    )


def _record_precedence() -> Column:
    return struct("page_id", "date", "record_id", "url")


def _group_responses_by_digest(records: DataFrame):
    is_response_with_digest = (col("record_type") == "response") & col(
        "payload_digest"
    ).isNotNull()
    return records.filter(is_response_with_digest).groupBy("payload_digest")
