"""PII detection and redaction. Both are row-level transformations and need no shuffle."""

from __future__ import annotations

import codecs

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    col,
    concat,
    concat_ws,
    decode,
    element_at,
    encode,
    greatest,
    length,
    lit,
    size,
    sort_array,
    struct,
    transform,
    upper,
    when,
)

from sectorwatch.functions.constants import constant_array
from sectorwatch.llm.expressions import bind_once, null_to_empty, prefix_scan
from sectorwatch.llm.frames import with_struct_fields
from sectorwatch.llm.pii.detectors import candidates
from sectorwatch.llm.pii.learning import SpanClassifier, fit_span_classifier


def find_personal_data(
    docs: DataFrame, classifier: SpanClassifier | None = None
) -> DataFrame:
    """Add a ``spans`` column with the PII found in each ``text``, sorted by start offset.

    A span has ``kind``, ``start`` and ``end`` (code points, end exclusive), ``probability`` and
    ``certain``. Well-formed emails, IP addresses, card numbers and international phone numbers are
    certain and always reported, even where kinds overlap. The ``classifier``, fitted on ``docs`` by
    default, adds candidates with a probability above 0.5 unless they are nested in another span.

    Null or empty text has no spans, and long text is never truncated. Duplicate rows each count in
    training and get the same spans. No other column is read, and empty input gives empty output.
    """
    return with_struct_fields(
        docs,
        struct(_detect_spans(classifier or fit_span_classifier(docs)).alias("spans")),
    )


def redact_personal_data(
    docs: DataFrame, classifier: SpanClassifier | None = None
) -> DataFrame:
    """Replace the spans that ``find_personal_data`` detects in ``text`` with tags such as ``[EMAIL]``.

    Overlapping spans are merged and take the first span's tag. Text without spans, including null text,
    is unchanged. All rows and other columns are preserved.
    """
    spans = _detect_spans(classifier or fit_span_classifier(docs))
    return with_struct_fields(
        docs,
        struct(
            bind_once(
                spans, lambda bound_spans: _redact(col("text"), bound_spans)
            ).alias("text")
        ),
    )


def _detect_spans(classifier: SpanClassifier) -> Column:
    kinds = constant_array(detector.kind for detector in classifier.detectors)

    def score_candidate(candidate: Column) -> Column:
        span = struct(
            kinds[candidate["detector"]].alias("kind"),
            *(candidate[name].alias(name) for name in ("start", "end", "certain")),
            classifier.probability(candidate).alias("probability"),
        )
        sort_key = struct(
            candidate["start"],
            -candidate["end"],
            ~candidate["certain"],
            candidate["detector"],
        )
        return struct(sort_key.alias("order"), span.alias("span"))

    def drop_nested_spans(spans: Column, max_ends: Column) -> Column:
        return F.filter(
            spans, lambda span, i: span["certain"] | (span["end"] > max_ends[i])
        )

    scored = transform(
        candidates(null_to_empty("text"), classifier.detectors), score_candidate
    )
    accepted = F.filter(
        sort_array(scored)["span"],
        lambda span: span["certain"] | (span["probability"] > 0.5),
    )
    return bind_once(
        accepted,
        lambda spans: bind_once(
            _max_preceding_ends(spans),
            lambda max_ends: drop_nested_spans(spans, max_ends),
        ),
    )


def _max_preceding_ends(spans: Column) -> Column:
    """Return the maximum end offset of the spans preceding each span, followed by the overall maximum."""
    return array_prepend(prefix_scan(spans["end"], greatest), 0)


def _redact(text: Column, spans: Column) -> Column:
    # UTF-32 uses four bytes per code point, so slicing does not have to scan from the start of the text.
    byte_order_mark = lit(codecs.BOM_UTF32_BE)

    def replace_spans(utf32_bytes: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return decode(
                concat(
                    byte_order_mark,
                    utf32_bytes.substr(4 * start + 1, 4 * (end - start)),
                ),
                "UTF-32",
            )

        def build_tagged_segment(span: Column, i: Column) -> Column:
            segment = concat(
                slice_text(max_ends[i], span["start"]),
                lit("["),
                upper(span["kind"]),
                lit("]"),
            )
            return when(span["start"] >= max_ends[i], segment)

        return concat_ws(
            "",
            transform(spans, build_tagged_segment),
            slice_text(element_at(max_ends, -1), length(text)),
        )

    redacted = bind_once(
        encode(text, "UTF-32"),
        lambda utf32_bytes: bind_once(
            _max_preceding_ends(spans),
            lambda max_ends: replace_spans(utf32_bytes, max_ends),
        ),
    )
    return when(size(spans) == 0, text).otherwise(redacted)
