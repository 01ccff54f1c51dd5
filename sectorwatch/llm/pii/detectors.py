"""Candidate PII span detectors and the labeling functions that vote on the spans.

Patterns are anchored at the start of a character run and use possessive quantifiers. They find the same
matches as the backtracking form, but in linear time and without recursion, even on very long alphanumeric runs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    coalesce,
    concat,
    conv,
    flatten,
    forall,
    length,
    lit,
    regexp_count,
    regexp_replace,
    reverse,
    size,
    split,
    struct,
    substr,
    transform,
    when,
)

from sectorwatch.llm.expressions import bind_once, extract_matches, prefix_scan, total

Test = Callable[[Column], Column]

LABELING_FUNCTIONS = ("format", "check", "gazetteer", "cue", "boundary")
SPAN_FEATURES = ("after_label", "enclosed", "opens_sentence", "grouped", "long")
CONTEXT_CHARS = 40

# Gazetteers: common given names, words that indicate a place or organization, and well-known prefixes.
GIVEN_NAMES = (
    "Ahmed|Alice|Ana|Andreas|Anna|Antonio|Barbara|Carlos|Carmen|Charles|Claire|Daniel|David|Elizabeth|"
    "Emily|Emma|Fatima|François|Hans|Isabel|James|Jane|Javier|Jean|Jennifer|John|José|Juan|Julia|Klaus|"
    "Laura|Linda|Luis|Maria|María|Marie|Mary|Michael|Mohammed|Monika|Nathalie|Nicolas|Patricia|Paul|Peter|"
    "Pierre|Priya|Richard|Robert|Sarah|Sophie|Stefan|Susan|Thomas|Ursula|Wei|William|Wolfgang"
)
SURNAME_STOPWORDS = "Avenue|Bank|City|Commons|Company|County|Foundation|Inc|License|Ltd|Road|Street|University"
STREET_TYPES = (
    "Avenue|Ave|Boulevard|Blvd|Court|Drive|Lane|Place|Road|Rd|Square|Street|St|Way"
)
EMAIL_TLDS = "com|de|edu|es|fr|gov|io|net|org|uk"
CARD_ISSUER_PREFIXES = "4|5[1-5]|2[2-7]|3[04-8]|6011|62|65"
IBAN_COUNTRIES = "AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE"
KEY_PREFIXES = "AIza|AKIA|gh[opsu]_|glpat-|sk[-_]|xox[abp]-"

# Context words indicating that the following number or code is not PII.
NON_PII_CUES = "build|checksum|commit|digest|doi|hash|invoice|isbn|md5|order|part|serial|sha\\d*|sku|version"
PHONE_CUES = "call|fax|mobile|phone|tel|telefon|telephone|téléphone|teléfono"


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, i: Column) -> Column:
        weighted = digit.cast("int") * (1 + i % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    checksum = total(transform(reverse(extract_matches(value, "[0-9]")), weight_digit))
    return length(_extract_digits(value)).between(13, 19) & (checksum % 10 == 0)


def _is_ip_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _has_valid_phone_length(value: Column) -> Column:
    return length(_extract_digits(value)).between(8, 15)


def _passes_mod_97(value: Column) -> Column:
    def update_remainder(remainder: Column, character: Column) -> Column:
        number = conv(character, 36, 10).cast("int")
        return (remainder * when(number > 9, 100).otherwise(10) + number) % 97

    rotated = concat(substr(value, lit(5)), F.left(value, lit(4)))
    return (
        aggregate(extract_matches(rotated, "[A-Z0-9]"), lit(0), update_remainder) == 1
    )


def _looks_random(value: Column) -> Column:
    return regexp_count(value, lit("[A-Za-z][0-9]|[0-9][A-Za-z]")) * 10 >= length(value)


@dataclass(frozen=True)
class Detector:
    """The pattern and labeling rules for one format of a ``kind`` of PII.

    ``pattern`` extracts candidates of at least ``min_chars`` from texts that match the cheaper ``hint``
    prefilter. Regardless of the votes, candidates that fail ``checksum`` are dropped and those that satisfy
    ``certain`` are accepted. The regex labeling functions vote on the expected ``format`` and a ``check`` of
    the value, the gazetteer on ``listed`` and ``ruled_out``, and the context function on ``cues`` just
    before the candidate. A labeling function with no rule abstains.
    """

    kind: str
    pattern: str
    hint: str = ""
    min_chars: int = 1
    checksum: Test | None = None
    certain: Test | None = None
    format: str | None = None
    check: Test | None = None
    listed: str | None = None
    ruled_out: str | None = None
    cues: str | None = None


DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        hint="@",
        certain=lambda value: lit(True),
    ),
    Detector(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        hint="[0-9]",
        certain=_is_ip_address,
        check=_is_ip_address,
    ),
    Detector(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        hint="[0-9]",
        min_chars=13,
        checksum=_passes_luhn,
        certain=lambda value: length(_extract_digits(value)) >= 16,
        format=r"^\d{4}([ -]?)(?:\d{4}\1\d{4}\1\d{4}|\d{6}\1\d{4,5})$",
        listed=f"^(?:{CARD_ISSUER_PREFIXES})",
        ruled_out="^[01789]",
        cues="amex|card|carte|karte|kreditkarte|mastercard|tarjeta|visa",
    ),
    Detector(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        hint="[0-9]",
        certain=_has_valid_phone_length,
        check=_has_valid_phone_length,
        ruled_out=r"^\+0",
        cues=PHONE_CUES,
    ),
    Detector(
        "phone",
        r"(?<![\w+.-])(?:\(\d{2,5}\) ?|\d{2,5}[ ./-])\d{2,4}(?:[ .-]\d{2,4}){1,3}+(?![ .-]?\d)",
        hint="[0-9]",
        min_chars=10,
        format=r"^(?:(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}|\(?0[1-9][\d ()/]{9,})$",
        ruled_out=r"^(?:\d{4}-\d\d-\d\d|\d\d[./-]\d\d[./-]\d{4})",
        cues=PHONE_CUES,
    ),
    Detector(
        "email",
        r"(?<![\w.+-])[\w.+-]++ ?[\[(]at[\])] ?[\w-]++(?:(?:\.| ?[\[(]dot[\])] ?)[\w-]++)++",
        hint=r"[\[(]at[\])]",
        listed=rf"\b(?:{EMAIL_TLDS})$",
        cues="contact|correo|courriel|email|mail|write",
    ),
    Detector(
        "national_id",
        r"(?<![\d-])\d{3}-\d\d-\d{4}(?!-?\d)",
        hint="[0-9]",
        format=r"^(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)",
        cues="social security|ssn|taxpayer",
    ),
    Detector(
        "iban",
        r"(?<![A-Z0-9])[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}+(?: ?[0-9][A-Z0-9]{0,2})?+(?![A-Za-z0-9])",
        hint="[0-9]",
        min_chars=15,
        checksum=_passes_mod_97,
        format=r"^(?:\S++|(?:\S{4} )++\S{1,4})$",
        listed=f"^(?:{IBAN_COUNTRIES})",
        cues="account|compte|cuenta|iban|konto",
    ),
    Detector(
        "secret",
        r"(?<![\w-])[\w-]{20,}+",
        hint="[0-9]",
        check=_looks_random,
        listed=f"^(?:{KEY_PREFIXES})",
        ruled_out=r"^(?:\D++|\d++|\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12})$",
        cues="apikey|bearer|key|password|passwort|secret|token",
    ),
    Detector(
        "address",
        rf"(?<![\w.,])\d{{1,5}}(?: \p{{Lu}}\p{{Ll}}++){{1,3}} (?:{STREET_TYPES})\b",
        hint="[0-9]",
        format=r"^[1-9]",
        cues="address|deliver|lives|resides|ship",
    ),
    Detector(
        "name",
        r"\p{Lu}(?<!\p{L}.)\p{Ll}++ (?:\p{Lu}\. )?\p{Lu}\p{Ll}++(?! \p{Lu}\p{Ll})",
        listed=f"^(?:{GIVEN_NAMES}) ",
        ruled_out=rf" (?:{SURNAME_STOPWORDS})$|^(\S+) \1$",
        cues="dear|dr|frau|herr|madame|monsieur|mr|mrs|ms|mx|name|prof|señor|señora|signed",
    ),
)


def candidates(text: Column, detectors: tuple[Detector, ...] = DETECTORS) -> Column:
    """Return all candidate spans in a non-null text.

    Each has its ``detector`` index, ``start`` and ``end`` in code points, ``certain``, the ``votes``
    of the ``LABELING_FUNCTIONS`` (1, -1, or 0 to abstain) and its ``SPAN_FEATURES`` as ``traits`` (1 or 0).
    """
    hints = sorted({detector.hint for detector in detectors})

    def run_detectors(hint_matches: Column) -> Column:
        candidate_arrays = [
            when(
                hint_matches[hints.index(detector.hint)],
                _extract_candidates(text, detector_index, detector),
            )
            for detector_index, detector in enumerate(detectors)
        ]
        return flatten(array_compact(array(*candidate_arrays)))

    return transform(
        bind_once(array(*(text.rlike(hint) for hint in hints)), run_detectors),
        _with_context_features,
    )


def _extract_candidates(
    text: Column, detector_index: int, detector: Detector
) -> Column:
    """Return one detector's matches, or null if there are none. Offsets are derived from the gaps between matches."""

    def build_candidates(values: Column, gaps: Column) -> Column:
        def build_candidate(end: Column, i: Column) -> Column:
            value = values[i]
            left_context = F.right(gaps[i], lit(CONTEXT_CHARS))
            candidate = struct(
                lit(detector_index).alias("detector"),
                end.alias("end"),
                value.alias("value"),
                left_context.alias("before"),
                F.left(gaps[i + 1], lit(2)).alias("after"),
                (detector.certain(value) if detector.certain else lit(False)).alias(
                    "certain"
                ),
                array(*_compute_votes(detector, value, left_context)).alias("votes"),
            )
            has_min_length = length(value) >= detector.min_chars
            return when(
                (
                    has_min_length & detector.checksum(value)
                    if detector.checksum
                    else has_min_length
                ),
                candidate,
            )

        strides = transform(values, lambda value, i: length(gaps[i]) + length(value))
        return array_compact(
            transform(
                prefix_scan(strides, lambda left, right: left + right), build_candidate
            )
        )

    def locate_matches(values: Column) -> Column:
        gaps = split(text, detector.pattern)
        return when(
            size(values) > 0,
            bind_once(gaps, lambda bound_gaps: build_candidates(values, bound_gaps)),
        )

    return bind_once(extract_matches(text, detector.pattern), locate_matches)


def _compute_votes(
    detector: Detector, value: Column, left_context: Column
) -> list[Column]:
    def to_vote(passed: Column) -> Column:
        return when(passed, 1).otherwise(-1)

    def vote_by_patterns(
        text: Column, negative_pattern: str | None, positive_pattern: str | None
    ) -> Column:
        vote = (
            when(text.rlike(positive_pattern), 1).otherwise(0)
            if positive_pattern
            else lit(0)
        )
        return (
            when(text.rlike(negative_pattern), -1).otherwise(vote)
            if negative_pattern
            else vote
        )

    def build_cue_pattern(cues: str | None, max_words_between: int) -> str | None:
        return (
            cues
            and rf"(?iu)(?<!\p{{L}})(?:{cues})(?:\P{{L}}++\p{{L}}++){{0,{max_words_between}}}\P{{L}}*+\z"
        )

    return [
        to_vote(value.rlike(detector.format)) if detector.format else lit(0),
        to_vote(detector.check(value)) if detector.check else lit(0),
        vote_by_patterns(value, detector.ruled_out, detector.listed),
        vote_by_patterns(
            left_context,
            build_cue_pattern(NON_PII_CUES, 1),
            build_cue_pattern(detector.cues, 2),
        ),
    ]


def _with_context_features(match: Column) -> Column:
    """Add the start offset, boundary vote and span features, which are computed the same way for all detectors."""
    value = match["value"]
    left_context = match["before"]
    is_mid_token = left_context.rlike(r"[\p{L}\p{N}/#]\z") | match["after"].rlike(
        r"^(?:[\p{L}\p{N}]|[./]\p{N})"
    )
    features = array(
        left_context.rlike(r"""[:=]\s*+["']?\z"""),
        left_context.rlike(r"""["'(<\[]\z"""),
        left_context.rlike(r"(?:^|[.!?] |\n)\z"),
        value.rlike("[ .-]"),
        length(value) >= 32,
    )
    return struct(
        match["detector"].alias("detector"),
        (match["end"] - length(value)).alias("start"),
        match["end"].alias("end"),
        match["certain"].alias("certain"),
        array_append(match["votes"], -is_mid_token.cast("int")).alias("votes"),
        features.cast("array<int>").alias("traits"),
    )
