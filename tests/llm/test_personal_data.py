"""Tests for PII detection and redaction. All names, addresses, numbers and keys are synthetic."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql.functions import lit

from sectorwatch.llm.pii.learning import estimate_reliabilities, fit_span_classifier
from sectorwatch.llm.pii.spans import find_personal_data, redact_personal_data
from sectorwatch.llm.queries import personal_data
from tests.llm.corpus import (
    assert_no_python_udfs,
    collect_by_id,
    documents,
    generate_text,
)

CARD_NUMBER = "4111111111111111"


def digits(value: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", value)]


def is_card(value: str) -> bool:
    luhn_terms = [
        sum(divmod(digit * (1 + i % 2), 10))
        for i, digit in enumerate(reversed(digits(value)))
    ]
    return 16 <= len(luhn_terms) <= 19 and sum(luhn_terms) % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 8 <= len(digits(value)) <= 15,
    ),
}


def find_reference_spans(text: str | None) -> list[str]:
    return [
        f"{kind}:{match.start()}:{match.end()}"
        for kind, (pattern, is_valid) in REFERENCE_RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def untrained(spark):
    return fit_span_classifier(documents(spark, []))


def test_rule_based_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(1)
    fragments = [*"ab@..  --_+(1209\n😀é", CARD_NUMBER, "4111 1111-", "x@y.z"]
    fragments += ["10.0.0.", "255", "256", "+49 30 ", "000000000001"]
    texts = [
        None,
        "",
        "a@b.c_d@e.f",
        f"{CARD_NUMBER}1",
        "1.2.3.4.5.6.7.8",
        "+1 (555) 555-0100",
        "+1.20.30.400",
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randint(1, 60))) for _ in range(400)]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    result = personal_data(spark, str(tmp_path))
    assert_no_python_udfs(result)
    for doc_id, row in collect_by_id(result).items():
        expected = find_reference_spans(texts[doc_id])
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        ), texts[doc_id]
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in expected)
            for kind in REFERENCE_RULES
        )
        assert set(expected) <= set(row.spans.split(","))


def test_labeler_votes_detect_additional_spans_without_false_positives(spark):
    expected = {
        "Call (555) 555-0142 today.": "Call [PHONE] today.",
        "Dear Maria Quillfeather, hello.": "Dear [NAME], hello.",
        "Their SSN is 123-45-6789.": "Their SSN is [NATIONAL_ID].",
        "Write to jo [at] example [dot] com soon.": "Write to [EMAIL] soon.",
        "IBAN DE89 3704 0044 0532 0130 00 please.": "IBAN [IBAN] please.",
        'token = "0a1b2c3d4e5f60718293a4b5c6d7e8f9"': 'token = "[SECRET]"',
        "My card 378282246310005 expired.": "My card [CARD] expired.",
        "Ship to 12 Imaginary Lane now.": "Ship to [ADDRESS] now.",
        "\ufeff😀 a@b.org\ufeff and +1 (555) 555-0100": "\ufeff😀 [EMAIL]\ufeff and [PHONE]",
        "root@10.0.0.1 logged in.": "[EMAIL] logged in.",
    }
    non_pii_texts = [
        "Fixed in commit 0a1b2c3d4e5f60718293a4b5c6d7e8f9.",
        "Order 123-45-6789 left New York on 2020-01-02.",
        "Neither 4111111111111112 nor 999.1.1.1 is real.",
        "Under the General Public License.",
        generate_text(1, 300),
        "",
        None,
    ]
    expected |= {text: text for text in non_pii_texts}
    rows = collect_by_id(redact_personal_data(documents(spark, expected)))
    assert {text: rows[doc_id].text for doc_id, text in enumerate(expected)} == expected


def test_estimates_labeler_reliabilities_without_ground_truth():
    rng = np.random.default_rng(1)
    labels = rng.choice([1, -1], (50_000, 1), p=[0.4, 0.6])
    reliabilities = np.array([0.95, 0.9, 0.8, 0.7, 0.6])
    votes = np.where(rng.random((50_000, 5)) < reliabilities, labels, -labels) * (
        rng.random((50_000, 5)) < 0.7
    )
    estimate = estimate_reliabilities(*np.unique(votes, axis=0, return_counts=True))
    assert estimate == pytest.approx(reliabilities, abs=0.015)


def test_downweights_labeler_that_disagrees_with_others(spark, untrained):
    texts = ["card 100000000000009 here", "card 378282246310005 here"] * 200
    trained = fit_span_classifier(documents(spark, texts))
    card_index = [detector.kind for detector in trained.detectors].index("card")
    shape, _, gazetteer, cue, _ = trained.reliabilities[card_index]
    assert gazetteer < 0.6 < untrained.reliabilities[card_index].min() < min(shape, cue)


def test_handles_long_character_runs_and_many_spans(spark, untrained):
    texts = [
        "a" * 400_000 + " @",
        "1" * 400_000,
        "a@b" + ".c" * 100_000,
        "é a@b.org " * 20_000,
    ]
    rows = collect_by_id(redact_personal_data(documents(spark, texts), untrained))
    assert [rows[doc_id].text for doc_id in range(4)] == [
        *texts[:2],
        "[EMAIL]",
        "é [EMAIL] " * 20_000,
    ]


def test_handles_edge_case_rows_and_column_collisions(spark, untrained):
    row = {"doc_id": None, "text": "a@b.org", "lang": None}
    docs = documents(spark, [row, row]).withColumns(
        {name: lit(1) for name in ("spans", "start", "votes")}
    )
    rows = find_personal_data(docs, untrained).collect()
    assert [(row.start, [span.end for span in row.spans]) for row in rows] == [
        (1, [7])
    ] * 2
    assert redact_personal_data(documents(spark, []), untrained).count() == 0
