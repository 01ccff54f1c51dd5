from __future__ import annotations

import random
import textwrap

import pytest
from pyspark.sql.functions import lit

from sectorwatch.llm.licenses.scan import scan_licenses
from sectorwatch.llm.licenses.templates import (
    LICENSE_NOTICES,
    LicenseTemplate,
    build_standard_templates,
)
from sectorwatch.llm.queries import license_findings, read_table
from tests.llm.corpus import collect_by_id, documents, generate_text


def scan_texts(spark, texts: list[str | None]) -> list[list]:
    rows = collect_by_id(scan_licenses(documents(spark, texts)))
    return [rows[doc_id].findings for doc_id in range(len(texts))]


def test_distinguishes_similar_templates_in_code_comments(spark):
    templates = build_standard_templates()
    comments = [
        textwrap.indent(textwrap.fill(template.wording.upper(), 50), " * ")
        for template in templates
    ]
    texts = [
        f"😀 {generate_text(seed, 200)}\n{comment}\n{generate_text(-seed, 200)}"
        for seed, comment in enumerate(comments)
    ]
    for template, comment, text, findings in zip(
        templates, comments, texts, scan_texts(spark, texts + comments)
    ):
        assert [
            (finding.license, finding.missing_words, finding.added_words)
            for finding in findings
        ] == [(template.license, [], [])]
        assert text[findings[0].start : findings[0].end] == comment.strip(" *.:")


def test_word_diff_accepts_or_rejects_best_match(spark):
    reworded = LICENSE_NOTICES["MIT"].replace("any person", "any kind soul")
    (finding,), *other_findings = scan_texts(
        spark,
        [
            reworded,
            LICENSE_NOTICES["MIT"].replace("is hereby granted", "is not granted"),
            LICENSE_NOTICES["Apache-2.0"].replace("2.0", "1.1"),
            "This file is not licensed under the MIT License.",
            "Licensed under CC BY-NC 2.5.",
            "You need a license to fish here, and all seats are reserved.",
            generate_text(1),
            "",
            None,
        ],
    )
    assert (finding.license, finding.missing_words, finding.added_words) == (
        "MIT",
        ["person"],
        ["kind", "soul"],
    )
    assert other_findings == [[]] * 8


def test_selects_template_with_highest_compression_gain_unless_rejected(spark):
    # Synthetic licenses: one has more words, the other saves more bytes in compression.
    many_words = LicenseTemplate("Many", "If it is up to us we do so by permission")
    many_bytes = LicenseTemplate(
        "Long",
        "Permission covers worldwide photographic reproduction, distribution and exhibition",
    )
    text = "If it is up to us we do so by permission covers worldwide photographic reproduction, distribution"
    docs = documents(spark, [f"{text} and exhibition", f"{text} and never exhibition"])
    rows = collect_by_id(scan_licenses(docs, [many_words, many_bytes]))
    assert [
        [finding.license for finding in rows[doc_id].findings] for doc_id in (0, 1)
    ] == [["Long"], ["Many"]]


def test_negation_rejects_match_only_within_same_clause(spark):
    expected = {
        "Do not copy. All rights reserved.": ["LicenseRef-All-Rights-Reserved"],
        "# DO NOT EDIT!\n# Licensed under CC BY-NC 4.0": ["CC-BY-NC-4.0"],
        "Slipknot, released under the MIT License.": ["MIT"],
        "It isn't licensed under the MIT License.": [],
        "It is no longer released under the MIT License.": [],
        "It is\n * NOT\n * licensed under the MIT License.": [],
    }
    licenses = [
        [finding.license for finding in findings]
        for findings in scan_texts(spark, list(expected))
    ]
    assert dict(zip(expected, licenses)) == expected


def test_detects_statements_regardless_of_surrounding_text(spark):
    statements = {
        "Released under the MIT License.": "MIT",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
        "Released under the free GNU General Public License, version 3": "GPL-3.0",
    }
    # Synthetic prose and noise that cause a fast compressor to miss a short match.
    contexts = [
        (generate_text(seed, 120), generate_text(-seed - 1, 120))
        for seed in (2617, 2689)
    ]
    contexts += [(random.Random(seed).randbytes(4000).hex(), "") for seed in range(20)]
    texts = [
        f"{prefix}\n{line}\n{suffix}"
        for line in statements
        for prefix, suffix in contexts
    ]
    licenses = [
        [finding.license for finding in findings]
        for findings in scan_texts(spark, texts)
    ]
    assert licenses == [[name] for name in statements.values() for _ in contexts]


def test_returns_all_findings_in_order_for_long_text(spark):
    text = (
        f"{generate_text(1, 50_000)} "
        + "Released under the MIT License. All rights reserved. " * 200
    )
    (findings,) = scan_texts(spark, [text])
    assert [finding.license for finding in findings] == [
        "MIT",
        "LicenseRef-All-Rights-Reserved",
    ] * 200


def test_license_job_matches_substring_search(spark, sample_dir):
    statements = {
        "Apache-2.0": "under the Apache License, Version 2.0",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
        "GPL-3.0": "under the GNU General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "under the MIT License",
    }
    actual = {
        row.doc_id: row.licenses
        for row in license_findings(spark, sample_dir).collect()
    }
    assert any(actual.values())
    assert actual == {
        doc.doc_id: ",".join(
            name for name, wording in statements.items() if wording in (doc.text or "")
        )
        for doc in read_table(spark, sample_dir, "documents").collect()
    }


def test_handles_custom_templates_edge_case_rows_and_column_collisions(spark):
    # Synthetic license for this test.
    templates = [
        LicenseTemplate(
            "Tea", "Permission is given to anyone who brings the authors a cup of tea."
        )
    ]
    row = {"doc_id": None, "text": templates[0].wording}
    docs = documents(spark, [row, row]).withColumn("findings", lit(1))
    assert [
        row.findings[0].license for row in scan_licenses(docs, templates).collect()
    ] == ["Tea", "Tea"]
    assert scan_licenses(documents(spark, [])).count() == 0
    with pytest.raises(ValueError):
        scan_licenses(docs, [LicenseTemplate("Silent", "Do as you please.")])
