from __future__ import annotations

import random
import textwrap
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col, lit

from sectorwatch.llm.quality_rules import clean_documents, first_failed_rule
from sectorwatch.llm.queries import quality_verdicts, read_table
from tests.llm.corpus import (
    assert_no_python_udfs,
    collect_by_id,
    documents,
    generate_text,
    words_of,
)
from tests.support import evaluate_expression

NAV_MENU_TEXT = "Home | News | Sport | Weather | Contact"


def base_statistics(text: str | None) -> tuple:
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        start + i
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for i in range(8)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 20 or 100 * len(repeated_positions) > 30 * len(words),
    )


def test_statistics_match_reference_implementation(spark):
    rng = random.Random(1)
    fragments = [
        "a ",
        "a ",
        "b ",
        "a\n",
        "b\n",
        "\t",
        "\n",
        "\r",
        "\x0b",
        "😀",
        "\u00a0",
        "<|",
        "\x00",
    ]
    texts = [
        None,
        "",
        " \n\n ",
        "a " * 8,
        "a " * 9,
        generate_text(1, 60_000) + " " + generate_text(1, 500),
        "x" * 300_000,
    ]
    texts += [
        "".join(rng.choices(fragments[: rng.randint(3, 13)], k=rng.randint(0, 150)))
        for _ in range(150)
    ]
    columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    )
    rows = collect_by_id(
        clean_documents(documents(spark, texts)).select("doc_id", *columns)
    )
    assert [tuple(rows[doc_id])[1:] for doc_id in range(len(texts))] == list(
        map(base_statistics, texts)
    )


def test_reports_first_failed_rule_for_each_line(spark):
    expected = {
        "A plain sentence.": None,
        "It ends here. And then trails off": None,
        "她每天早上都去公园散步。": None,
        "The operator | stands for a pipe, and a second | would hardly make this line a menu of links.": None,
        NAV_MENU_TEXT: "navigation",
        "Shop » Garden » Spades": "navigation",
        "Read more…": "navigation",
        "© 2020 Example. All rights reserved.": "boilerplate",
        f"They argued over the privacy policy. {generate_text(1, 29)}": None,
        "a heading without an end": "punctuation",
        "BUY!!! NOW!!! CHEAP!!!": "punctuation",
        "one### two$$$ three&&&.": "punctuation",
    }
    assert (
        dict(
            zip(
                expected,
                evaluate_expression(spark, first_failed_rule(col("x")), list(expected)),
            )
        )
        == expected
    )


def test_filters_lines_then_rejects_documents_above_removal_threshold(spark):
    body = generate_text(2, 25)[:119].rstrip().ljust(119, "x") + "."
    valid_line = " ".join(f"w{i:02d}" for i in range(30)) + "."
    texts = [
        f"{NAV_MENU_TEXT}\n{generate_text(1)}\n\nSign in",
        f"{valid_line}\n{'y' * 80}",
        f"{valid_line}\n{'y' * 81}",
        body[:30],
        None,
        "",
    ]
    rows = collect_by_id(clean_documents(documents(spark, texts)))
    assert (rows[0].clean_text, rows[0].n_navigation_lines) == (
        f"{generate_text(1)}\n",
        2,
    )
    assert rows[1].lost_share == pytest.approx(0.4)
    assert [rows[doc_id].kept for doc_id in range(6)] == [
        True,
        True,
        False,
        False,
        False,
        False,
    ]
    assert (rows[4].clean_text, rows[5].clean_text, rows[4].lost_share) == (None, "", 0)


def test_preserves_wrapped_sentences_with_terminal_punctuation(spark):
    lines = textwrap.wrap(generate_text(1, 200).replace(".", ","), 72)
    unterminated = "\n".join(lines[:-1])
    wrapped = f"{unterminated}\nand here it ends."
    noise = "one### two$$$ three&&& four*** five%%% six###"
    expected = {
        wrapped: wrapped,
        wrapped.replace("\n", "\r\n"): wrapped.replace("\n", "\r\n"),
        f"A heading\n{noise}\n{wrapped}\n{lines[0]}": wrapped,
        unterminated: "",
        f"{unterminated}\n\nA new paragraph.": "\nA new paragraph.",
        f"{unterminated}\nAll rights reserved.": "",
    }
    rows = collect_by_id(clean_documents(documents(spark, expected)), "text")
    assert {text: row.clean_text for text, row in rows.items()} == expected
    assert [rows[text].kept for text in expected] == [True] * 3 + [False] * 3


def test_handles_edge_case_rows_and_column_collisions(spark):
    row = {"doc_id": None, "text": generate_text(1), "source": None}
    docs = documents(spark, [row, row]).withColumns(
        {"KEPT": lit("old"), "a.`b": lit(1), "line": lit(2)}
    )
    cleaned = clean_documents(docs)
    assert "KEPT" not in cleaned.columns
    assert [(row.kept, row["a.`b"], row.line) for row in cleaned.collect()] == [
        (True, 1, 2)
    ] * 2
    assert clean_documents(documents(spark, [])).count() == 0


def test_rules_agree_with_human_labels_and_use_no_python_udfs(spark, sample_dir):
    verdicts = quality_verdicts(spark, sample_dir)
    assert_no_python_udfs(verdicts)
    labeled = verdicts.filter("NOT base_failed").join(
        read_table(spark, sample_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        labeled.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] == 1 and pass_rates[0] < 0.05
