"""Rule-based quality filtering: remove non-prose lines, then reject documents that lost too much text.

All rules are row-level column expressions, so no shuffle is needed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    btrim,
    coalesce,
    col,
    concat_ws,
    exists,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    regexp_count,
    reverse,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    zip_with,
)

from sectorwatch.llm.expressions import (
    WORD_PATTERN,
    bind_once,
    extract_matches,
    null_to_empty,
    prefix_scan,
    total,
)
from sectorwatch.llm.frames import with_struct_fields

LINE_RULES = ("navigation", "boilerplate", "punctuation")

SYMBOL_PATTERN = r"[#*$%&|<>]"
NOISE_PATTERN = r"[#*$%&|<>{}^~\\]|[!?](?=[!?])"
SENTENCE_END_PATTERN = r"""[.!?…]["'”’»)\]]*+(?:\s|$)|[。！？।؟]"""
MENU_SEPARATOR_PATTERN = r"[|»›·•]| [>/] "

# Common web page navigation and boilerplate text in English, German, French and Spanish.
MENU_LABELS = (
    "home",
    "menu",
    "search",
    "log in",
    "sign in",
    "sign up",
    "next",
    "previous",
    "read more",
    "share",
    "back to top",
    "skip to content",
    "startseite",
    "anmelden",
    "weiterlesen",
    "accueil",
    "connexion",
    "lire la suite",
    "inicio",
    "iniciar sesión",
    "leer más",
)
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "privacy policy",
    "cookie policy",
    "uses cookies",
    "use of cookies",
    "terms of use",
    "terms of service",
    "enable javascript",
    "subscribe to our newsletter",
    "lorem ipsum",
    "alle rechte vorbehalten",
    "datenschutzerklärung",
    "tous droits réservés",
    "mentions légales",
    "todos los derechos reservados",
    "política de privacidad",
)


@dataclass(frozen=True)
class QualityRules:
    """Line-level and document-level thresholds. A value exactly at a threshold passes."""

    menu_labels: tuple[str, ...] = MENU_LABELS
    min_chars_per_menu_item: int = 25
    boilerplate_phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    min_chars_around_phrase: int = 160
    max_noise_share: float = 0.08
    wrapped_line_chars: tuple[int, int] = (40, 120)
    max_lost_share: float = 0.4
    min_words: int = 20
    window_words: int = 8
    max_repeat_percent: int = 30


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add statistics, the cleaned text and a keep/drop flag for each ``text``.

    * ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` and ``n_repeat_words`` describe the
      original text. ``base_failed`` is true if it is too short or too repetitive.
    * ``clean_text`` omits lines that fail a rule, and ``n_<rule>_lines`` counts them by first failed
      rule. ``lost_share`` is the fraction of characters removed, counting only lines that contain a
      word. In hard-wrapped text, a line is kept if its sentence ends on a later line.
    * ``kept`` is false if ``base_failed`` is true or ``lost_share`` exceeds ``rules.max_lost_share``.

    Null text is treated as empty: it is rejected and its ``clean_text`` stays null. Blank lines are
    preserved. Long text is never truncated, duplicate rows get the same result, no other column is
    read, and empty input gives empty output.
    """
    text = null_to_empty("text")

    def evaluate_line(line: Column) -> Column:
        has_word = line.rlike(WORD_PATTERN)
        return struct(
            line.alias("text"),
            when(has_word, length(line)).otherwise(0).alias("chars"),
            when(has_word, first_failed_rule(line, rules)).alias("failed"),
        )

    lines = bind_once(
        transform(split(text, "\n"), evaluate_line),
        lambda evaluated_lines: _exempt_wrapped_lines(evaluated_lines, rules),
    )
    counts = bind_once(
        extract_matches(text, WORD_PATTERN),
        lambda words: _compute_word_counts(words, rules.window_words),
    )
    return with_struct_fields(
        docs,
        bind_once(
            lines,
            lambda bound_lines: bind_once(
                counts,
                lambda bound_counts: _build_verdict(bound_lines, bound_counts, rules),
            ),
        ),
    )


def first_failed_rule(line: Column, rules: QualityRules = QualityRules()) -> Column:
    """Return the first of ``LINE_RULES`` that a line fails, or null if it passes them all.

    *Navigation* matches a menu label, or three or more short delimited items. *Boilerplate* matches a
    short line containing a boilerplate phrase. *Punctuation* matches a line with no sentence-ending
    punctuation or too many symbols.
    """
    line_length = length(line)
    lowercase_line = lower(line)
    is_short = line_length < rules.min_chars_around_phrase
    num_items = regexp_count(line, lit(MENU_SEPARATOR_PATTERN)) + 1
    is_menu = num_items > greatest(lit(2), line_length / rules.min_chars_per_menu_item)
    is_label = is_short & btrim(lowercase_line, lit(" \t\r.…!>»")).isin(
        *rules.menu_labels
    )
    phrases = lit(list(rules.boilerplate_phrases)).cast("array<string>")
    has_phrase = is_short & bind_once(
        lowercase_line,
        lambda text: exists(phrases, lambda phrase: text.contains(phrase)),
    )
    return (
        when(is_menu | is_label, "navigation")
        .when(has_phrase, "boilerplate")
        .when(~line.rlike(SENTENCE_END_PATTERN) | _is_noisy(line, rules), "punctuation")
    )


def _is_noisy(line: Column, rules: QualityRules) -> Column:
    return (
        try_divide(regexp_count(line, lit(NOISE_PATTERN)), length(line))
        > rules.max_noise_share
    )


def _exempt_wrapped_lines(lines: Column, rules: QualityRules) -> Column:
    """Clear ``failed`` on runs of hard-wrapped lines that lack only sentence-ending punctuation.

    A run is exempt only if it is followed by a passing, non-blank line within the maximum wrap width.
    """
    min_chars, max_chars = rules.wrapped_line_chars

    def is_wrapped(line: Column) -> Column:
        is_unterminated = line["failed"].eqNullSafe("punctuation") & line[
            "chars"
        ].between(min_chars, max_chars)
        return is_unterminated & ~_is_noisy(line["text"], rules)

    def is_valid_run_end(line: Column) -> Column:
        return when(
            ~is_wrapped(line),
            line["failed"].isNull() & line["chars"].between(1, max_chars),
        )

    def clear_failure(line: Column, is_exempt: Column) -> Column:
        return when(
            is_exempt, line.withField("failed", lit(None).cast("string"))
        ).otherwise(line)

    reversed_exempt_flags = prefix_scan(
        reverse(transform(lines, is_valid_run_end)),
        lambda acc, flag: coalesce(flag, acc),
    )
    return when(
        exists(lines, is_wrapped),
        zip_with(lines, reverse(reversed_exempt_flags), clear_failure),
    ).otherwise(lines)


def _build_verdict(lines: Column, counts: Column, rules: QualityRules) -> Column:
    lines_with_words = F.filter(lines, lambda line: line["chars"] > 0)["text"]
    passed_lines = F.filter(lines, lambda line: line["failed"].isNull())["text"]
    removed_lines = F.filter(lines, lambda line: line["failed"].isNotNull())
    lost_share = total(removed_lines["chars"]) / greatest(total(lines["chars"]), lit(1))
    too_repetitive = (
        100 * counts["n_repeat_words"] > rules.max_repeat_percent * counts["n_words"]
    )
    base_failed = (counts["n_words"] < rules.min_words) | too_repetitive

    def count_failures(rule: str) -> Column:
        return size(F.filter(lines["failed"], lambda failed_rule: failed_rule == rule))

    metrics = {
        "n_words": counts["n_words"],
        "word_chars": counts["word_chars"],
        "n_symbols": regexp_count(null_to_empty("text"), lit(SYMBOL_PATTERN)),
        "n_dup_lines": size(lines_with_words) - size(array_distinct(lines_with_words)),
        "n_repeat_words": counts["n_repeat_words"],
    } | {f"n_{rule}_lines": count_failures(rule) for rule in LINE_RULES}
    return struct(
        *(metric.cast("bigint").alias(name) for name, metric in metrics.items()),
        base_failed.alias("base_failed"),
        when(col("text").isNotNull(), array_join(passed_lines, "\n")).alias(
            "clean_text"
        ),
        lost_share.alias("lost_share"),
        (~base_failed & (lost_share <= rules.max_lost_share)).alias("kept"),
    )


def _compute_word_counts(words: Column, width: int) -> Column:
    return struct(
        size(words).cast("bigint").alias("n_words"),
        length(concat_ws("", words)).alias("word_chars"),
        _count_repeated_ngram_words(words, width).alias("n_repeat_words"),
    )


def _count_repeated_ngram_words(words: Column, width: int) -> Column:
    """Count the words covered by an n-gram of ``width`` words that occurs more than once.

    Most texts have no repeats and take a fast path when all n-gram hashes are distinct. Otherwise the
    n-grams are sorted by text to find duplicates.
    """
    num_ngrams = size(words) - width + 1
    starts = sequence(lit(0), num_ngrams - 1)

    def get_ngram(start: Column) -> list[Column]:
        return [get(words, start + offset) for offset in range(width)]

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["text"].isin(
                get(sorted_ngrams, i - 1)["text"], get(sorted_ngrams, i + 1)["text"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        return total(
            transform(
                duplicate_starts,
                lambda start, i: least(
                    get(duplicate_starts, i + 1) - start, lit(width)
                ),
            )
        )

    hashes = transform(starts, lambda start: F.hash(*get_ngram(start)))
    ngrams = transform(
        starts,
        lambda start: struct(
            concat_ws(" ", *get_ngram(start)).alias("text"), start.alias("start")
        ),
    )
    has_no_duplicates = (num_ngrams < 2) | (size(array_distinct(hashes)) == num_ngrams)
    return when(has_no_duplicates, 0).otherwise(
        bind_once(
            bind_once(sort_array(ngrams), find_duplicate_starts), count_covered_words
        )
    )
