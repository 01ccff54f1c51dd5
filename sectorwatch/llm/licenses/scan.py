"""Detect licence statements in text.

Only the text around a cue word is a candidate block. For each template, a window of the block about as long
as the template is compressed twice: on its own, and with the template as a raw Zstandard dictionary. Candidates
are ranked by bytes saved, then verified with a word-level diff. If verification fails, the next candidate
is tried, so a statement is never missed because of a low compression score.

The scan needs no shuffle, and texts without a cue word are never sent from the JVM to Python.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from difflib import SequenceMatcher

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, struct, when
from pyspark.sql.pandas.types import from_arrow_type

from sectorwatch.llm.frames import with_struct_fields
from sectorwatch.llm.licenses.templates import (
    CUE_WORDS,
    DECISIVE_WORDS,
    LicenseTemplate,
    build_standard_templates,
)
from sectorwatch.llm.shipping import ship_package

_WORD_PATTERN = re.compile(r"\d++(?:\.\d++)++|[^\W_]++")
# Matches a negation before a statement, with at most one word and no clause boundary in between.
_NEGATION_PATTERN = re.compile(
    r"(?i)(?:\b(?:not|never|no\W++longer)|n['’]t)(?:[^\w.!?;]++\w++)?[^\w.!?;]++\Z"
)
_NEGATION_WINDOW_WORDS = 3
# Extra words to search beyond a template's expected span, to allow for inserted words.
_SLACK_WORDS = 6
_FINDINGS_TYPE = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "saved_bytes": pa.int32(),
            "missing_words": pa.list_(pa.string()),
            "added_words": pa.list_(pa.string()),
        }
    )
)


@dataclass(frozen=True)
class ScanSettings:
    """Cue words and match tolerance for the licence scan.

    A candidate is accepted if its missing and added words total at most ``max_difference`` times the
    template's word count, and none of them changes the meaning.
    """

    max_difference: float = 0.15
    cue_words: tuple[str, ...] = CUE_WORDS


def scan_licenses(
    docs_df: DataFrame,
    templates: Sequence[LicenseTemplate] | None = None,
    settings: ScanSettings = ScanSettings(),
) -> DataFrame:
    """Add a ``findings`` column with the licence statements in each ``text``, ordered by position.

    A finding has the ``license``, its ``start`` and ``end`` (code points, end exclusive), the bytes that its
    template saved, and the words that are missing from or added to that template. Case, punctuation,
    line breaks and comment markers are ignored. Where matches overlap, the verified template that saves
    the most bytes is kept. Statements negated within their own clause are excluded.

    Null or empty texts have no findings, and long texts are not truncated. Duplicate rows get the same
    result. No other column is read, and empty input returns an empty DataFrame.
    """
    templates = list(build_standard_templates() if templates is None else templates)
    for template in templates:
        if set(_tokenize(template.wording)).isdisjoint(settings.cue_words):
            raise ValueError(
                f"a wording of {template.license} has none of the cue words"
            )

    @arrow_udf(from_arrow_type(_FINDINGS_TYPE))
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _LicenseScanner(templates, settings)
        for texts in batches:
            yield pa.array(
                [scanner.scan(text.as_py()) if text.is_valid else [] for text in texts],
                _FINDINGS_TYPE,
            )

    ship_package(docs_df.sparkSession)
    has_cue = col("text").rlike("(?iu)" + "|".join(settings.cue_words))
    return with_struct_fields(
        docs_df, struct(scan(when(has_cue, col("text"))).alias("findings"))
    )


@dataclass(frozen=True)
class _Candidate:
    """A possible template match around ``anchors``, with the ``starts`` implied by nearby segment matches."""

    license: str
    wording: list[str]
    anchors: set[int]
    starts: list[int]
    saved_bytes: int


class _LicenseScanner:
    def __init__(
        self, templates: Sequence[LicenseTemplate], settings: ScanSettings
    ) -> None:
        self.settings = settings
        self.licenses = [template.license for template in templates]
        self.wordings = [_tokenize(template.wording) for template in templates]
        self.compressors = [
            _build_compressor(_join_words_to_bytes(wording))
            for wording in self.wordings
        ]
        self.marks = [self._marks(wording) for wording in self.wordings]
        self.plain = _build_compressor(b"\0" * 8)
        self.reach = max(map(len, self.wordings), default=0) + _SLACK_WORDS

    def scan(self, text: str) -> list[dict]:
        spans = [match.span() for match in _WORD_PATTERN.finditer(text)]
        words = [text[start:end].lower() for start, end in spans]
        candidates = [
            candidate
            for block in self._blocks(words)
            for candidate in self._examine(words, block)
        ]
        covered, findings = bytearray(len(words)), []
        for candidate in sorted(
            candidates,
            key=lambda candidate: (-candidate.saved_bytes, len(candidate.wording)),
        ):
            if all(covered[pos] for pos in candidate.anchors) or not (
                confirmed := self._confirm(words, candidate)
            ):
                continue
            first, last, missing, added = confirmed
            context_start, start = (
                spans[max(first - _NEGATION_WINDOW_WORDS, 0)][0],
                spans[first][0],
            )
            if any(covered[first:last]) or _NEGATION_PATTERN.search(
                text, context_start, start
            ):
                continue
            covered[first:last] = b"\1" * (last - first)
            values = (
                candidate.license,
                start,
                spans[last - 1][1],
                candidate.saved_bytes,
                missing,
                added,
            )
            findings.append(dict(zip(_FINDINGS_TYPE.value_type.names, values)))
        return sorted(findings, key=lambda finding: finding["start"])

    def _blocks(self, words: list[str]) -> Iterator[range]:
        """Yield bounded word ranges such that every span within ``reach`` of a cue word fits in one of them."""
        cues_by_bucket: dict[int, list[int]] = {}
        for pos, word in enumerate(words):
            if word in self.settings.cue_words:
                cues_by_bucket.setdefault(pos // self.reach, []).append(pos)
        for cue_positions in cues_by_bucket.values():
            yield range(
                max(cue_positions[0] - self.reach, 0),
                min(cue_positions[-1] + self.reach, len(words)),
            )

    def _examine(self, words: list[str], block: range) -> Iterator[_Candidate]:
        """Yield a scored candidate wherever one of a template's cue words or segments occurs in the block."""
        positions_by_word: dict[str, list[int]] = {}
        for pos in block:
            positions_by_word.setdefault(words[pos], []).append(pos)
        for license_id, wording, compressor, markers in zip(
            self.licenses, self.wordings, self.compressors, self.marks
        ):
            anchors, segment_starts = {}, set()
            for offset, marker, is_segment in markers:
                for pos in positions_by_word.get(marker[0], ()):
                    if words[pos : pos + len(marker)] == marker:
                        anchors.setdefault(pos - offset, set()).add(pos)
                        if is_segment:
                            segment_starts.add(pos - offset)
            max_edits, radius = self._allowed(wording), len(wording) // 2
            for start in sorted(anchors):
                saved = self._saving(
                    compressor,
                    words[max(start - max_edits, 0) : start + len(wording) + max_edits],
                )
                starts = [
                    pos
                    for pos in range(start - radius, start + radius + 1)
                    if pos in segment_starts
                ]
                yield _Candidate(license_id, wording, anchors[start], starts, saved)

    def _marks(self, wording: list[str]) -> list[tuple[int, list[str], bool]]:
        """Return ``(offset, words, is_segment)`` for the segments and cue words used to locate a template."""
        # With one more segment than allowed edits, any valid match contains at least one unchanged segment.
        num_segments = self._allowed(wording) + 1
        width = len(wording) // num_segments
        segments = [
            (pos, wording[pos : pos + width], True)
            for pos in range(0, width * num_segments, width)
        ]
        return segments + [
            (pos, [word], False)
            for pos, word in enumerate(wording)
            if word in self.settings.cue_words
        ]

    def _allowed(self, wording: list[str]) -> int:
        return int(self.settings.max_difference * len(wording))

    def _saving(self, compressor: zstandard.ZstdCompressor, window: list[str]) -> int:
        """Return the bytes a template saves on a window of about its own length. Longer windows add noise."""
        # Zero padding forces every frame to be compressed, so that their sizes are comparable.
        content = _join_words_to_bytes(window) + b"\0" * 64
        return len(self.plain.compress(content)) - len(compressor.compress(content))

    def _confirm(
        self, words: list[str], candidate: _Candidate
    ) -> tuple[int, int, list[str], list[str]] | None:
        """Return a candidate's span and word diff, or None if the edits exceed the limit or change the meaning."""
        wording = candidate.wording
        max_edits = self._allowed(candidate.wording)
        matches_by_cost = {}
        for start in candidate.starts:
            left = max(start - max_edits, 0)
            first, last, missing, added = _diff_words(
                wording, words[left : start + len(wording) + max_edits]
            )
            changes_meaning = any(word in DECISIVE_WORDS for word in missing + added)
            has_missing_number = any(word[0].isdigit() for word in missing)
            if len(missing) + len(added) <= max_edits and not (
                changes_meaning or has_missing_number
            ):
                matches_by_cost.setdefault(
                    2 * len(missing) + len(added),
                    (left + first, left + last, missing, added),
                )
        return matches_by_cost[min(matches_by_cost)] if matches_by_cost else None


def _diff_words(
    wording: list[str], window: list[str]
) -> tuple[int, int, list[str], list[str]]:
    """Return the start and end of ``wording`` within ``window``, plus the missing and added words."""
    opcodes = SequenceMatcher(None, wording, window, autojunk=False).get_opcodes()
    equal_ops = [op for op in opcodes if op[0] == "equal"]
    first, last = equal_ops[0][3], equal_ops[-1][4]
    edits = [op[1:] for op in opcodes if op[0] != "equal"]
    missing = [word for start, end, _, _ in edits for word in wording[start:end]]
    added = [
        word
        for _, _, start, end in edits
        if first <= start < last
        for word in window[start:end]
    ]
    return first, last, missing, added


def _tokenize(text: str) -> list[str]:
    return [word.lower() for word in _WORD_PATTERN.findall(text)]


def _join_words_to_bytes(words: list[str]) -> bytes:
    return f" {' '.join(words)} ".encode()


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    raw_dict = zstandard.ZstdCompressionDict(
        dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    # A negative level disables entropy coding of unmatched bytes, which would obscure a short template's savings.
    return zstandard.ZstdCompressor(level=-1, dict_data=raw_dict)
