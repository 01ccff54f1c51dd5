"""Pre-tokenization that splits text at exactly the same boundaries as tiktoken.

Regex engines use different Unicode versions, so they disagree on what counts as a letter or a digit. The
character classes in a split pattern are therefore expanded into the code point ranges that tiktoken matches.
"""

from __future__ import annotations

import re
import sys
from functools import cache

import numpy as np
import tiktoken

# The pre-tokenizer that the public byte-level vocabularies of 50,000 tokens were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CLASS_OR_ESCAPE_PATTERN = re.compile(
    r"(\[(?:\\.|[^]\\])+\]|\\[pP]\{[^}]+\}|\\[dDsSwW])|\\."
)
_MAX_BMP_CODE_POINT = 0xFFFF


class Pretokenizer:
    """Finds all matches of ``pattern``, which must not contain capturing groups or nested character classes."""

    def __init__(self, pattern: str = SPLIT_PATTERN) -> None:
        self._any_text = _expand_character_classes(pattern, sys.maxunicode)
        # Fast path: within the Basic Multilingual Plane (BMP), matching a character class is a single
        # lookup. Ranges outside the BMP are scanned linearly.
        self._basic_text = _expand_character_classes(pattern, _MAX_BMP_CODE_POINT)
        if self._any_text.groups:
            raise ValueError("the split pattern must not have capturing groups")

    def __call__(self, text: str) -> list[str]:
        is_bmp = text.isascii() or len(text.encode("utf-16-le")) == 2 * len(text)
        return (self._basic_text if is_bmp else self._any_text).findall(text)


def _expand_character_classes(pattern: str, max_code_point: int) -> re.Pattern:
    """Compile ``pattern`` with its character classes expanded into explicit ranges up to ``max_code_point``."""

    def expand_class(match: re.Match) -> str:
        if match[1] is None:
            return match[0]
        ranges = [
            (first, min(last, max_code_point))
            for first, last in _get_code_point_ranges(match[1])
            if first <= max_code_point
        ]
        class_body = "".join(rf"\U{first:08x}-\U{last:08x}" for first, last in ranges)
        return f"[{class_body}]" if class_body else r"[^\s\S]"

    return re.compile(_CLASS_OR_ESCAPE_PATTERN.sub(expand_class, pattern))


@cache
def _get_code_point_ranges(character_class: str) -> list[tuple[int, int]]:
    """Return the code point ranges that tiktoken matches for a character class.

    With a single-byte vocabulary, the token ids are exactly the bytes of the matched text.
    """
    non_surrogates = np.r_[0:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    byte_ranks = {bytes([value]): value for value in range(256)}
    encoding = tiktoken.Encoding(
        "echo",
        pat_str=character_class + "{1,8}",
        mergeable_ranks=byte_ranks,
        special_tokens={},
    )
    matched = bytes(
        encoding.encode_ordinary(non_surrogates.tobytes().decode("utf-32-le"))
    ).decode()
    code_points = np.frombuffer(matched.encode("utf-32-le"), "<u4")
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return [(int(run[0]), int(run[-1])) for run in runs if len(run)]
