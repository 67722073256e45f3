"""Pre-tokenization for byte-level BPE: split texts into the words within which merges apply.

Each Unicode version adds letters and digits, which shifts some word boundaries. This module follows
tiktoken's Unicode version so that training data and inference prompts get the same token ids.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from functools import cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken

from tillhouse.llm.workers import list_array

# The split pattern that most byte-level vocabularies were trained with, and its contractions.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTION = regex.compile("'(?:s|t|re|ve|m|ll|d)")

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_UNASSIGNED_CODE_POINT = 0xFFFF
_SURROGATES = slice(0xD800, 0xE000)


def split_texts(texts: Sequence[str], pattern: str = SPLIT_PATTERN) -> pa.ListArray:
    """Return the matches of ``pattern`` in each text.

    The default pattern uses a vectorized implementation, which is several times faster than
    creating a Python string for each match.
    """
    if pattern != SPLIT_PATTERN:
        return pa.array(
            [_find_matches(pattern, text) for text in texts], pa.list_(pa.string())
        )
    joined_text = "".join(texts)
    text_offsets = np.cumsum([0, *map(len, texts)])
    word_starts = np.flatnonzero(_word_starts(joined_text, text_offsets))
    encoded = joined_text.encode()
    byte_offsets = pa.py_buffer(_byte_offsets(encoded, word_starts).astype(np.int32))
    words = pa.StringArray.from_buffers(
        len(word_starts) - 1, byte_offsets, pa.py_buffer(encoded)
    )
    return list_array(words, np.diff(np.searchsorted(word_starts, text_offsets)))


def _find_matches(pattern: str, text: str) -> list[str]:
    mapped_text = _from_code_points(_build_code_point_map()[_to_code_points(text)])
    return [
        text[match.start() : match.end()]
        for match in regex.finditer(pattern, mapped_text)
    ]


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def _from_code_points(code_points: np.ndarray) -> str:
    return code_points.tobytes().decode("utf-32-le")


@cache
def _build_code_point_map() -> np.ndarray:
    """Map code points assigned in tiktoken to themselves, and others to U+FFFF (never assigned)."""
    code_points = np.arange(sys.maxunicode + 1, dtype="<u4")
    code_points[_SURROGATES] = _UNASSIGNED_CODE_POINT
    # With no merges, encoding returns the raw bytes of whatever the pattern matches.
    assigned_filter = tiktoken.Encoding(
        "assigned",
        pat_str=r"\P{Cn}",
        mergeable_ranks={bytes([value]): value for value in range(256)},
        special_tokens={},
    )
    assigned = _to_code_points(
        bytes(assigned_filter.encode_ordinary(_from_code_points(code_points))).decode()
    )
    code_point_map = np.full_like(code_points, _UNASSIGNED_CODE_POINT)
    code_point_map[assigned] = assigned
    return code_point_map


def _byte_offsets(encoded: bytes, char_offsets: np.ndarray) -> np.ndarray:
    """Convert character offsets to UTF-8 byte offsets by counting preceding continuation bytes."""
    continuation_offsets = np.flatnonzero(
        np.frombuffer(encoded, np.uint8) & 0xC0 == 0x80
    )
    lead_byte_counts = continuation_offsets - np.arange(len(continuation_offsets))
    return char_offsets + np.searchsorted(lead_byte_counts, char_offsets, side="right")


@cache
def _character_classes() -> np.ndarray:
    all_chars = _from_code_points(_build_code_point_map())
    classes = np.full(len(all_chars), _OTHER, np.uint8)
    for char_class, pattern in (
        (_LETTER, r"\p{L}+"),
        (_NUMBER, r"\p{N}+"),
        (_SPACE, r"\s+"),
    ):
        for match in regex.finditer(pattern, all_chars):
            classes[match.start() : match.end()] = char_class
    return classes


def _word_starts(joined_text: str, text_offsets: np.ndarray) -> np.ndarray:
    """Return a boolean mask of word starts in ``joined_text``, with the end position also set."""
    code_points = _to_code_points(joined_text)
    classes = _character_classes()[code_points]
    is_text_start = np.zeros(len(code_points) + 1, bool)
    is_text_start[text_offsets] = True
    is_word_start = is_text_start.copy()
    is_word_start[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last whitespace character before a word. If it is a space, it joins that word.
    before_word = (
        (classes[:-1] == _SPACE) & (classes[1:] != _SPACE) & ~is_text_start[1:-1]
    )
    is_word_start[:-2] |= before_word
    is_word_start[1:-1] &= ~(before_word & (code_points[:-1] == ord(" ")))

    for contraction in _CONTRACTION.finditer(joined_text):
        start, end = contraction.span()
        if is_word_start[start] and not is_text_start[start + 1 : end].any():
            is_word_start[start + 1], is_word_start[end] = False, True
    return is_word_start
