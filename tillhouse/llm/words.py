"""Vectorized word tokenization and hashing for blocks of texts, with no per-word Python loop."""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Sequence
from functools import cache, cached_property
from itertools import pairwise

import numpy as np

_HASH_BASE = 0x9E3779B97F4A7C15
_WINDOW_HASH_BASE = np.uint64(0xD6E8FEB86659FD93)
# Large enough for a typical block. Powers for longer inputs are not cached.
_POWER_CACHE_SIZE = 1 << 19


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so each output bit depends on all 64 input bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _code_point_hashes() -> np.ndarray:
    return mix64(np.arange(1, sys.maxunicode + 2, dtype=np.uint64))


@cache
def spaced_alphabet() -> np.ndarray:
    """Return an alphabet that splits on ASCII whitespace and case-folds only A to Z."""
    char_hashes = _code_point_hashes()
    char_hashes[ord("A") : ord("Z") + 1] = char_hashes[ord("a") : ord("z") + 1]
    char_hashes[list(b" \t\n\v\f\r")] = 0
    return char_hashes


@cache
def prose_alphabet() -> np.ndarray:
    """Return a case-insensitive alphabet of Unicode letters, digits and combining marks."""
    char_hashes = _code_point_hashes()
    characters = np.arange(len(char_hashes), dtype=np.uint32).view("U1")
    for code_point in np.flatnonzero(
        np.strings.isupper(characters) | np.strings.islower(characters)
    ):
        upper = chr(code_point).upper()
        char_hashes[code_point] = char_hashes[
            ord((upper if len(upper) == 1 else chr(code_point)).lower()[0])
        ]
    is_word_char = np.strings.isalnum(characters)
    is_word_char[
        [n for n in range(0x3100) if unicodedata.category(chr(n)).startswith("M")]
    ] = True
    char_hashes[~is_word_char] = 0
    return char_hashes


def _compute_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the first ``count`` powers of the hash base and its inverse, modulo ``2 ** 64``."""
    inverse = pow(_HASH_BASE, -1, 1 << 64)
    return tuple(
        np.full(count, base, np.uint64).cumprod() for base in (_HASH_BASE, inverse)
    )


@cache
def _get_cached_powers() -> tuple[np.ndarray, np.ndarray]:
    return _compute_powers(_POWER_CACHE_SIZE)


class Words:
    """The words of a batch of texts, stored in flat arrays that span the whole batch.

    An alphabet is a lookup table mapping each code point to a hash, or to zero for a separator.

    Attributes:
        points: the code points of the concatenated texts, with a space before and after each.
        starts, ends: each word's start and end offsets in ``points``.
        origins: each text's start offset in ``points``.
        bounds: the cumulative word count before each text, followed by the total.
    """

    def __init__(self, texts: Sequence[str], alphabet: np.ndarray):
        self.points = np.frombuffer(
            " ".join(["", *texts, ""]).encode("utf-32-le"), np.uint32
        )
        char_hashes = alphabet.take(self.points)
        is_word_char = char_hashes != 0
        boundaries = np.flatnonzero(is_word_char[1:] != is_word_char[:-1]) + 1
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.origins = np.cumsum([1, *(len(text) + 1 for text in texts)])
        self.bounds = np.searchsorted(self.starts, self.origins)

        exceeds_cache = len(char_hashes) > _POWER_CACHE_SIZE
        powers, self._inverse_powers = (
            _compute_powers(len(char_hashes)) if exceeds_cache else _get_cached_powers()
        )
        char_hashes *= powers[: len(char_hashes)]
        self._sums = char_hashes.cumsum()

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return self._hash_between(self.starts, self.ends)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def stem_hashes(self, word_indices: np.ndarray, length: int) -> np.ndarray:
        """Hash the first ``length`` characters of the given words, which must not be shorter."""
        return self._hash_between(
            self.starts[word_indices], self.starts[word_indices] + length
        )

    def _hash_between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        span_sums = self._sums[ends - 1] - self._sums[starts - 1]
        return mix64(span_sums * self._inverse_powers[starts])


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a hash of each sliding window of ``width`` values, indexed by start position."""
    num_windows = max(len(hashes) - width + 1, 0)
    combined = hashes[:num_windows].copy()
    for offset in range(1, width):
        combined *= _WINDOW_HASH_BASE
        combined += hashes[offset : offset + num_windows]
    return mix64(combined)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than ``np.unique`` on hashes."""
    ordered = np.sort(values)
    return np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])


def shingle_sets(texts: Sequence[str], width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``width`` words, as sorted 64-bit hashes.

    Words are split on ASCII whitespace, with A to Z lowercased. A text with fewer than ``width``
    words produces a single shingle of all its words, and a text with no words produces none.
    """
    words = Words(texts, spaced_alphabet())
    shingles = window_hashes(words.hashes, width)
    return [
        (
            sorted_distinct(shingles[start : end - width + 1])
            if end - start >= width
            else window_hashes(words.hashes[start:end], max(end - start, 1))
        )
        for start, end in pairwise(words.bounds.tolist())
    ]


class HashIndex:
    """An index of distinct 64-bit hashes, designed for bulk lookups where most values miss."""

    def __init__(self, hashes: np.ndarray):
        self._order = np.argsort(hashes)
        self._sorted = hashes[self._order]
        prefix_bits = len(hashes).bit_length() + 6
        self._shift = np.uint64(64 - prefix_bits)
        self._occupied = np.zeros(1 << prefix_bits, bool)
        self._occupied[hashes >> self._shift] = True

    def find(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each match's position in ``values`` and in the original hash array."""
        candidates = np.flatnonzero(
            self._occupied.take((values >> self._shift).view(np.int64))
        )
        positions = np.searchsorted(self._sorted, values[candidates]).clip(
            max=len(self._sorted) - 1
        )
        is_match = self._sorted[positions] == values[candidates]
        return candidates[is_match], self._order[positions[is_match]]
