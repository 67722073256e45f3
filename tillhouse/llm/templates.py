"""Convert texts to templates: numbers, units and names become typed slots; the rest stays literal.

Case and punctuation are ignored. Names are detected only by capitalisation, which may differ in a
copy, so each text is tokenized into two views: a template view and a literal view.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np

from tillhouse.llm.words import HashIndex, Words, prose_alphabet, mix64, window_hashes
from tillhouse.llm.workers import list_array

LITERAL, NUMBER, UNIT, NAME = range(4)

WINDOW_SCHEMA = (
    "template long, view int, position int, tokens int, start int, end int, "
    "kinds array<tinyint>, fillers array<long>, vague boolean"
)

# English number words. "One" is excluded because it is more often a pronoun.
NUMBER_WORDS = """
    zero two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
""".split()

# Units of length, area, mass, volume, time, money and physics that form their plural with an s.
REGULAR_UNITS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile
    acre hectare milligram gram kilogram ounce pound ton tonne
    milliliter millilitre liter litre cup pint quart gallon
    second minute hour day week month year cent dollar euro rupee peso
    degree volt watt joule newton calorie
""".split()

# Units with irregular plurals, and abbreviations.
OTHER_UNITS = """
    inch inches foot feet yen percent mm cm m km ft mg g kg oz lb lbs ml l mph kph usd eur gbp
""".split()

# Words that are often capitalised at the start of a sentence or question but are not names.
NAME_STOPWORDS = """
    a after all an and are as at before but by calculate can did do does each every find for from
    given he her his how if in is it its let of on one she so suppose that the their then there
    these they this to was we were what when where which while who why with you
""".split()

_PLACEHOLDERS = mix64(np.arange(4, dtype=np.uint64))


@cache
def _build_word_kind_lookup() -> tuple[HashIndex, np.ndarray]:
    units = [*REGULAR_UNITS, *(f"{unit}s" for unit in REGULAR_UNITS), *OTHER_UNITS]
    kind_by_word = {
        **dict.fromkeys(NAME_STOPWORDS, LITERAL),
        **dict.fromkeys(NUMBER_WORDS, NUMBER),
        **dict.fromkeys(units, UNIT),
    }
    hashes = Words(list(kind_by_word), prose_alphabet()).hashes
    return HashIndex(hashes), np.array(list(kind_by_word.values()), np.int8)


@dataclass(frozen=True)
class TokenView:
    """One tokenization of a block of texts, where each token is a literal word or a slot.

    Attributes:
        firsts: the index of each token's first word, followed by the total word count.
        kinds: each token's kind.
        fillers: a hash of each token's actual text.
    """

    number: int
    words: Words
    firsts: np.ndarray
    kinds: np.ndarray
    fillers: np.ndarray

    def templates(self, width: int) -> Iterator[tuple[np.ndarray, np.ndarray, bool]]:
        """Yield the start indices, hashes and ``vague`` flag for windows of ``width`` tokens.

        A window that is mostly slots, such as a table row, is too generic as a template to identify
        a text. It is emitted twice: as a template flagged ``vague``, and hashed by its actual text.
        """
        is_slot = self.kinds != LITERAL
        slot_indices = np.flatnonzero(is_slot)
        canonical = self.fillers.copy()
        canonical[slot_indices] = _PLACEHOLDERS[self.kinds[slot_indices]]
        hashes = window_hashes(canonical, width) + np.uint64(self.number)

        slot_prefix_sums = np.concatenate([[0], is_slot.cumsum()])
        vague_starts = np.flatnonzero(
            2 * (slot_prefix_sums[width:] - slot_prefix_sums[:-width]) > width
        )
        if len(vague_starts):
            yield vague_starts, hashes[vague_starts], True
            literal_hashes = self.fillers[
                vague_starts[:, None] + np.arange(width)
            ].ravel()
            hashes[vague_starts] = window_hashes(literal_hashes, width)[
                ::width
            ] + np.uint64(self.number)
        yield np.arange(len(hashes)), hashes, False

    def describe(
        self, window_starts: np.ndarray, hashes: np.ndarray, width: int
    ) -> tuple[np.ndarray, dict]:
        """Return each given window's text index and columns, skipping those that span two texts."""
        words = self.words
        bounds = np.searchsorted(self.firsts, self.words.bounds)
        text_indices = np.searchsorted(bounds, window_starts, side="right") - 1
        within_text = window_starts + width <= bounds[text_indices + 1]
        window_starts = window_starts[within_text]
        text_indices = text_indices[within_text]
        token_indices = window_starts[:, None] + np.arange(width)
        is_slot = self.kinds[token_indices] != LITERAL
        slot_indices = token_indices[is_slot]
        slot_counts = is_slot.sum(axis=1)
        return text_indices, {
            "template": hashes[within_text].view(np.int64),
            "view": np.full(len(window_starts), self.number),
            "position": window_starts - bounds[text_indices],
            "start": words.starts[self.firsts[window_starts]]
            - words.origins[text_indices],
            "end": words.ends[self.firsts[window_starts + width] - 1]
            - words.origins[text_indices],
            "kinds": list_array(self.kinds[slot_indices], slot_counts),
            "fillers": list_array(
                self.fillers[slot_indices].view(np.int64), slot_counts
            ),
            "tokens": np.diff(bounds)[text_indices],
        }


def build_token_views(texts: Sequence[str]) -> Iterator[TokenView]:
    """Yield the literal view of the texts, then the template view."""
    words = Words(texts, prose_alphabet())
    first_chars = words.points[words.starts].view("U1")
    second_chars = words.points[words.starts + 1].view("U1")
    is_name = np.strings.isupper(first_chars) & np.strings.islower(second_chars)
    kinds = np.strings.isdigit(first_chars) * np.int8(NUMBER)
    lookup, lookup_kinds = _build_word_kind_lookup()
    matched, lookup_indices = lookup.find(words.hashes)
    kinds[matched] = lookup_kinds[lookup_indices]
    is_name[matched] = False
    yield TokenView(
        0, words, np.arange(len(kinds) + 1), np.full_like(kinds, LITERAL), words.hashes
    )
    yield _build_template_view(words, kinds + is_name * np.int8(NAME))


def _build_template_view(words: Words, kinds: np.ndarray) -> TokenView:
    """Merge each multi-word slot, such as "1,250.50" or "Mary Ann", into a single token."""
    same_kind = np.flatnonzero((kinds[1:] == kinds[:-1]) & (kinds[1:] != LITERAL)) + 1
    separators = words.points[words.starts[same_kind] - 1].view("U1")
    starts_with_digit = np.strings.isdigit(
        words.points[words.starts[same_kind]].view("U1")
    )
    continuations = same_kind[
        (words.starts[same_kind] == words.ends[same_kind - 1] + 1)
        & np.where(
            starts_with_digit,
            np.isin(separators, list(".,:/")),
            np.isin(separators, list(" -")),
        )
        & ~np.isin(same_kind, words.bounds)
    ]
    token_starts = np.delete(np.arange(len(kinds) + 1), continuations)
    token_hashes = words.hashes[token_starts[:-1]]
    token_indices = np.searchsorted(token_starts, continuations) - 1
    word_offsets = (continuations - token_starts[token_indices]).astype(np.uint64)
    np.add.at(
        token_hashes, token_indices, mix64(words.hashes[continuations] + word_offsets)
    )
    return TokenView(1, words, token_starts, kinds[token_starts[:-1]], token_hashes)
