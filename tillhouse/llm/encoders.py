"""Encode batches of text as token ids using a ``tokenizers`` tokenizer file."""

from __future__ import annotations

from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tillhouse.llm.workers import concat_lists, list_array

_IDS = pa.list_(pa.int32())
_REMEMBERED_BYTES = 40 << 20

# Byte-level vocabularies map non-printable bytes to characters starting at U+0100.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
]
_BYTE_SPELLING = np.arange(256, dtype="<u2")
_BYTE_SPELLING[_UNPRINTABLE] = range(0x100, 0x100 + len(_UNPRINTABLE))

# Matches words of Latin, Greek and Cyrillic letters, for which normalisation is just lowercasing.
# The dotted capital I is excluded because it lowercases to two characters.
_PLAIN_WORD = r"^[^\P{L}İ\x{02B0}-\x{0385}\x{0530}-\x{10FFFF}]+$"

# Lookup table: whether a pair of UTF-8 bytes ends a lowercase Latin letter.
_ENDS_LETTER = np.zeros((256, 256), bool)
_ENDS_LETTER[:, ord("a") : ord("z") + 1] = True
_ENDS_LETTER[0xC3, 0x80:0xC0] = [
    chr(code_point).islower() for code_point in range(0xC0, 0x100)
]

_PROBE = "Two  WORDS,\tcafé.\né it's 42!"


class TextEncoder:
    """Encodes whole texts with any tokenizer, without adding special tokens."""

    def __init__(self, tokenizer_file: str):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        encode = self._tokenizer.encode
        ids = [encode(text, add_special_tokens=False).ids for text in texts.to_pylist()]
        return pa.array(ids, _IDS)


class WordEncoder(TextEncoder):
    """Produces the same ids as :class:`TextEncoder` much faster by caching them per word.

    Requires a byte-level tokenizer that lowercases, drops whitespace and encodes each run of
    letters independently. Raises ``ValueError`` if the two encoders disagree on a sample text.
    """

    def __init__(self, tokenizer_file: str):
        super().__init__(tokenizer_file)
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], _IDS)
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        samples = pa.array([_PROBE, *(token.content for token in added_tokens)])
        if self.encode(samples) != super().encode(samples):
            raise ValueError(f"{tokenizer_file} does not encode word by word")
        del self._tokenizer

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        word_lists = pc.ascii_split_whitespace(
            _separate_punctuation_and_digits(pc.ascii_lower(texts))
        )
        words = word_lists.flatten().dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return concat_lists(ids, word_lists.value_lengths().to_numpy())

    def _ids_of(self, words: pa.StringArray) -> pa.ListArray:
        """Return the token ids of distinct words, encoding and caching any cache misses.

        The cache is in insertion order, so frequent words tend to come first and survive eviction.
        """
        positions = pc.index_in(self._words, words)
        hit_indices = positions.drop_null().to_numpy()
        miss_indices = np.delete(np.arange(len(words)), hit_indices)
        is_plain = pc.match_substring_regex(
            words.take(miss_indices), _PLAIN_WORD
        ).to_numpy(False)
        plain_indices = miss_indices[is_plain]
        other_indices = miss_indices[~is_plain]
        new_ids = [
            self._encode_plain(words.take(plain_indices)),
            super().encode(words.take(other_indices)),
        ]
        ids = pa.concat_arrays([self._ids.filter(positions.is_valid()), *new_ids])

        if self._words.nbytes + self._ids.nbytes > _REMEMBERED_BYTES:
            num_retained = len(self._words) * 3 // 4
            self._words, self._ids = (
                self._words[:num_retained],
                self._ids[:num_retained],
            )
        self._words = pa.concat_arrays(
            [self._words, words.take(plain_indices), words.take(other_indices)]
        )
        self._ids = pa.concat_arrays([self._ids, *new_ids])
        return ids.take(
            np.argsort(np.concatenate([hit_indices, plain_indices, other_indices]))
        )

    def _encode_plain(self, words: pa.StringArray) -> pa.ListArray:
        """Encode plain words directly with the model, skipping the normalizer and pre-tokenizer."""
        joined = " ".join([*pc.utf8_lower(words).to_numpy(False), ""]).encode()
        byte_level_text = (
            _BYTE_SPELLING[np.frombuffer(joined, np.uint8)]
            .tobytes()
            .decode("utf-16-le")
        )
        *byte_level_words, _ = byte_level_text.split(chr(_BYTE_SPELLING[ord(" ")]))
        ids, lengths = [], []
        for tokens in map(self._tokenizer.model.tokenize, byte_level_words):
            ids += [token.id for token in tokens]
            lengths.append(len(tokens))
        return list_array(np.array(ids, np.int32), lengths)


def _separate_punctuation_and_digits(texts: pa.StringArray) -> pa.StringArray:
    """Insert a space between a Latin letter and a following punctuation mark or digit.

    This reduces the number of distinct words to encode.
    """
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32)[texts.offset :][: len(texts) + 1]
    data = np.frombuffer(data_buffer, np.uint8, offsets[-1])
    split_points = np.flatnonzero((data[2:] >= ord("!")) & (data[2:] <= ord("@"))) + 2
    split_points = split_points[
        _ENDS_LETTER[data[split_points - 2], data[split_points - 1]]
    ]
    new_offsets = (offsets + np.searchsorted(split_points, offsets)).astype(np.int32)
    new_data = np.insert(data, split_points, ord(" "))
    return pa.StringArray.from_buffers(
        len(texts), pa.py_buffer(new_offsets), pa.py_buffer(new_data)
    )
