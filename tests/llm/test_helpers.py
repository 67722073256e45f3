import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tillhouse.llm.words import HashIndex, Words, prose_alphabet, spaced_alphabet
from tillhouse.llm.workers import block_slices


@settings(deadline=None)
@given(st.lists(st.text("aAbé \n\x00\xa0😀", max_size=12), max_size=6))
def test_hashes_are_equal_iff_words_are_equal(texts):
    tokenized = [text.encode().lower().split() for text in texts]
    words = Words(texts, spaced_alphabet())
    tokens = sum(tokenized, [])
    assert np.diff(words.bounds).tolist() == list(map(len, tokenized))
    assert (
        len(set(zip(tokens, words.hashes)))
        == len(set(tokens))
        == len(set(words.hashes))
    )


def test_prose_alphabet_ignores_case_and_punctuation_in_any_script():
    words = Words(["Été, οδός: नमस्ते!", "ÉTÉ ΟΔΌΣ_नमस्ते"], prose_alphabet())
    assert words.hashes[:3].tolist() == words.hashes[3:].tolist()


def test_hash_index_finds_only_indexed_hashes():
    query_hashes = np.array([5, 9, 2**64 - 1, 7], np.uint64)
    query_positions, index_positions = HashIndex(np.array([7, 5], np.uint64)).find(
        query_hashes
    )
    assert (query_positions.tolist(), index_positions.tolist()) == ([0, 3], [1, 0])


def test_blocks_respect_size_limit_unless_single_item_exceeds_it():
    sizes = np.array([0, 4, 6, 1, 30, 0, 0])
    assert [sizes[block].tolist() for block in block_slices(sizes, 10)] == [
        [0, 4, 6],
        [1],
        [30],
        [0, 0],
    ]
