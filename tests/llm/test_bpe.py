import hashlib
import sys
from itertools import combinations

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import documents, read_sample_rows, table
from tests.support import values
from tillhouse.llm.bpe import Vocabulary, decode_documents, encode_documents
from tillhouse.llm.byte_split import SPLIT_PATTERN, split_texts
from tillhouse.llm.queries import BYTE_RANKS, bpe_round_trip
from tillhouse.llm.tables import resolve_tokenizer_path

EDGE_CASE_TEXTS = [
    "",
    "  it's 12,5  \n\n\tdon'T 😀😀 <|endoftext|>  ",
    "\x00\x1c\x1f \x85\xa0\u2028\u3000 e\u0301 ½ ٣ 漢字 \x1c\x1d a",
    "a" * 30_001,
    "the same words, the same words " * 20_000,
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.load(resolve_tokenizer_path(BYTE_RANKS))


def make_reference_encoder(vocabulary):
    return tiktoken.Encoding(
        "test",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    ).encode_ordinary


def split_with_tiktoken(texts):
    """Return tiktoken's pre-tokenization splits by making every substring a vocabulary token."""
    substrings = {
        text[a:b] for text in texts for a, b in combinations(range(len(text) + 1), 2)
    }
    tokens = list(
        {*(bytes([value]) for value in range(256)), *map(str.encode, substrings)}
    )
    encode = make_reference_encoder(
        Vocabulary({token: rank for rank, token in enumerate(tokens)})
    )
    return [[tokens[rank].decode() for rank in encode(text)] for text in texts]


TEXT_FRAGMENTS = st.sampled_from(
    [*"''  \n\xa0\x1cstrevmldé1½.😀\u088f\U00011de0", "'re", "'ll"]
)


@settings(deadline=None, max_examples=2_000)
@given(st.lists(st.lists(TEXT_FRAGMENTS).map("".join) | st.text(), max_size=4))
def test_split_texts_matches_tiktoken(texts):
    expected = split_with_tiktoken(texts)
    assert split_texts(texts).to_pylist() == expected
    assert split_texts(texts, f"(?:{SPLIT_PATTERN})").to_pylist() == expected


@pytest.mark.parametrize("before", ["a", "1", "!"])
def test_word_boundaries_match_tiktoken_for_every_code_point(before):
    byte_tokens = [bytes([value]) for value in range(256)]
    tokens = byte_tokens + [before.encode() + byte_token for byte_token in byte_tokens]
    vocabulary = Vocabulary({token: rank for rank, token in enumerate(tokens)})
    code_points = [*range(0xD800), *range(0xE000, sys.maxunicode + 1)]
    texts = [before + chr(cp) for cp in code_points]
    encode = make_reference_encoder(vocabulary)
    word_counts = split_texts(texts).value_lengths().to_pylist()
    assert not [
        text
        for text, n in zip(texts, word_counts)
        if (n == 1) != (encode(text)[0] >= 256)
    ]


@settings(deadline=None, max_examples=150)
@given(
    merges=st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=25),
    words=st.lists(st.text("ab", max_size=20), max_size=12),
)
def test_encode_words_matches_tiktoken_for_any_merge_order(merges, words):
    tokens = [*(bytes([value]) for value in range(256)), *map(str.encode, merges)]
    vocabulary = Vocabulary({token: rank for rank, token in enumerate(tokens)}, "[ab]+")
    assert vocabulary.encode_words(words).to_pylist() == [
        *map(make_reference_encoder(vocabulary), words)
    ]


@pytest.mark.parametrize("lexicon_bytes", [0, 12, 10**6])
def test_token_ids_match_tiktoken_for_any_lexicon_size(
    spark, vocabulary, lexicon_bytes
):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, None), (1, EDGE_CASE_TEXTS[1])]
    docs = table(spark, "documents", rows)
    encode = make_reference_encoder(vocabulary)
    encoded = encode_documents(docs, vocabulary, lexicon_bytes=lexicon_bytes)
    assert encoded.columns == [*docs.columns, "token_ids"]
    decoded_rows = decode_documents(encoded, vocabulary).collect()
    assert len(decoded_rows) == len(rows)
    for row in decoded_rows:
        assert (row.token_ids, row.decoded) == (
            encode(row.text or ""),
            (row.text or "").encode(),
        )


def test_sample_documents_round_trip(spark, sample_dir, vocabulary):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    encode = make_reference_encoder(vocabulary)
    docs = [
        (doc, encode(doc["text"])) for doc in read_sample_rows(sample_dir, "documents")
    ]
    assert values(bpe_round_trip(spark, sample_dir)) == sorted(
        (doc["doc_id"], len(ids), digest(",".join(map(str, ids))), digest(doc["text"]))
        for doc, ids in docs
    )


def test_invalid_token_ids_decode_to_null(spark, vocabulary):
    valid_id = vocabulary.ranks[b"a"]
    id_lists = [[valid_id], [], None, [valid_id, None], [-1], [10**6]]
    df = spark.createDataFrame(
        list(enumerate(id_lists)), "n int, token_ids array<int>"
    ).coalesce(1)
    decoded = [
        row.decoded for row in sorted(decode_documents(df, vocabulary).collect())
    ]
    assert decoded == [b"a", b"", None, None, None, None]


def test_accepts_empty_input_and_rejects_incomplete_vocabulary(spark, vocabulary):
    assert (
        encode_documents(documents(spark, []), vocabulary, decode=True).collect() == []
    )
    with pytest.raises(ValueError, match="every single byte"):
        Vocabulary({b"a": 0})
