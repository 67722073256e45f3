import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm.support import documents, read_sample_rows, table
from tests.support import values
from tillhouse.llm import encoders
from tillhouse.llm.encoders import TextEncoder, WordEncoder
from tillhouse.llm.queries import WORD_TOKENIZER, stored_token_ids
from tillhouse.llm.tables import resolve_tokenizer_path
from tillhouse.llm.token_store import TokenStore, write_token_store
from tillhouse.llm.wavelet import BLOCK_BITS, WaveletMatrix, serialize


def make_reference_encoder(tokenizer_name):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize(
    ("length", "highest"),
    [(0, 1), (1, 0), (300, 255), (BLOCK_BITS, 256), (2 * BLOCK_BITS + 9, 200_000)],
)
def test_wavelet_matrix_queries_match_uncompressed_sequence(length, highest):
    rng = np.random.default_rng(length)
    tokens = rng.zipf(1.2, length).clip(max=highest + 1) - 1
    matrix = WaveletMatrix(pa.BufferReader(serialize(tokens, b"note")))
    assert (len(matrix), matrix.attachment()) == (length, b"note")
    assert matrix.decode().tolist() == tokens.tolist()
    positions = rng.permutation(length)
    assert matrix.access(positions).tolist() == tokens[positions].tolist()
    for token in (-1, 0, 1, 77, highest, 2**40):
        assert (
            matrix.occurrences(token).tolist()
            == np.flatnonzero(tokens == token).tolist()
        )
        for end in (None, 0, length // 2, BLOCK_BITS):
            assert matrix.count(token, end) == (tokens[:end] == token).sum()
    with pytest.raises(IndexError):
        matrix.access([length])


def test_shard_is_compressed_and_corruption_is_detected():
    tokens = np.random.default_rng(0).zipf(1.5, 100_000).clip(max=49_000)
    shard = serialize(tokens)
    assert len(shard) < len(tokens)
    # Both shards are corrupted on purpose.
    with pytest.raises(zstandard.ZstdError):
        WaveletMatrix(pa.BufferReader(shard[:-1] + bytes([shard[-1] ^ 1]))).decode()
    with pytest.raises(ValueError, match="Not a token shard"):
        WaveletMatrix(pa.BufferReader(shard[1:]))


def test_word_encoder_matches_reference_across_cache_evictions(monkeypatch):
    monkeypatch.setattr(encoders, "_REMEMBERED_BYTES", 600)
    encoder = WordEncoder(resolve_tokenizer_path(WORD_TOKENIZER))
    encode = make_reference_encoder(WORD_TOKENIZER)
    edge_cases = [
        *" \t\n\x0b\x1c\x85\xa0\u0301ΣİeA1.,é×<$'",
        "'s",
        "<|endoftext|>",
        "word",
    ]
    fragments = st.sampled_from(edge_cases) | st.characters(codec="utf-8")

    @settings(deadline=None, max_examples=200)
    @given(st.lists(st.lists(fragments).map("".join), min_size=1, max_size=5))
    def assert_matches_reference(texts):
        assert encoder.encode(pa.array(texts)).to_pylist() == list(map(encode, texts))

    assert_matches_reference()
    unicode_texts = [
        f"a{chr(code_point)}e\n{chr(code_point)}." for code_point in range(0x600)
    ]
    assert encoder.encode(pa.array(unicode_texts)[1:]).to_pylist() == list(
        map(encode, unicode_texts[1:])
    )
    with pytest.raises(ValueError, match="word by word"):
        WordEncoder(resolve_tokenizer_path("byte_bpe_50k.json"))


@pytest.mark.usefixtures("without_broadcasts")
def test_sample_documents_round_trip_in_order(spark, sample_dir):
    encode = make_reference_encoder(WORD_TOKENIZER)
    docs = read_sample_rows(sample_dir, "documents")
    encoded = sorted((doc["doc_id"], [*encode(doc["text"]), 1]) for doc in docs)
    starts = accumulate((len(ids) for _, ids in encoded), initial=0)
    assert values(stored_token_ids(spark, sample_dir)) == [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for (doc_id, ids), start in zip(encoded, starts)
    ]


def test_multi_shard_store_with_edge_case_rows_is_searchable(spark, tmp_path):
    name = "byte_bpe_50k.json"
    store_dir = str(tmp_path / "token store")
    eos_id = 50256
    rows = [
        (None, "a cat"),
        (1, None),
        (2, ""),
        (3, " cat" * 30_000),
        (4, "no"),
        (4, "no"),
    ]
    docs_df = table(spark, "documents", rows[::-1])
    encoder = TextEncoder(resolve_tokenizer_path(name))
    write_token_store(docs_df, store_dir, encoder, eos_id, shard_tokens=4)
    with pytest.raises(FileExistsError):
        write_token_store(docs_df, store_dir, encoder, eos_id)

    encode = make_reference_encoder(name)
    store = TokenStore(spark, store_dir)
    tokens = [
        (doc_id, *pair)
        for doc_id, text in rows
        for pair in enumerate([*encode(text), eos_id])
    ]
    stream, (cat_id,) = [
        (position, *token) for position, token in enumerate(tokens)
    ], encode(" cat")
    assert values(store.manifest, "tokens") == [1, 4, 4, 30_001]
    packed_ids = b"".join(ids for _, ids in values(store.documents(), "start", "ids"))
    assert np.frombuffer(packed_ids, "<u4").tolist() == [token[-1] for token in stream]
    columns = ("position", "doc_id", "offset")
    assert values(store.tokens_between(2, 9), *columns, "token") == stream[2:9]
    assert values(store.occurrences(cat_id), *columns) == [
        row[:3] for row in stream if row[3] == cat_id
    ]
    assert values(store.count([cat_id, eos_id, 7])) == [
        (7, 0),
        (cat_id, 30_001),
        (eos_id, 6),
    ]


@pytest.mark.usefixtures("without_broadcasts")
def test_null_id_rows_are_spread_across_partitions_in_text_order(spark, tmp_path, draw):
    name = "byte_bpe_50k.json"
    texts = [draw.text(20) for _ in range(400)]
    docs_df = table(spark, "documents", [(None, text) for text in texts])
    store = write_token_store(
        docs_df, str(tmp_path), TextEncoder(resolve_tokenizer_path(name)), 1
    )
    assert max(values(store.manifest, "documents")) < len(texts) / 4
    encode = make_reference_encoder(name)
    expected = [token for text in sorted(texts) for token in (*encode(text), 1)]
    packed_ids = b"".join(ids for _, ids in values(store.documents(), "start", "ids"))
    assert np.frombuffer(packed_ids, "<u4").tolist() == expected


def test_empty_table_produces_empty_store(spark, tmp_path):
    encoder = TextEncoder(resolve_tokenizer_path(WORD_TOKENIZER))
    store = write_token_store(documents(spark, []), str(tmp_path), encoder, 1)
    assert store.documents().collect() == []
