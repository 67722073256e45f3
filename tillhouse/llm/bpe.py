"""Byte-level BPE tokenization that applies a vocabulary's merges to a corpus's distinct words.

A small set of words accounts for much of a corpus. Spark counts the words and encodes the frequent
ones once, producing a size-bounded lookup table (the lexicon). Documents are then encoded within
their partitions by lexicon lookup, and the remaining rare words are encoded once per block of
documents. Both paths produce the same token ids, and documents are never shuffled.
"""

from __future__ import annotations

import base64
from array import array
from collections.abc import Iterator, Mapping, Sequence
from heapq import heappop, heappush
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.byte_split import SPLIT_PATTERN, split_texts
from tillhouse.llm.columns import sanitize_text
from tillhouse.llm.workers import (
    BLOCK_BYTES,
    LARGE_BLOCK_BYTES,
    Columns,
    block_slices,
    concat_lists,
    list_array,
    map_batches,
    prepare_workers,
    text_blocks,
    make_text_udf,
)
from tillhouse.operators.columns import unique_column_name
from tillhouse.session import materialize

DEFAULT_LEXICON_BYTES = 8 << 20

# Encoding uses about twice as much memory per byte of text as counting words.
_ENCODED_BLOCK_BYTES = LARGE_BLOCK_BYTES // 2
_NONE = -1


class Vocabulary:
    """A BPE vocabulary in which each token's rank is both its id and its merge priority."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for every single byte"
            )
        self.ranks = dict(ranks)
        self.pattern = pattern
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )

    @classmethod
    def load(cls, path: str, pattern: str = SPLIT_PATTERN) -> Vocabulary:
        """Load a local rank file with one Base64-encoded token and its rank per line."""
        lines = [
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        ]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in lines}, pattern
        )

    def encode_words(self, words: Sequence[str]) -> pa.ListArray:
        """Return the token ids for each word."""
        return BatchMerger([word.encode() for word in words], self.ranks).run()

    def decode(self, ids: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids to bytes, or to null if it is null or has an unknown id."""
        flat_ids = ids.flatten()
        in_range = pc.and_(
            pc.greater_equal(flat_ids, 0), pc.less(flat_ids, len(self._tokens))
        )
        tokens = self._tokens.take(pc.if_else(in_range, flat_ids, None))
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        return pc.if_else(
            ids.is_valid(), pc.binary_join(list_array(tokens, lengths), b""), None
        )


class BatchMerger:
    """Applies BPE merges in rank order to a batch of words.

    The words are concatenated and stored as doubly linked lists of tokens, each identified by its
    starting byte offset. An inverted index maps each adjacent token pair, keyed by the rank of the
    merged token, to the positions where it occurs. A merge visits only those positions and indexes
    only the two new pairs it creates. Stale entries are skipped lazily.
    """

    def __init__(self, words: Sequence[bytes], ranks: Mapping[bytes, int]):
        self._ranks = ranks
        self._bytes = b"".join(words)
        size = len(self._bytes)
        self._word_starts = list(accumulate(map(len, words), initial=0))
        self._opens_word = bytearray(size + 1)
        self._next = array("i", range(1, size + 2))
        self._previous = array("i", range(-1, size))
        self._pair_rank = array("i", [_NONE]) * size
        self._positions: dict[int, list[int]] = {}
        self._pending_ranks: list[int] = []

        for start in self._word_starts:
            self._opens_word[start] = True
        for start, word in zip(self._word_starts, words):
            if word and word in ranks:
                self._next[start] = start + len(word)
            else:
                for position in range(start, start + len(word) - 1):
                    self._file_pair(position)

    def run(self) -> pa.ListArray:
        """Apply all merges, breaking rank ties left to right, and return each word's token ids."""
        rank_heap = self._pending_ranks
        while rank_heap:
            rank = rank_heap[0]
            positions = self._positions[rank]
            # A merge can create a lower-ranked pair, which must be processed first.
            while positions and rank_heap[0] == rank:
                position = heappop(positions)
                if self._pair_rank[position] == rank:
                    self._merge(position)
            if rank_heap[0] == rank:
                del self._positions[heappop(rank_heap)]
        ids = [self._ids(start, end) for start, end in pairwise(self._word_starts)]
        return pa.array(ids, pa.list_(pa.int32()))

    def _file_pair(self, left: int) -> None:
        right = self._next[left]
        rank = _NONE
        if not self._opens_word[right]:
            rank = self._ranks.get(self._bytes[left : self._next[right]], _NONE)
        self._pair_rank[left] = rank
        if rank in self._positions:
            heappush(self._positions[rank], left)
        elif rank != _NONE:
            self._positions[rank] = [left]
            heappush(self._pending_ranks, rank)

    def _merge(self, left: int) -> None:
        right = self._next[left]
        self._pair_rank[right] = _NONE
        self._next[left] = self._next[right]
        self._previous[self._next[left]] = left
        self._file_pair(left)
        if not self._opens_word[left]:
            self._file_pair(self._previous[left])

    def _ids(self, position: int, end: int) -> list[int]:
        ids = []
        while position < end:
            ids.append(self._ranks[self._bytes[position : self._next[position]]])
            position = self._next[position]
        return ids


def encode_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    text_column: str = "text",
    decode: bool = False,
    lexicon_bytes: int = DEFAULT_LEXICON_BYTES,
) -> DataFrame:
    """Add ``token_ids`` and, if ``decode`` is true, a ``decoded`` column with the decoded bytes.

    ``lexicon_bytes`` limits the total size of the words that are pre-encoded and broadcast.
    It only affects performance. Special tokens are not recognised and are encoded as plain text.

    Null or empty text produces no token ids and decodes to empty bytes. All rows, including
    duplicates, keep their other columns. Existing columns with an output name are overwritten.
    """
    spark = docs.sparkSession
    texts_df = docs.select(sanitize_text(text_column).alias("text"))
    lexicon = _build_lexicon(texts_df, vocabulary, lexicon_bytes)
    broadcast_lookups = spark.sparkContext.broadcast((vocabulary, lexicon))
    output_types = {"token_ids": "array<int>"} | (
        {"decoded": "binary"} if decode else {}
    )

    def encode(block: list[str]) -> pa.Array:
        worker_vocabulary, worker_lexicon = broadcast_lookups.value
        ids = _encode_block(block, worker_vocabulary, worker_lexicon)
        fields = [ids, worker_vocabulary.decode(ids)] if decode else [ids]
        return pa.StructArray.from_arrays(fields, list(output_types))

    result_schema = ", ".join(
        f"{name} {data_type}" for name, data_type in output_types.items()
    )
    encode_udf = make_text_udf(spark, encode, result_schema, _ENCODED_BLOCK_BYTES)
    temp_column = unique_column_name(docs, "encoded")
    encoded_df = docs.withColumn(temp_column, encode_udf(sanitize_text(text_column)))
    return encoded_df.withColumns(
        {name: F.col(temp_column)[name] for name in output_types}
    ).drop(temp_column)


def decode_documents(
    docs: DataFrame, vocabulary: Vocabulary, ids_column: str = "token_ids"
) -> DataFrame:
    """Add or replace ``decoded`` with each row's bytes, or null if any token id is null or unknown.

    The result is binary because a slice of a document's ids can end inside a multi-byte character.
    """
    prepare_workers(docs.sparkSession)
    broadcast_vocabulary = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for block in block_slices(
                ids.value_lengths().fill_null(0).to_numpy(), BLOCK_BYTES
            ):
                yield broadcast_vocabulary.value.decode(ids[block])

    return docs.withColumn("decoded", F.arrow_udf(decode, "binary")(ids_column))


def _build_lexicon(
    texts: DataFrame, vocabulary: Vocabulary, byte_budget: int
) -> pa.RecordBatch:
    """Return ``text`` and ``ids`` for the most frequent words, up to ``byte_budget`` bytes of text.

    Words are selected in whole frequency buckets to avoid a global sort.
    """
    pattern = vocabulary.pattern

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in text_blocks(batches, LARGE_BLOCK_BYTES):
            word_counts = (
                split_texts(block["text"].to_pylist(), pattern).flatten().value_counts()
            )
            yield {
                "text": word_counts.field("values"),
                "count": word_counts.field("counts"),
            }

    block_counts_df = map_batches(texts, count_words, "text string, count long")
    word_counts_df = block_counts_df.groupBy("text").agg(F.sum("count").alias("count"))
    repeated_df = materialize(
        word_counts_df.filter("count > 1").selectExpr(
            "text", "floor(4 * log2(count)) AS frequency"
        )
    )
    bucket_sizes = (
        repeated_df.groupBy("frequency").agg(F.sum(F.octet_length("text"))).collect()
    )
    selected_buckets = []
    for bucket, size in sorted(bucket_sizes, reverse=True):
        if size <= byte_budget:
            selected_buckets.append(bucket)
            byte_budget -= size

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in text_blocks(batches):
            yield {
                "text": block["text"],
                "ids": vocabulary.encode_words(block["text"].to_pylist()),
            }

    num_partitions = texts.sparkSession.sparkContext.defaultParallelism
    selected_df = repeated_df.filter(
        F.col("frequency").isin(selected_buckets)
    ).repartition(num_partitions, "text")
    table = map_batches(
        selected_df, encode_batches, "text string, ids array<int>"
    ).toArrow()
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], ["text", "ids"]
    )


def _encode_block(
    texts: list[str], vocabulary: Vocabulary, lexicon: pa.RecordBatch
) -> pa.ListArray:
    words_per_text = split_texts(texts, vocabulary.pattern)
    words = words_per_text.flatten().dictionary_encode()

    # The block's distinct words are the smaller side, so probe them with the lexicon entries.
    match_indices = pc.index_in(lexicon["text"], words.dictionary)
    hits = match_indices.drop_null().to_numpy()
    misses = np.delete(np.arange(len(words.dictionary)), hits)
    miss_ids = vocabulary.encode_words(words.dictionary.take(misses).to_pylist())
    hit_ids = lexicon["ids"].filter(match_indices.is_valid()).cast(miss_ids.type)
    ids = pa.concat_arrays([hit_ids, miss_ids]).take(
        np.argsort(np.concatenate([hits, misses]))
    )
    return concat_lists(
        ids.take(words.indices), words_per_text.value_lengths().to_numpy()
    )
