"""A tokenized corpus stored as wavelet matrix files, written and queried by Spark tasks.

The store directory contains ``shards/``, with one file per contiguous range of whole documents,
and ``manifest/``, a Parquet table with each file's offset in the token stream. The manifest is
written last, and only the files it lists belong to the store. Executors access the shards through
PyArrow's file systems.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import wavelet
from tillhouse.llm.columns import select_id_and_text
from tillhouse.llm.encoders import TextEncoder
from tillhouse.llm.prefix_sums import with_prefix_sums
from tillhouse.llm.wavelet import WaveletMatrix
from tillhouse.llm.workers import (
    LARGE_BLOCK_BYTES,
    Columns,
    block_slices,
    map_batches,
    text_blocks,
)
from tillhouse.session import materialize
from tillhouse.sources.files import Folder

DEFAULT_SHARD_TOKENS = 1 << 23

_TOKENS_PER_BATCH = 1 << 20
_SHARDS_PER_TASK = 4
# Length of the text prefix added to the range partitioning key to spread the rows of a skewed id.
_RANGE_CHARACTERS = 64


def write_token_store(
    docs: DataFrame,
    store_dir: str,
    encoder: TextEncoder,
    eos_token_id: int,
    shard_tokens: int = DEFAULT_SHARD_TOKENS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> TokenStore:
    """Encode the documents, append ``eos_token_id`` to each, and store them in id order.

    Each task writes one id range as shards of at most ``shard_tokens`` tokens; a longer document
    gets its own shard. File writes are atomic, and a retried task rewrites the same files.
    ``store_dir`` must be new or empty.

    Ids must be integers. A null or empty text is stored as just the EOS token. Every row is stored,
    including duplicates: null ids sort first, and ties are broken by text. Empty input produces an
    empty store, and other columns are ignored.
    """
    spark = docs.sparkSession
    if eos_token_id < 0:
        raise ValueError("The end id must not be negative")
    if Folder(spark, store_dir).names():
        raise FileExistsError(f"{store_dir} is not empty")
    shard_dir = Folder(spark, f"{store_dir}/shards")
    shard_dir.create()
    location = shard_dir.uri
    broadcast_encoder = spark.sparkContext.broadcast(encoder)

    def encode_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int | None, np.ndarray]]:
        for block in text_blocks(batches, LARGE_BLOCK_BYTES):
            encoded = broadcast_encoder.value.encode(block["text"])
            end_offsets = encoded.value_lengths().to_numpy().cumsum()
            tokens = np.insert(encoded.flatten().to_numpy(), end_offsets, eos_token_id)
            tokens = tokens.astype(np.min_scalar_type(tokens.max()))
            boundaries = end_offsets + np.arange(1, len(end_offsets) + 1)
            yield from zip(block["id"].to_pylist(), np.split(tokens, boundaries[:-1]))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        partition_id = TaskContext.get().partitionId()
        for shard_index, (doc_ids, token_arrays) in enumerate(
            _batch_into_shards(encode_batches(batches), shard_tokens)
        ):
            file_name = f"{partition_id:07d}-{shard_index:07d}.wm"
            _write_shard(f"{location}/{file_name}", doc_ids, token_arrays)
            yield {
                "file": [file_name],
                "documents": [len(doc_ids)],
                "tokens": [sum(map(len, token_arrays))],
            }

    texts = select_id_and_text(docs, id_column, text_column)
    partitioned = texts.repartitionByRange(
        "id", F.substring("text", 1, _RANGE_CHARACTERS)
    )
    ordered = partitioned.sortWithinPartitions("id", "text")
    files = materialize(
        map_batches(
            ordered, write_partition, "file string, documents long, tokens long"
        )
    )
    manifest, _ = with_prefix_sums(files, ["file"], {"start": F.col("tokens")})
    manifest.write.parquet(f"{store_dir}/manifest")
    return TokenStore(spark, store_dir)


def _batch_into_shards(
    documents: Iterator[tuple[int | None, np.ndarray]], shard_tokens: int
) -> Iterator[tuple[list[int | None], list[np.ndarray]]]:
    doc_ids, token_arrays, num_tokens = [], [], 0
    for doc_id, tokens in documents:
        if doc_ids and num_tokens + len(tokens) > shard_tokens:
            yield doc_ids, token_arrays
            doc_ids, token_arrays, num_tokens = [], [], 0
        doc_ids.append(doc_id)
        token_arrays.append(tokens)
        num_tokens += len(tokens)
    if doc_ids:
        yield doc_ids, token_arrays


def _write_shard(
    address: str, doc_ids: list[int | None], token_arrays: list[np.ndarray]
) -> None:
    """Write the tokens, with their document metadata attached as an Arrow stream."""
    lengths = pa.array(map(len, token_arrays), pa.int64())
    documents = pa.record_batch(
        {"doc_id": pa.array(doc_ids, pa.int64()), "n_tokens": lengths}
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, documents.schema, options=options) as writer:
        writer.write_batch(documents)

    fs, path = FileSystem.from_uri(address)
    temp_path = f"{path}.{uuid.uuid4().hex}"
    with fs.open_output_stream(temp_path) as file:
        file.write(
            wavelet.serialize(
                np.concatenate(token_arrays), sink.getvalue().to_pybytes()
            )
        )
    fs.move(temp_path, path)


@dataclass
class _Shard:
    """An open shard that begins at offset ``start`` in the global token stream."""

    matrix: WaveletMatrix
    start: int

    @cached_property
    def documents(self) -> pa.RecordBatch:
        return pa.ipc.open_stream(self.matrix.attachment()).read_next_batch()

    @cached_property
    def offsets(self) -> np.ndarray:
        """Each document's start offset in the shard, followed by the last one's end offset."""
        return np.concatenate([[0], self.documents["n_tokens"].to_numpy().cumsum()])

    def locate(self, positions: np.ndarray) -> dict:
        """Map shard-local positions to a document id, in-document offset and global position."""
        doc_indices = np.searchsorted(self.offsets, positions, side="right") - 1
        return {
            "doc_id": self.documents["doc_id"].take(doc_indices),
            "offset": positions - self.offsets[doc_indices],
            "position": positions + self.start,
        }


@contextmanager
def _open_shard(address: str, start: int) -> Iterator[_Shard]:
    fs, path = FileSystem.from_uri(address)
    with fs.open_input_file(path) as file:
        yield _Shard(WaveletMatrix(file), start)


class TokenStore:
    """Reader for the output of :func:`write_token_store`. Positions are global across documents."""

    _PLACE = "doc_id long, offset long, position long"

    def __init__(self, spark: SparkSession, store_dir: str):
        self.manifest = spark.read.parquet(f"{store_dir}/manifest")
        self._location = Folder(spark, f"{store_dir}/shards").uri

    def documents(self) -> DataFrame:
        """Return each document's ``doc_id``, ``start``, ``n_tokens`` and ``ids``, including EOS.

        Token ids are packed as little-endian unsigned 32-bit integers, ready for a data loader.
        """

        def read_shard(shard: _Shard) -> Iterator[Columns]:
            tokens = shard.matrix.decode()
            lengths = np.diff(shard.offsets)
            for block in block_slices(lengths, _TOKENS_PER_BATCH):
                spans = zip(shard.offsets[block], shard.offsets[1:][block])
                yield {
                    "doc_id": shard.documents["doc_id"][block],
                    "start": shard.start + shard.offsets[block],
                    "n_tokens": lengths[block],
                    "ids": [
                        tokens[start:end].astype("<u4").tobytes()
                        for start, end in spans
                    ],
                }

        return self._scan(
            self.manifest,
            read_shard,
            "doc_id long, start long, n_tokens long, ids binary",
        )

    def tokens_between(self, start: int, end: int) -> DataFrame:
        """Return ``token``, ``doc_id`` and ``offset`` for each ``position`` in ``[start, end)``."""

        def read_shard(shard: _Shard) -> Iterator[Columns]:
            local_start = max(start - shard.start, 0)
            local_end = min(end - shard.start, len(shard.matrix))
            for batch_start in range(local_start, local_end, _TOKENS_PER_BATCH):
                positions = np.arange(
                    batch_start, min(batch_start + _TOKENS_PER_BATCH, local_end)
                )
                yield {
                    **shard.locate(positions),
                    "token": shard.matrix.access(positions),
                }

        overlaps = (F.col("start") < end) & (F.col("start") + F.col("tokens") > start)
        return self._scan(
            self.manifest.filter(overlaps), read_shard, f"{self._PLACE}, token long"
        )

    def count(self, tokens: Sequence[int]) -> DataFrame:
        """Count the ``occurrences`` of each ``token`` using rank queries, without decoding."""
        unique_tokens = sorted(set(tokens))

        def read_shard(shard: _Shard) -> Iterator[Columns]:
            yield {
                "token": unique_tokens,
                "found": [shard.matrix.count(token) for token in unique_tokens],
            }

        counts = self._scan(self.manifest, read_shard, "token long, found long")
        return counts.groupBy("token").agg(F.sum("found").alias("occurrences"))

    def occurrences(self, token: int) -> DataFrame:
        """Return the ``doc_id``, ``offset`` and ``position`` of every occurrence of a token."""

        def read_shard(shard: _Shard) -> Iterator[Columns]:
            yield shard.locate(shard.matrix.occurrences(token))

        return self._scan(self.manifest, read_shard, self._PLACE)

    def _scan(
        self,
        files: DataFrame,
        read_shard: Callable[[_Shard], Iterator[Columns]],
        schema: str,
    ) -> DataFrame:
        location = self._location

        def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                for entry in batch.to_pylist():
                    with _open_shard(
                        f"{location}/{entry['file']}", entry["start"]
                    ) as shard:
                        yield from read_shard(shard)

        # Repartition explicitly: Spark sees only small manifest rows, not the cost of each shard.
        parallelism = files.sparkSession.sparkContext.defaultParallelism
        num_shards = files.count()
        num_tasks = max(min(num_shards, parallelism), num_shards // _SHARDS_PER_TASK, 1)
        return map_batches(files.repartition(num_tasks), read_partition, schema)
