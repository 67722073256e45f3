"""MinHash signatures and LSH Forest candidate generation for near-duplicate detection.

See Bawa, Condie and Ganesan, "LSH Forest" (2005). Each tree sorts documents by a different slice of
their signatures, so documents with the longest common prefix are adjacent. Documents that share a
prefix form a bucket (the ``region`` column). Small buckets yield all their pairs at the minimum
depth. Oversized (``crowded``) buckets are split on longer prefixes until few documents remain, so
the number of candidates grows linearly.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.words import mix64, shingle_sets
from tillhouse.llm.workers import Columns, map_batches, text_blocks
from tillhouse.operators.skew import broadcast_or_salted_join
from tillhouse.session import materialize

_TREE_BYTES = 2
_SHINGLE_BATCH_SIZE = 1024


@dataclass(frozen=True)
class LSHForestConfig:
    """Similarity threshold and LSH Forest parameters.

    Attributes:
        shingle_words: number of words per shingle.
        percent: minimum Jaccard similarity, as a percentage, for two documents to be linked.
        miss_rate: probability that a pair exactly at the threshold shares no bucket in any tree.
            It falls steeply for more similar pairs, and determines the number of trees.
        min_depth, max_depth: minimum and maximum length of the prefix that defines a bucket.
        leaf_size: buckets with more documents than this are oversized.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_rate: float = 1e-5
    min_depth: int = 6
    max_depth: int = 14
    leaf_size: int = 4

    def __post_init__(self):
        if not (0 < self.percent < 100 and 0 < self.min_depth < self.max_depth):
            raise ValueError("Needs 0 < percent < 100 and 0 < min_depth < max_depth")
        if self.trees >= 1 << 8 * _TREE_BYTES:
            raise ValueError("So low a similarity needs a lower min_depth")

    @property
    def trees(self) -> int:
        collision_probability = (self.percent / 100) ** self.min_depth
        return math.ceil(math.log(self.miss_rate) / math.log1p(-collision_probability))

    def links(
        self, overlap: np.ndarray, size: np.ndarray, other_size: np.ndarray
    ) -> np.ndarray:
        """Return whether sets with the given overlap and sizes meet the Jaccard threshold."""
        return 100 * overlap >= self.percent * (size + other_size - overlap)

    def shingle_sets(self, texts: Sequence[str]) -> list[np.ndarray]:
        return shingle_sets(texts, self.shingle_words)


def compute_minhash_signatures(texts: DataFrame, config: LSHForestConfig) -> DataFrame:
    """Compute ``n_shingles``, a shingle set ``digest`` and a MinHash ``signature`` for each ``id``.

    A signature stores one byte of each minimum hash. Trees start ``min_depth`` bytes apart, so they
    are independent up to that depth and overlap beyond it.
    """
    num_hashes = (config.trees - 1) * config.min_depth + config.max_depth
    multipliers = (
        mix64(np.arange(1, num_hashes + 1, dtype=np.uint64)).astype(np.uint32)[:, None]
        | 1
    )

    def compute_signature(shingles: np.ndarray) -> bytes:
        min_hashes = np.full(num_hashes, np.iinfo(np.uint32).max, np.uint32)
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            values = shingles[start : start + _SHINGLE_BATCH_SIZE].astype(np.uint32)
            np.minimum(min_hashes, (multipliers * values).min(axis=1), out=min_hashes)
        return min_hashes.astype(np.uint8).tobytes()

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for block in text_blocks(batches):
            doc_shingles = config.shingle_sets(block["text"].to_pylist())
            yield {
                "id": block["id"],
                "n_shingles": [len(shingles) for shingles in doc_shingles],
                "digest": [
                    hashlib.blake2b(shingles, digest_size=16).digest()
                    for shingles in doc_shingles
                ],
                "signature": [compute_signature(shingles) for shingles in doc_shingles],
            }

    return map_batches(
        texts,
        hash_partition,
        "id long, n_shingles long, digest binary, signature binary",
    )


def search(
    signatures: DataFrame, config: LSHForestConfig
) -> tuple[DataFrame, DataFrame]:
    """Return candidate pairs (``id``, ``other``) and oversized bucket members (``region``, ``id``).

    Any two documents that share a ``min_depth``-byte prefix in some tree are a candidate pair, are
    in the same oversized bucket, or both. Within oversized buckets, a document is paired only with
    its nearest neighbour and the bucket centre. This connects most of the bucket, and the caller
    resolves the rest by exact comparison.
    """
    labels = F.array(
        *[
            F.concat(
                F.lit(tree.to_bytes(_TREE_BYTES)),
                F.substring("signature", tree * config.min_depth + 1, config.max_depth),
            )
            for tree in range(config.trees)
        ]
    )
    leaves = signatures.select(F.explode(labels).alias("label"), "id")
    # Include the id in the partition key to spread even a heavily skewed bucket across many tasks.
    sorted_leaves = leaves.repartitionByRange("label", "id").sortWithinPartitions(
        "label", "id"
    )

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            yield from _scan_sorted_leaves(batch, config)

    schema = "id long, other long, prefix long, crowded boolean, region binary"
    scan_results = materialize(map_batches(sorted_leaves, scan_partition, schema))
    pairs = (
        scan_results.filter("id != other")
        .groupBy("id", "other")
        .agg(F.sum("prefix").alias("closeness"), F.max("crowded").alias("crowded"))
    )
    small_bucket_pairs = pairs.filter("NOT crowded").select("id", "other")
    nearest_pairs = (
        pairs.filter("crowded").groupBy("id").agg(_best_candidate("other", "closeness"))
    )
    oversized_buckets = scan_results.select("region", "id").dropna()
    return (
        small_bucket_pairs.union(nearest_pairs)
        .union(_pair_with_bucket_centres(oversized_buckets))
        .distinct(),
        oversized_buckets,
    )


def _best_candidate(id_column: str, score_column: str) -> Column:
    return F.max(F.struct(score_column, id_column))[id_column].alias("other")


def _pair_with_bucket_centres(oversized_buckets: DataFrame) -> DataFrame:
    """Pair each document with its buckets' centre: the member in the most oversized buckets.

    Variants of a text are more similar to the original than to each other, and only the original
    shares a bucket with them in every tree.
    """
    # A document is in one bucket per tree, which bounds the size of each window partition.
    members = materialize(
        oversized_buckets.withColumn(
            "crowds", F.count("*").over(Window.partitionBy("id"))
        )
    )
    centres = members.groupBy("region").agg(
        _best_candidate("id", "crowds"), F.max("crowds").alias("reach")
    )
    paired = broadcast_or_salted_join(members, centres, "region", "id")
    return (
        paired.groupBy("id")
        .agg(_best_candidate("other", "reach"))
        .filter("id != other")
    )


def _scan_sorted_leaves(
    leaves: pa.RecordBatch, config: LSHForestConfig
) -> Iterator[Columns]:
    """Yield the neighbour pairs and oversized bucket members in a sorted batch of leaves."""
    ids = leaves["id"].to_numpy()
    num_rows = leaves.num_rows
    width = _TREE_BYTES + config.max_depth
    labels = np.frombuffer(b"".join(leaves["label"].to_numpy(False)), np.uint8).reshape(
        -1, width
    )
    differs = labels[1:] != labels[:-1]
    adjacent_prefix_lengths = (
        np.where(differs.any(axis=1), differs.argmax(axis=1), width) - _TREE_BYTES
    )

    def assign_buckets(level: int) -> np.ndarray:
        return np.concatenate([[0], np.cumsum(adjacent_prefix_lengths < level)])

    depth = np.full(num_rows, config.min_depth)
    for level in range(config.min_depth, config.max_depth):
        buckets = assign_buckets(level)
        depth += np.bincount(buckets)[buckets] > config.leaf_size
    # The first and last buckets may extend beyond this batch, so treat them as oversized.
    top_buckets = assign_buckets(config.min_depth)
    is_oversized = (
        (depth > config.min_depth)
        | (top_buckets == 0)
        | (top_buckets == top_buckets[-1])
    )

    prefix_lengths = np.full(num_rows, config.max_depth)
    for distance in range(1, min(config.leaf_size, num_rows)):
        prefix_lengths = np.minimum(
            prefix_lengths[:-1], adjacent_prefix_lengths[distance - 1 :]
        )
        pair_indices = np.flatnonzero(prefix_lengths >= depth[:-distance])
        yield {
            "id": np.maximum(ids[pair_indices], ids[pair_indices + distance]),
            "other": np.minimum(ids[pair_indices], ids[pair_indices + distance]),
            "prefix": prefix_lengths[pair_indices],
            "crowded": is_oversized[pair_indices],
            "region": pa.nulls(len(pair_indices), pa.binary()),
        }
    members = np.flatnonzero(is_oversized)
    yield {
        "id": ids[members],
        **dict.fromkeys(["other", "prefix", "crowded"], [None] * len(members)),
        "region": [
            label.tobytes()
            for label in labels[members, : _TREE_BYTES + config.min_depth]
        ],
    }
