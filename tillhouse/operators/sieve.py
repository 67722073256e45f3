"""Bloom filter prefiltering to avoid shuffling rows that cannot match."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.session import (
    exceeds_broadcast_rows,
    materialize,
    get_max_broadcast_rows,
)

_KEYS_PER_WORD = 4


class BloomFilter:
    """A Bloom filter on the ``keys`` of ``build_df``, stored as a broadcast table of 64-bit words.

    The false positive rate is about 1%. The table is capped at the broadcast limit, so the rate
    rises once the keys exceed its capacity. Always follow the filter with an exact comparison.
    """

    def __init__(self, build_df: DataFrame, keys: Sequence[str]):
        self._hash = F.xxhash64(*keys)
        hash_col = F.col("_sieve_hash")
        hashes_df = build_df.select(self._hash.alias("_sieve_hash"))
        (num_keys,) = hashes_df.agg(F.approx_count_distinct(hash_col)).first()
        num_words = max(
            min(
                num_keys // _KEYS_PER_WORD,
                get_max_broadcast_rows(build_df.sparkSession),
            ),
            1,
        )
        bit_positions = [
            F.shiftright(hash_col, shift).bitwiseAND(63).cast("int")
            for shift in (0, 6, 12)
        ]
        bit_masks = [
            F.call_function("shiftleft", F.lit(1).cast("long"), pos)
            for pos in bit_positions
        ]
        self._word = F.pmod(F.shiftright(hash_col, 18), F.lit(num_words))
        self._mask = reduce(lambda left, right: left.bitwiseOR(right), bit_masks)
        self._table = materialize(
            hashes_df.groupBy(self._word.alias("_word")).agg(
                F.bit_or(self._mask).alias("_bits")
            )
        )

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return all matching rows, plus false positives. Key types must match the build side."""
        return self._marked(df).filter("_passes").drop("_passes")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the complement of :meth:`candidates`: rows guaranteed not to match."""
        return self._marked(df).filter("NOT _passes").drop("_passes")

    def _marked(self, df: DataFrame) -> DataFrame:
        hashed_df = df.withColumn("_sieve_hash", self._hash)
        joined_df = hashed_df.join(
            F.broadcast(self._table), self._word == F.col("_word"), "left"
        )
        might_contain = F.col("_bits").bitwiseAND(self._mask).eqNullSafe(self._mask)
        return joined_df.withColumn("_passes", might_contain).drop(
            "_sieve_hash", "_word", "_bits"
        )


def split_by_bloom_filter(
    df: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split a materialized ``df`` into rows whose keys may be in ``build_df`` and non-matches.

    Small inputs are not worth filtering, so all their rows are returned as possible matches.
    """
    if not exceeds_broadcast_rows(df):
        return df, df.limit(0)
    cast_keys = [
        F.col(key).try_cast(df.schema[key].dataType).alias(key) for key in keys
    ]
    bloom_filter = BloomFilter(materialize(build_df.select(*cast_keys)), keys)
    return bloom_filter.candidates(df), bloom_filter.others(df)


def split_duplicate_candidates(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split possible duplicates from rows with unique keys, using :func:`split_by_bloom_filter`."""
    return split_by_bloom_filter(
        df, df.groupBy(*keys).agg(F.count("*").alias("_rows")).filter("_rows > 1"), keys
    )
