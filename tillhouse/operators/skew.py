"""Detect key skew and mitigate it with salting or range partitioning."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from tillhouse.operators.columns import unique_column_name
from tillhouse.session import is_broadcastable, materialize, get_shuffle_partitions

# Groups up to this many rows are never worth splitting.
MIN_HOT_ROWS_SETTING = "spark.tillhouse.minHotRows"
DEFAULT_MIN_HOT_ROWS = 2_000

_MIN_BUCKETS = 64
_HOT_FACTOR = 4
_SALTS_PER_PARTITION = 4


def is_skewed(df: DataFrame, keys: Sequence[str]) -> bool:
    """Check whether shuffling by ``keys`` would make a partition several times the average size."""
    return profile_key_skew(df, keys)[0]


def profile_key_skew(
    df: DataFrame, keys: Sequence[str], *extra_aggs: Column
) -> tuple[bool, list[Row]]:
    """Return whether the keys are skewed, and each hash bucket's ``rows`` count and ``extra_aggs``.

    Reads only the key columns. Both the shuffle and the result size are bounded by the number
    of buckets.
    """
    spark = df.sparkSession
    num_buckets = max(get_shuffle_partitions(spark), _MIN_BUCKETS)
    by_bucket = df.groupBy(F.pmod(F.hash(*keys), F.lit(num_buckets)))
    bucket_stats = by_bucket.agg(F.count("*").alias("rows"), *extra_aggs).collect()
    sizes = [bucket.rows for bucket in bucket_stats]
    min_hot_rows = int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(DEFAULT_MIN_HOT_ROWS)))
    return (
        max(sizes, default=0)
        > max(min_hot_rows, _HOT_FACTOR * sum(sizes) / num_buckets),
        bucket_stats,
    )


def broadcast_or_salted_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Use a broadcast join if ``lookup_df`` is measured to be small, else :func:`salted_join`."""
    lookup_df = materialize(lookup_df)
    if is_broadcastable(lookup_df):
        return df.join(F.broadcast(lookup_df), join_key, how)
    return salted_join(df, lookup_df, join_key, salt_by, how)


def salted_join(
    df: DataFrame, lookup_df: DataFrame, join_key: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` with few rows per ``join_key``, salting to split hot keys.

    The salt is a hash of ``salt_by``. Each lookup row is replicated once per salt observed for its
    key, so rare keys need no extra copies and hot keys reach every partition. ``df`` is scanned
    twice, so it should be materialized or cheap to recompute.
    """
    salt_col = unique_column_name(df, "salt")
    num_salts = F.lit(get_shuffle_partitions(df.sparkSession) * _SALTS_PER_PARTITION)
    salted_df = df.withColumn(salt_col, F.pmod(F.xxhash64(salt_by), num_salts))
    replicated_df = (
        salted_df.select(join_key, salt_col).distinct().join(lookup_df, join_key)
    )
    return salted_df.join(replicated_df, [join_key, salt_col], how).drop(salt_col)


def range_partition(
    df: DataFrame, order_by: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Range-partition ``df`` on ``order_by`` into partitions of similar size.

    Ties are broken by source partition ID, so even large numbers of identical rows are spread
    out. Unlike a random salt, the partition ID is stable across task retries.
    """
    partition_args = [num_partitions] if num_partitions else []
    tagged_df = df.withColumn("_origin", F.spark_partition_id())
    return tagged_df.repartitionByRange(*partition_args, *order_by, "_origin").drop(
        "_origin"
    )
