"""Spark session setup, the shared scratch directory and job execution helpers."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

SHARED_DIR_SETTING = "spark.checkpoint.dir"

# Broadcast thresholds for measured row count and size. Tables exceeding either are shuffled.
MAX_BROADCAST_ROWS_SETTING = "spark.tillhouse.maxBroadcastRows"
MAX_BROADCAST_ROWS = 1_000_000
MAX_BROADCAST_BYTES = 64 << 20

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.scheduler.mode": "FAIR",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Parquet v2 delta encodings work well for mostly increasing keys, IDs and timestamps.
COMPACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.writer.version": "v2",
}

# Use a shuffled hash join, which avoids sorting, when every partition of one side fits this limit.
HASH_JOIN_SETTINGS = {"spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m"}

_POOL_PROPERTY = "spark.scheduler.pool"

_shared_dir_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    builder = SparkSession.builder.appName("tillhouse")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, Any]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session.

    They are visible to other threads, so they must only affect performance, never results.
    """
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, configured by ``spark.checkpoint.dir``.

    In local mode it defaults to a temporary directory that is removed on process exit. On a
    cluster it must be configured explicitly.
    """
    sc = spark.sparkContext
    with _shared_dir_lock:
        shared_dir = spark.conf.get(SHARED_DIR_SETTING, None) or sc.getCheckpointDir()
        if not shared_dir:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {SHARED_DIR_SETTING} to a folder all executors share"
                )
            shared_dir = _get_process_temp_dir()
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def _get_process_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="tillhouse-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file:{temp_dir}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def store(rows: DataFrame, *partition_by: str, **options: str) -> DataFrame:
    """Like :func:`materialize`, but write Parquet to allow column and partition pruning."""
    spark = rows.sparkSession
    path = new_scratch_path(spark, "rows")
    rows.write.options(**options).partitionBy(*partition_by).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def store_if_large(
    rows: DataFrame, source_df: DataFrame, count: int | None = None
) -> DataFrame:
    """Materialize ``rows``, as compact Parquet if ``source_df`` exceeds the broadcast row limit.

    Otherwise checkpoint them, which is faster and leaves no directory behind. Pass ``count`` to
    avoid counting ``source_df``.
    """
    is_large = (
        exceeds_broadcast_rows(source_df)
        if count is None
        else count > get_max_broadcast_rows(source_df.sparkSession)
    )
    return store(rows, **COMPACT_PARQUET_OPTIONS) if is_large else materialize(rows)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_max_broadcast_rows(spark: SparkSession) -> int:
    """Return the broadcast row limit."""
    return int(spark.conf.get(MAX_BROADCAST_ROWS_SETTING, str(MAX_BROADCAST_ROWS)))


def fits_broadcast(spark: SparkSession, rows: int, size_bytes: int) -> bool:
    """Return whether the row count and total size are within the broadcast limits."""
    return rows <= get_max_broadcast_rows(spark) and size_bytes <= MAX_BROADCAST_BYTES


def exceeds_broadcast_rows(rows: DataFrame) -> bool:
    """Count ``rows`` and return whether they exceed the broadcast row limit."""
    return rows.count() > get_max_broadcast_rows(rows.sparkSession)


def is_broadcastable(rows: DataFrame) -> bool:
    """Compute the row count and estimated size, and check them against the broadcast limits."""
    row_size = sum(
        _estimate_bytes(rows[field.name], field.dataType) for field in rows.schema
    )
    row_count, size_bytes = rows.agg(F.count("*"), F.sum(row_size)).first()
    return fits_broadcast(rows.sparkSession, row_count, size_bytes or 0)


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    word_size = F.lit(8).cast("long")
    if isinstance(data_type, StructType):
        return sum(
            (_estimate_bytes(value[field.name], field.dataType) for field in data_type),
            word_size,
        )
    if isinstance(data_type, ArrayType):
        total = F.aggregate(
            value,
            word_size,
            lambda acc, x: acc + _estimate_bytes(x, data_type.elementType),
        )
        return F.coalesce(total, word_size)
    if isinstance(data_type, StringType | BinaryType):
        return F.coalesce(F.octet_length(value) + word_size, word_size)
    return word_size


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint to ``rows`` if their measured size is within the broadcast limits.

    Spark overestimates the size of an aggregate over a large table, and would shuffle the other
    side of a join before runtime statistics are available. Above the limits, no hint is added.
    """
    return rows.hint("broadcast") if is_broadcastable(rows) else rows


def create_control_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: StructType
) -> DataFrame:
    """Create a small DataFrame of control records. Missing fields are null."""
    table = pa.Table.from_pylist(list(rows), schema=to_arrow_schema(schema))
    df = spark.createDataFrame(table, schema)
    return df.coalesce(1) if table.num_rows > 1 else df


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    All tasks finish before the first failure is raised, so no writes are left in flight. Each task
    gets its own fair scheduler pool, so a small job does not queue behind a large one.
    """
    sc = spark.sparkContext

    def run_in_scheduler_pool(index: int) -> Any:
        parent_pool = sc.getLocalProperty(_POOL_PROPERTY) or "tillhouse"
        sc.setLocalProperty(_POOL_PROPERTY, f"{parent_pool}.{index}")
        return tasks[index]()

    with ThreadPoolExecutor(max_workers=max(len(tasks), 1)) as thread_pool:
        # Wrap each task separately so it gets its own copy of the job group and local properties.
        futures = [
            thread_pool.submit(
                inheritable_thread_target(spark)(run_in_scheduler_pool), index
            )
            for index in range(len(tasks))
        ]
    return [future.result() for future in futures]
