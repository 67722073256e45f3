"""Helpers for running streaming jobs to completion on available data or an archived table."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tillhouse.functions.dates import timestamp_literal
from tillhouse.session import default_settings, new_scratch_path
from tillhouse.sources.files import (
    UNLIMITED_FILE_AGE_OPTIONS,
    Folder,
    get_listing_settings,
)

NUM_REPLAY_BATCHES = 3

# Tasks read whole row groups and a batch may have very few files, so small row groups preserve
# parallelism. At this size, dictionary encoding costs more time than it saves.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": str(2 << 20),
    "parquet.enable.dictionary": "false",
}

# Keeping one file open per batch lets a task skip sorting by the partition column.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": 16}

# Expensive rows, such as replayed ones, are clustered, so one task per core would cause stragglers.
_TASKS_PER_CORE = 3


def read_parquet_stream(
    spark: SparkSession, path: str, schema: StructType, **options: str
) -> DataFrame:
    """Read the Parquet files in a directory and its subdirectories as a stream."""
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, **UNLIMITED_FILE_AGE_OPTIONS
    )
    return reader.options(**options).parquet(path)


def process_available_data(spark: SparkSession, writer: DataStreamWriter) -> None:
    """Start a stream from its checkpoint, process all available data, and stop."""
    # No job here waits for a watermark to emit output, so a final no-data batch is unnecessary.
    settings = {
        **get_listing_settings(spark),
        "spark.sql.streaming.noDataMicroBatches.enabled": False,
    }
    num_tasks = _TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    with default_settings(
        spark, {**settings, "spark.sql.files.minPartitionNum": num_tasks}
    ):
        query = writer.trigger(availableNow=True).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()


def assign_batches_by_hash(
    *columns: str, num_batches: int = NUM_REPLAY_BATCHES
) -> Column:
    """Assign each row a batch number by hashing ``columns``."""
    return F.pmod(F.xxhash64(*columns), F.lit(num_batches))


def assign_batches_by_time(
    df: DataFrame, time_col: str, num_batches: int = NUM_REPLAY_BATCHES
) -> Column:
    """Assign rows to time-ordered batches of similar size. Equal timestamps share a batch."""
    quantiles = [(i + 1) / num_batches for i in range(num_batches)]
    cutoffs = (df.agg(F.percentile_approx(time_col, quantiles, 100)).first()[0] or [])[
        :-1
    ]
    return sum(
        (
            (F.col(time_col) > timestamp_literal(cutoff)).cast("int")
            for cutoff in cutoffs
        ),
        F.lit(0),
    )


def write_replay_batches(df: DataFrame, batch_col: Column) -> list[str]:
    """Write each batch to a new Parquet directory and return the paths in batch order."""
    spark = df.sparkSession
    base_dir = new_scratch_path(spark, "deliveries")
    writer = df.withColumn("delivery", batch_col).write.partitionBy("delivery")
    with default_settings(spark, _CONCURRENT_WRITER_SETTINGS):
        writer.options(**_SMALL_ROW_GROUP_OPTIONS).parquet(base_dir)
    names = [
        name for name in Folder(spark, base_dir).names() if name.startswith("delivery=")
    ]
    if not names:
        names = ["delivery=0"]
        df.write.parquet(f"{base_dir}/{names[0]}")
    return [
        f"{base_dir}/{name}"
        for name in sorted(names, key=lambda name: int(name.split("=")[1]))
    ]


def replay(
    df: DataFrame, batch_col: Column, job: Callable[[DataFrame], DataStreamWriter]
) -> None:
    """Replay archived rows through a streaming job, to test it or compare it with a batch job.

    The job is started and stopped for each batch, so every batch after the first resumes
    from the checkpoint alone.
    """
    spark = df.sparkSession
    input_dir = new_scratch_path(spark, "inbox")
    for i, batch_dir in enumerate(write_replay_batches(df, batch_col)):
        Folder(spark, batch_dir).move_to(f"{input_dir}/{i}")
        process_available_data(
            spark, job(read_parquet_stream(spark, input_dir, df.schema))
        )
