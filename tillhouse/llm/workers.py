"""Helpers for running NumPy and Arrow code in Spark tasks on a bounded amount of text at a time.

Spark's batches are split into size-limited blocks, so a worker's peak memory depends at most on
the longest single text.
"""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

import tillhouse
from tillhouse.session import new_scratch_path
from tillhouse.sources.files import Folder

# Small enough for a block's working arrays to fit in the CPU cache.
BLOCK_BYTES = 1 << 18

# Spark's Arrow batch size, and a block size large enough to avoid splitting such a batch.
BATCH_BYTES = 4 << 20
LARGE_BLOCK_BYTES = 5 << 20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Mapping[str, Any]

_ship_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def prepare_workers(spark: SparkSession) -> None:
    """Ship this library to the executors and cap the Arrow batch size unless already configured.

    Both the JVM (off-heap) and Python buffer several batches at once and retain that memory.
    """
    _ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)


def _ship_library(spark: SparkSession) -> None:
    """Make this library importable on the executors, once per application."""
    sc = spark.sparkContext
    package = Path(tillhouse.__file__).parent
    with _ship_lock:
        # A package that is not a directory was loaded from an archive, which Spark already ships.
        if sc.applicationId in _shipped_app_ids or not package.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for source in sorted(package.rglob("*.py")):
                archive.writestr(
                    source.relative_to(package.parent).as_posix(), source.read_bytes()
                )
        folder = Folder(spark, new_scratch_path(spark, "library"))
        folder.add_bytes("tillhouse.zip", zip_buffer.getvalue())
        sc.addPyFile(f"{folder.uri}/tillhouse.zip")
        _shipped_app_ids.add(sc.applicationId)


@contextmanager
def _use_system_memory_pool() -> Iterator[None]:
    """Use the system pool so Arrow reuses memory freed by NumPy. Release unused memory on exit."""
    previous_pool = pa.default_memory_pool()
    system_pool = pa.system_memory_pool()
    pa.set_memory_pool(system_pool)
    try:
        yield
    finally:
        pa.set_memory_pool(previous_pool)
        previous_pool.release_unused()
        system_pool.release_unused()


def block_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_size``. An oversized item gets its own."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(ends):
        limit = ends[start] - sizes[start] + max_size
        stop = max(int(np.searchsorted(ends, limit, side="right")), start + 1)
        yield slice(start, stop)
        start = stop


def text_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into blocks by the byte size of the ``text`` column, which must be non-null."""
    for batch in batches:
        for block in block_slices(
            pc.binary_length(batch["text"]).to_numpy(), block_bytes
        ):
            yield batch[block]


def make_text_udf(
    spark: SparkSession,
    func: Callable[[list[str]], pa.Array],
    result_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF in which ``func`` maps blocks of non-null texts to one value per text."""
    prepare_workers(spark)

    def apply_to_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with _use_system_memory_pool():
            for texts in batches:
                for block in block_slices(
                    pc.binary_length(texts).to_numpy(), block_bytes
                ):
                    yield func(texts[block].to_pylist())

    return F.arrow_udf(apply_to_blocks, result_type)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Map each partition's Arrow batches with ``func``, which yields name-to-column mappings."""
    prepare_workers(df.sparkSession)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with _use_system_memory_pool():
            for columns in func(batches):
                batch = pa.RecordBatch.from_pydict(dict(columns), schema=arrow_schema)
                if batch.num_rows:
                    yield batch

    return df.mapInArrow(process_partition, schema)


def list_array(
    values: np.ndarray | pa.Array, lengths: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    offsets = np.zeros(len(lengths) + 1, np.int32)
    offsets[1:] = np.cumsum(lengths)
    return pa.ListArray.from_arrays(offsets, values)


def concat_lists(
    lists: pa.ListArray, counts: Sequence[int] | np.ndarray
) -> pa.ListArray:
    """Concatenate consecutive lists, merging ``counts[n]`` of them into the n-th output list."""
    offsets = lists.offsets.to_numpy()
    group_bounds = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
    return list_array(lists.flatten(), np.diff(offsets[group_bounds]))
