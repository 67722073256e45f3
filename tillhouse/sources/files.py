"""Helpers for directories and small metadata files on any file system configured in Spark."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# By default, a file stream silently skips files over a week older than the newest file seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}

_FAST_LISTING_SCHEMES = ("file:", "hdfs:")
_PARALLEL_LISTING_THRESHOLD = 1_000


def get_listing_settings(
    spark: SparkSession, location: str | None = None
) -> dict[str, int]:
    """Return settings to list files with one task per core, or on the driver if listing is fast.

    Above 32 paths, Spark defaults to one task per path (up to 10,000), and the scheduling overhead
    exceeds the cost of the listing itself.
    """
    prefix = "spark.sql.sources.parallelPartitionDiscovery"
    settings = {f"{prefix}.parallelism": spark.sparkContext.defaultParallelism}
    if location and Folder(spark, location).uri.startswith(_FAST_LISTING_SCHEMES):
        settings[f"{prefix}.threshold"] = _PARALLEL_LISTING_THRESHOLD
    return settings


class Folder:
    """A directory on a Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, location: str):
        self._path_of = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_of(location)
        self._system = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def create(self) -> None:
        self._system.mkdirs(self._path)

    def move_to(self, location: str) -> None:
        """Move the directory to ``location``, which must not already exist."""
        target = self._path_of(location)
        self._system.mkdirs(target.getParent())
        if self._system.exists(target) or not self._system.rename(self._path, target):
            raise OSError(f"Could not move {self.uri} to {location}")

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._system.exists(self._path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def has(self, name: str) -> bool:
        return self._system.exists(self._path_of(self._path, name))

    def read_text(self, name: str) -> str:
        stream = self._system.open(self._path_of(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        self.add_bytes(name, text.encode())

    def add_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically by writing to a temporary path and renaming it."""
        target = self._path_of(self._path, name)
        temp_path = target.suffix(f".{uuid.uuid4().hex}")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        if not self._system.rename(temp_path, target):
            raise OSError(f"Could not create {target.toString()}")
