"""Warehouse tables stored as versioned Parquet directories.

A table is stored in ``<root>/<layer>/<name>/``. An overwrite writes the next version directory
(``v000001``, ``v000002``, ...) and then publishes it by adding a small manifest. Readers use the
latest published version, so overwrites are atomic and a job can read the table it is overwriting.
Each table supports a single writer at a time.
"""

from __future__ import annotations

import hashlib
import json
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from datetime import date, datetime
from typing import Any, TypeVar

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.operators.columns import conform_to_schema
from tillhouse.operators.lookups import Dimensions
from tillhouse.operators.routing import Split
from tillhouse.session import (
    COMPACT_PARQUET_OPTIONS,
    create_control_df,
    default_settings,
    run_concurrently,
)
from tillhouse.sources.files import Folder, get_listing_settings
from tillhouse.specs import TableSpec
from tillhouse.tables import DIM_CUSTOMER, DIM_DATE, DIM_PRODUCT, DIM_STORE

MANIFEST_FILE = "_manifest.json"

PartitionValue = str | int | date
Result = TypeVar("Result")


def format_batch_label(run_ts: datetime) -> str:
    """Return the batch label for a run. Retries of the run get the same label."""
    return run_ts.strftime("%Y%m%dT%H%M%S")


def get_partition_fingerprints(df: DataFrame) -> dict[str, str]:
    """Map each partition value of a table scan to a hash of that partition's file paths.

    Writes never reuse file names, so comparing fingerprints detects changed partitions. This uses
    Spark's existing file listing and does not open any files.
    """
    digests = defaultdict(hashlib.sha1)
    for file_path in sorted(df.inputFiles()):
        digests[file_path.split("/")[-2].partition("=")[2]].update(file_path.encode())
    return {value: digest.hexdigest() for value, digest in digests.items()}


def lookup_fingerprint(
    partition_column: str, fingerprints: Mapping[str, str]
) -> Column:
    """Return each row's partition fingerprint, or null if it is not in ``fingerprints``."""
    fingerprint_map = F.from_json(
        F.lit(json.dumps(fingerprints)), "map<string, string>"
    )
    return fingerprint_map[F.col(partition_column).cast("string")]


class VersionStore:
    """Versioned Parquet directories that become visible to readers only once published."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location
        self._folder = Folder(spark, location)

    def path(self, version: int) -> str:
        return f"{self._location}/v{version:06d}"

    def begun(self) -> list[int]:
        """Return all version numbers in ascending order, including unpublished ones."""
        return sorted(
            int(name[1:])
            for name in self._folder.names()
            if re.fullmatch(r"v\d+", name)
        )

    def paths_before(self, version: int) -> list[str]:
        return [self.path(earlier) for earlier in self.begun() if earlier < version]

    def is_published(self, version: int) -> bool:
        return self._folder.has(self._manifest_file(version))

    def latest(self) -> int | None:
        """Return the latest published version, or None if there is none."""
        return next(filter(self.is_published, reversed(self.begun())), None)

    def publish(
        self, version: int, schema: StructType, bookmark: int | None = None
    ) -> None:
        """Write the manifest that makes a fully written version visible to readers."""
        manifest = {"schema": schema.jsonValue(), "bookmark": bookmark}
        self._folder.add_text(self._manifest_file(version), json.dumps(manifest))

    def manifest(self, version: int) -> dict[str, Any]:
        return json.loads(self._folder.read_text(self._manifest_file(version)))

    def schema(self, version: int) -> StructType:
        return StructType.fromJson(self.manifest(version)["schema"])

    def read(self, *versions: int, schema: StructType | None = None) -> DataFrame:
        """Read the given versions. Reading an unpublished version requires ``schema``."""
        schema = schema or self.schema(versions[-1])
        with default_settings(
            self._spark, get_listing_settings(self._spark, self._location)
        ):
            df = self._spark.read.schema(schema).parquet(*map(self.path, versions))
        return df if df.columns == schema.names else df.select(*schema.names)

    @staticmethod
    def _manifest_file(version: int) -> str:
        return f"v{version:06d}/{MANIFEST_FILE}"


class StoredTable:
    """A versioned warehouse table.

    Writes sort within partitions by the table's layout but never shuffle. To avoid many small
    files, pass a DataFrame that is already range-partitioned by ``spec.layout``.
    """

    def __init__(self, spark: SparkSession, location: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self._versions = VersionStore(spark, location)

    @property
    def version(self) -> int | None:
        """The current version number, which increases with every full overwrite."""
        return self._versions.latest()

    @property
    def path(self) -> str | None:
        """The current version's directory, readable by any Parquet reader."""
        version = self.version
        return None if version is None else self._versions.path(version)

    @property
    def bookmark(self) -> int | None:
        """The input high-water mark recorded by the last :meth:`replace`."""
        version = self.version
        return None if version is None else self._versions.manifest(version)["bookmark"]

    def exists(self) -> bool:
        return self.version is not None

    def superseded(self) -> list[str]:
        """Return the paths of superseded versions. Deleting them is left to a retention policy."""
        return self._versions.paths_before(self.version or 0)

    def read(self) -> DataFrame:
        """Read the current version. An unwritten table with a declared schema is read as empty."""
        version = self.version
        if version is not None:
            return self._versions.read(version)
        if not self.spec.fields:
            raise FileNotFoundError(
                f"{self.spec.layer}.{self.spec.name} has not been written"
            )
        return self.no_rows()

    def read_partition(self, value: PartitionValue) -> DataFrame:
        """Read one existing partition without listing the others."""
        partition_dir = self._partition_folder(value)
        schema = self._versions.schema(self.version)
        return self._read_folder(self.path, partition_dir, schema)

    def no_rows(self) -> DataFrame:
        """Return an empty DataFrame with the table's declared or stored schema."""
        schema = (
            self.spec.schema
            if self.spec.fields
            else self._versions.schema(self.version)
        )
        return create_control_df(self.spark, [], schema)

    def with_highest(self, df: DataFrame, key: str) -> DataFrame:
        """Filter ``df``, read from this table, to a small subset containing the maximum ``key``.

        The last partition's maximum is a selective lower bound, so Parquet statistics can skip
        most of the data instead of scanning every key in the table's history.
        """
        partition_column = self.spec.partition_by
        path = self.path
        entries = Folder(self.spark, path).names() if path else []
        values = [
            name.partition("=")[2]
            for name in entries
            if name.startswith(f"{partition_column}=")
        ]
        if not values:
            return df
        lower_bound = (
            df.filter(F.col(partition_column) == max(values)).agg(F.max(key)).first()[0]
        )
        return df if lower_bound is None else df.filter(F.col(key) >= lower_bound)

    def truncate(self) -> None:
        """Overwrite a declared table with an empty version."""
        self.replace(self.no_rows())

    def replace(
        self,
        df: DataFrame,
        check: Callable[[DataFrame], None] | None = None,
        bookmark: int | None = None,
    ) -> StoredTable:
        """Atomically overwrite the table and its bookmark.

        ``check`` validates the written data before it is published. If the check or the write
        raises, the table is unchanged.
        """
        df = self._shaped(df)
        version = self._next_version()
        self._writer(df).parquet(self._versions.path(version))
        if check:
            check(self._versions.read(version, schema=df.schema))
        self._versions.publish(version, df.schema, bookmark)
        return self

    def append(self, df: DataFrame) -> StoredTable:
        """Append rows without modifying existing files."""
        df = self._shaped(df)
        self._writer(df).mode("append").parquet(self._open(df.schema))
        return self

    def replace_partitions(self, df: DataFrame) -> StoredTable:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        if not self.spec.partition_by:
            raise ValueError(f"{self.spec.name} is not partitioned")
        df = self._shaped(df)
        writer = (
            self._writer(df)
            .mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
        )
        writer.parquet(self._open(df.schema))
        return self

    def replace_partition(self, df: DataFrame, value: PartitionValue) -> DataFrame:
        """Overwrite one partition with ``df``, even if empty, and return the stored partition."""
        partition_column = self.spec.partition_by
        partition_dir = self._partition_folder(value)
        df = self._shaped(df.withColumn(partition_column, F.lit(value)))
        table_path = self._open(df.schema)
        writer = (
            self._sorted(df)
            .drop(partition_column)
            .write.options(**COMPACT_PARQUET_OPTIONS)
        )
        writer.mode("overwrite").parquet(f"{table_path}/{partition_dir}")
        return self._read_folder(table_path, partition_dir, df.schema)

    def empty_partitions(self, values: Iterable[PartitionValue]) -> None:
        """Truncate the given partitions."""
        path = self.path
        for value in values:
            if path and Folder(self.spark, path).has(self._partition_folder(value)):
                self.replace_partition(self.no_rows(), value)

    def _partition_folder(self, value: PartitionValue) -> str:
        if not self.spec.partition_by or not re.fullmatch(r"[\w-]+", str(value)):
            raise ValueError(f"{value!r} names no partition of {self.spec.name}")
        return f"{self.spec.partition_by}={value}"

    def _read_folder(
        self, table_path: str, partition_dir: str, schema: StructType
    ) -> DataFrame:
        reader = self.spark.read.schema(schema).option("basePath", table_path)
        return reader.parquet(f"{table_path}/{partition_dir}").select(*schema.names)

    def _next_version(self) -> int:
        return max(self._versions.begun(), default=0) + 1

    def _open(self, schema: StructType) -> str:
        if not self.exists():
            self._versions.publish(self._next_version(), schema)
        return self.path

    def _shaped(self, df: DataFrame) -> DataFrame:
        return conform_to_schema(df, self.spec) if self.spec.fields else df

    def _sorted(self, df: DataFrame) -> DataFrame:
        return df.sortWithinPartitions(*self.spec.layout) if self.spec.sort_by else df

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        writer = self._sorted(df).write.options(**COMPACT_PARQUET_OPTIONS)
        return (
            writer.partitionBy(self.spec.partition_by)
            if self.spec.partition_by
            else writer
        )


class Warehouse:
    """Access to the tables, quarantined rows and error files under a root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, spec: TableSpec) -> StoredTable:
        return StoredTable(self.spark, f"{self.root}/{spec.layer}/{spec.name}", spec)

    def tables(self) -> list[StoredTable]:
        """List all tables that have been written, including undeclared ones."""
        candidates = [
            self.table(TableSpec(layer, name))
            for layer in Folder(self.spark, self.root).names()
            for name in Folder(self.spark, f"{self.root}/{layer}").names()
        ]
        return [table for table in candidates if table.exists()]

    def read(self, spec: TableSpec) -> DataFrame:
        return self.table(spec).read()

    def dimensions(self) -> Dimensions:
        """Read the latest date, store, product and customer dimension tables."""
        return Dimensions(
            *map(self.read, (DIM_DATE, DIM_STORE, DIM_PRODUCT, DIM_CUSTOMER))
        )

    def quarantine(self, name: str) -> StoredTable:
        """Return the quarantine table for a job's rejected rows, partitioned by batch."""
        return self.table(TableSpec("quarantine", name, partition_by="batch"))

    def error_folder(self, name: str) -> str:
        """Return the directory where a job writes rejected rows as flat files for manual review."""
        return f"{self.root}/errors/{name}"

    def load_split(
        self, split: Split, name: str, batch: str, load: Callable[[DataFrame], Result]
    ) -> Result:
        """Concurrently ``load`` the accepted rows and write the rejects to quarantine ``name``."""
        result, _ = run_concurrently(
            self.spark,
            lambda: load(split.accepted),
            lambda: self.quarantine(name).replace_partition(split.rejected, batch),
        )
        return result
