"""State tables for streaming upserts that apply each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable
from itertools import count, takewhile

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.operators.columns import union_branches
from tillhouse.sources.files import Folder
from tillhouse.sources.warehouse import VersionStore, Warehouse

Transform = Callable[[DataFrame], DataFrame]


def get_stream_dir(warehouse: Warehouse, name: str) -> str:
    """Return the directory for a streaming job's checkpoint and state tables."""
    return f"{warehouse.root}/streams/{name}"


def for_each_batch(
    stream_df: DataFrame,
    stream_dir: str,
    process_batch: Callable[[DataFrame, int], None],
) -> DataStreamWriter:
    """Build a writer that passes each micro-batch to an idempotent ``process_batch`` callback."""
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{stream_dir}/checkpoint"
    )
    return writer.foreachBatch(process_batch)


def _get_state_version_stores(warehouse: Warehouse, name: str) -> list[VersionStore]:
    stream_dir = get_stream_dir(warehouse, name)
    return [
        VersionStore(warehouse.spark, f"{stream_dir}/{subdir}")
        for subdir in ("snapshots", "changes")
    ]


def list_superseded_state_dirs(warehouse: Warehouse) -> list[str]:
    """List the state directories superseded by a later snapshot, across all streams."""
    superseded_dirs = []
    for name in Folder(warehouse.spark, get_stream_dir(warehouse, "")).names():
        snapshots, changes = _get_state_version_stores(warehouse, name)
        snapshot_id = snapshots.latest() or 0
        superseded_dirs += snapshots.paths_before(snapshot_id) + changes.paths_before(
            snapshot_id
        )
    return superseded_dirs


class StateTable:
    """A keyed table stored as a snapshot plus the changes from subsequent batches.

    A batch writes only its own changes, so its cost does not grow with the table. Every
    ``fold_every`` batches, the changes are compacted into a new snapshot. State is stored in
    Parquet rather than in Spark's state store because keys never expire.

    Args:
        merge_fn: reduces rows to one per key. It must accept its own output, in any order.
        live_flag: a boolean column that is false once a row is final. Snapshots store these rows
            in a separate partition, which :meth:`live_parts` prunes.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        merge_fn: Transform,
        fold_every: int = 16,
        live_flag: str | None = None,
    ):
        self.folder = get_stream_dir(warehouse, name)
        self._snapshots, self._changes = _get_state_version_stores(warehouse, name)
        self._combine = merge_fn
        self._fold_every = fold_every
        self._live_flag = live_flag

    def exists(self) -> bool:
        return self._snapshots.latest() is not None

    def has_batch(self, batch_id: int) -> bool:
        return self._snapshots.is_published(batch_id) or self._changes.is_published(
            batch_id
        )

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch unless it is already committed. Batch IDs must increase without gaps."""
        if self.has_batch(batch_id):
            return
        snapshot_id = self._snapshots.latest()
        if snapshot_id is None:
            target = self._snapshots
        elif len(self._changes_after(snapshot_id)) + 1 >= self._fold_every:
            target = self._snapshots
            df = union_branches(self.parts(), df)
        else:
            target = self._changes
        merged_df = self._combine(df)
        partition_col = self._live_flag if target is self._snapshots else None
        merged_df.write.parquet(target.path(batch_id), "overwrite", partition_col)
        target.publish(batch_id, merged_df.schema)

    def parts(self) -> DataFrame:
        """Return the union of the latest snapshot and later changes, without merging by key."""
        return self._parts("true")

    def live_parts(self) -> DataFrame:
        """Return :meth:`parts`, excluding rows that were final when the snapshot was taken."""
        return self._parts(
            f"{self._live_flag} IS NOT FALSE" if self._live_flag else "true"
        )

    def _parts(self, snapshot_filter: str) -> DataFrame:
        snapshot_id = self._snapshots.latest()
        if snapshot_id is None:
            raise FileNotFoundError(f"No batch has reached {self.folder} yet")
        df = self._snapshots.read(snapshot_id).filter(snapshot_filter)
        pending_ids = self._changes_after(snapshot_id)
        return df.unionByName(self._changes.read(*pending_ids)) if pending_ids else df

    def read(self) -> DataFrame:
        """Return one row per key, as of the last committed batch."""
        return self._combine(self.parts())

    def _changes_after(self, snapshot_id: int) -> list[int]:
        return list(takewhile(self._changes.is_published, count(snapshot_id + 1)))
