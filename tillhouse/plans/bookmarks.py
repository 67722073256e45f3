"""Control tables that track watermarks and cursors for incremental loads."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime
from functools import cached_property
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import DataError, UnknownSourceError
from tillhouse.session import create_control_df
from tillhouse.sources.warehouse import Warehouse
from tillhouse.specs import LONG, STRING, TableSpec, optional, required
from tillhouse.tables import WATERMARKS

# Event time column of each source that is loaded by watermark.
WATERMARK_COLUMNS = {
    "pos_sales": "transaction_date",
    "stock_levels": "snapshot_date",
    "crm_customers": "last_modified_date",
}

# Arrival time and arrival sequence number columns, for the sources that have them.
ARRIVAL_COLUMNS = {
    "pos_sales": "extract_date",
    "stock_levels": "extract_date",
    "crm_changes": "committed_at",
    "order_pages": "fetched_at",
    "supplier_files": "modified_at",
    "master_updates": "received_at",
}
SERIAL_COLUMNS = {
    "crm_changes": "change_version",
    "order_pages": "page_id",
    "master_updates": "update_id",
}

CURSORS = TableSpec(
    "audit", "cursors", (required("reader", STRING), optional("position", LONG))
)


class SourceOffset(NamedTuple):
    """Read position in a source: event time, arrival time and sequence number."""

    dated: datetime | None
    arrived: datetime | None
    serial: int | None = None


class Watermarks:
    """Tracks the high watermark of each source. ``None`` means nothing has been loaded yet."""

    def __init__(self, warehouse: Warehouse):
        self._table = warehouse.table(WATERMARKS)

    @cached_property
    def _marks(self) -> dict[str, dict[str, Any]]:
        return {row.source_table: row.asDict() for row in self.read().collect()}

    def read(self) -> DataFrame:
        return self._table.read()

    def seed(
        self,
        start: datetime | None,
        run_ts: datetime,
        sources: Iterable[str] = WATERMARK_COLUMNS,
    ) -> None:
        """Initialize the watermark of each untracked source to ``start``."""
        offset = SourceOffset(start, start)
        untracked = [source for source in sources if source not in self._marks]
        self._store({source: (offset, offset) for source in untracked}, run_ts)

    def get(self, source: str) -> datetime | None:
        return self.position(source).dated

    def position(self, source: str) -> SourceOffset:
        columns = ("watermark_value", "arrivals_through", "highest_serial")
        return SourceOffset(*map(self._mark(source).get, columns))

    def start_of(self, source: str, run_ts: datetime) -> SourceOffset:
        """Return the run's original start offset, even if a prior attempt advanced the watermark."""
        watermark = self._mark(source)
        if watermark["last_update_date"] != run_ts:
            return self.position(source)
        return SourceOffset(
            *map(
                watermark.get,
                ("old_value", "old_arrivals_through", "old_highest_serial"),
            )
        )

    def advance(
        self, max_event_times: Mapping[str, datetime | None], run_ts: datetime
    ) -> None:
        """Advance arrival times to ``run_ts`` and event times to the latest seen, capped at ``run_ts``."""
        offsets = {
            source: SourceOffset(ts and min(ts, run_ts), run_ts)
            for source, ts in max_event_times.items()
        }
        self.advance_to(offsets, run_ts)

    def advance_to(self, offsets: Mapping[str, SourceOffset], run_ts: datetime) -> None:
        """Advance watermarks in a single write. No offset field ever decreases."""
        updates = {}
        for source, offset in offsets.items():
            field_pairs = zip(self.position(source), offset)
            max_values = [max({*pair} - {None}, default=None) for pair in field_pairs]
            updates[source] = (self.start_of(source, run_ts), SourceOffset(*max_values))
        self._store(updates, run_ts)

    def reset(self, source: str, value: datetime | None, run_ts: datetime) -> None:
        """Overwrite a source's watermark so that it is reloaded from ``value``."""
        self._mark(source)
        if value and value > run_ts:
            raise DataError(f"A watermark at {value} would skip all rows until then")
        offset = SourceOffset(value, value)
        self._store({source: (offset, offset)}, run_ts)

    def _mark(self, source: str) -> dict[str, Any]:
        if source not in self._marks:
            raise UnknownSourceError(f"No watermark is kept for {source!r}")
        return self._marks[source]

    def _store(
        self, updates: Mapping[str, tuple[SourceOffset, SourceOffset]], run_ts: datetime
    ) -> None:
        if not updates:
            return
        watermarks = dict(self._marks)
        for source, (old_offset, new_offset) in updates.items():
            values = (
                source,
                (ARRIVAL_COLUMNS | WATERMARK_COLUMNS)[source],
                *new_offset,
                run_ts,
                *old_offset,
            )
            watermarks[source] = dict(zip(WATERMARKS.columns, values))
        self._table.replace(
            create_control_df(self._table.spark, watermarks.values(), WATERMARKS.schema)
        )
        del self._marks


class Cursor:
    """Tracks a reader's position in an increasing sequence, such as change versions."""

    def __init__(self, warehouse: Warehouse, reader: str):
        self._table = warehouse.table(CURSORS)
        self._reader = reader

    def get(self) -> int | None:
        row = self._table.read().filter(F.col("reader") == self._reader).first()
        return row.position if row else None

    def set(self, position: int | None) -> None:
        entry = {"reader": self._reader, "position": position}
        cursor_df = create_control_df(self._table.spark, [entry], CURSORS.schema)
        self._table.replace(
            self._table.read().filter(F.col("reader") != self._reader).union(cursor_df)
        )
