"""Resumable backfill of historical data in fixed time slices."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import as_timestamp
from tillhouse.operators.increments import tumbling_slices
from tillhouse.session import create_control_df
from tillhouse.sources.warehouse import Warehouse
from tillhouse.specs import DATE, INT, TableSpec, required


class Backfill:
    """Copies ``source`` into the staging table ``name``, one partition per slice of ``days``.

    A slice is marked complete only after it is written. Reloading it overwrites its partition.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        name: str,
        source: DataFrame,
        time_col: str,
        days: int,
        origin: date,
    ):
        self._column = time_col
        self._days = days
        self._origin = origin
        self._sliced = tumbling_slices(source, time_col, days, origin)
        self._staging = warehouse.table(
            TableSpec("staging", name, partition_by="slice_day")
        )
        fields = (required("slice_day", DATE), required("days", INT))
        self._finished = warehouse.table(TableSpec("audit", f"{name}_slices", fields))

    def finished(self) -> set[date]:
        """Return the start dates of the completed slices."""
        completed_slices = self._finished.read().collect()
        for start_date, days in completed_slices:
            if days != self._days or (start_date - self._origin).days % days:
                raise ValueError("This backfill was begun with other slices")
        return {row.slice_day for row in completed_slices}

    def pending(self) -> list[date]:
        """Return the start dates of the non-empty slices not yet loaded, oldest first."""
        non_empty_slices = {
            row.slice_day
            for row in self._sliced.select("slice_day").distinct().collect()
        }
        return sorted(non_empty_slices - self.finished())

    def load(self, slices: Sequence[date]) -> None:
        """Write the given slices in one pass, then mark them complete."""
        time_col = F.col(self._column)
        start = min(slices)
        end = max(slices) + timedelta(days=self._days)
        in_range = (time_col >= as_timestamp(F.lit(start))) & (
            time_col < as_timestamp(F.lit(end))
        )
        df = self._sliced.filter(in_range & F.col("slice_day").isin(*slices))
        self._staging.replace_partitions(df.hint("rebalance", "slice_day"))
        entries = [
            {"slice_day": day, "days": self._days}
            for day in {*slices, *self.finished()}
        ]
        self._finished.replace(
            create_control_df(df.sparkSession, entries, self._finished.spec.schema)
        )

    def run(
        self, stop_after: int | None = None, slices_per_pass: int = 16
    ) -> list[date]:
        """Load the pending slices, or only the first ``stop_after``, and return their start dates."""
        pending_slices = self.pending()[:stop_after]
        for start in range(0, len(pending_slices), slices_per_pass):
            self.load(pending_slices[start : start + slices_per_pass])
        return pending_slices

    def staged(self) -> DataFrame:
        """Return the rows loaded so far, with ``slice_start`` and ``slice_end`` columns."""
        df = (
            self._staging.read()
            if self._staging.exists()
            else self._sliced.filter("false")
        )
        bounds = {
            "slice_start": "slice_day",
            "slice_end": F.date_add("slice_day", self._days),
        }
        return df.withColumns({name: as_timestamp(day) for name, day in bounds.items()})
