"""Audit logging for step executions, extracts and data quality issues."""

from __future__ import annotations

import socket
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime
from functools import partial
from types import TracebackType
from typing import Any

from pyspark.sql import DataFrame

from tillhouse.functions.dates import utc_now
from tillhouse.operators.executions import (
    FAILED,
    RUNNING,
    SUCCESS,
    execution_log,
    unmatched_end_events,
)
from tillhouse.operators.increments import extract_history
from tillhouse.operators.keys import get_max_key
from tillhouse.operators.ordered import number_rows
from tillhouse.operators.quality import ISSUE_DESCRIPTIONS, QualityCheck, issue_summary
from tillhouse.operators.routing import Split
from tillhouse.session import create_control_df, run_concurrently
from tillhouse.sources.warehouse import StoredTable, Warehouse, format_batch_label
from tillhouse.tables import EXECUTION_LOG, EXTRACT_LOG, ISSUE_LOG

# Batch ID for executions imported from another system's events.
IMPORTED_BATCH_ID = 0

# A step returns the number of rows it processed, or None if unknown.
Step = Callable[[], int | None]


class BatchLog:
    """Context manager that records a batch attempt and each of its steps in the execution log.

    On entry, the batch is logged as running. On exit, it is logged as successful, or as failed
    with the error message.
    """

    def __init__(self, warehouse: Warehouse, name: str):
        self._spark = warehouse.spark
        self._table = warehouse.table(EXECUTION_LOG)
        self._name = name
        self._entries: list[dict[str, Any]] = []
        self.batch_id = get_max_key(self._table.read(), "execution_id") + 1

    def __enter__(self) -> BatchLog:
        self._start(self._name)
        self._save()
        return self

    def __exit__(
        self,
        kind: type | None,
        error: BaseException | None,
        traceback: TracebackType | None,
    ) -> None:
        self._end(self._entries[0], error=error)
        self._save()

    def run(self, steps: Mapping[str, Step]) -> None:
        """Run independent steps concurrently, logging one row per step."""
        tasks = [
            partial(self._attempt, self._start(name), step)
            for name, step in steps.items()
        ]
        run_concurrently(self._spark, self._save, *tasks)

    def _attempt(self, entry: dict[str, Any], step: Step) -> None:
        try:
            row_count = step()
        except Exception as error:
            self._end(entry, error=error)
            raise
        self._end(entry, rows=row_count)

    def _start(self, name: str) -> dict[str, Any]:
        entry = {
            **dict.fromkeys(EXECUTION_LOG.columns),
            "execution_id": self.batch_id + len(self._entries),
            "package_name": name,
            "start_time": utc_now(),
            "status": RUNNING,
            "server_name": socket.gethostname(),
            "user_name": self._spark.sparkContext.sparkUser(),
        }
        self._entries.append(entry)
        return entry

    @staticmethod
    def _end(
        entry: dict[str, Any],
        rows: int | None = None,
        error: BaseException | None = None,
    ) -> None:
        entry.update(
            end_time=utc_now(),
            status=FAILED if error else SUCCESS,
            rows_processed=rows,
            error_message=f"{type(error).__name__}: {error}" if error else None,
        )

    def _save(self) -> None:
        entries = create_control_df(self._spark, self._entries, EXECUTION_LOG.schema)
        self._table.replace_partition(entries, self.batch_id)


def record_entries(
    table: StoredTable, entries: Sequence[Mapping[str, Any]], key_cols: Sequence[str]
) -> None:
    """Upsert a small set of log entries on ``key_cols``, assigning them the next sequential IDs."""
    id_col = table.spec.columns[0]
    existing_df = table.read()
    first_id = get_max_key(existing_df, id_col) + 1
    entries_with_ids = [
        {**entry, id_col: entry_id} for entry_id, entry in enumerate(entries, first_id)
    ]
    new_df = create_control_df(table.spark, entries_with_ids, table.spec.schema)
    table.replace(
        existing_df.join(new_df, list(key_cols), "left_anti").unionByName(new_df)
    )


def record_issues(
    warehouse: Warehouse, quality_checks: Mapping[str, QualityCheck], run_ts: datetime
) -> None:
    """Log the number of rows that violate each rule. A rerun replaces its own entries."""
    entries = [
        {
            **issue.asDict(),
            "issue_description": ISSUE_DESCRIPTIONS.get(issue.issue_type),
            "identified_date": run_ts,
        }
        for issue in issue_summary(quality_checks).collect()
    ]
    key_cols = ["source_table", "issue_type", "identified_date"]
    record_entries(warehouse.table(ISSUE_LOG), entries, key_cols)


def import_executions(
    warehouse: Warehouse, events: DataFrame, run_ts: datetime
) -> DataFrame:
    """Import executions from another system's events and quarantine unmatched end events."""
    return warehouse.load_split(
        Split(execution_log(events), unmatched_end_events(events)),
        "package_events",
        format_batch_label(run_ts),
        lambda executions: warehouse.table(EXECUTION_LOG).replace_partition(
            executions, IMPORTED_BATCH_ID
        ),
    )


def rebuild_extract_log(
    warehouse: Warehouse, sales: DataFrame, stock: DataFrame
) -> DataFrame:
    """Rebuild the extract log from the staged sales and stock rows."""
    sort_cols = ["extract_date", "source_table", "source_system"]
    log_df = number_rows(extract_history(sales, stock), sort_cols, "extract_id")
    return warehouse.table(EXTRACT_LOG).replace(log_df).read()
