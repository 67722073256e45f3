"""Helpers for writing rows with new surrogate keys to a fact table partitioned by day."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.keys import get_max_key
from tillhouse.operators.ordered import RangePartitioner
from tillhouse.sources.warehouse import StoredTable

TableWriter = Callable[[StoredTable, DataFrame], StoredTable]


def next_key(table: StoredTable) -> int:
    """Return the next available surrogate key for a fact table."""
    key_col = table.spec.columns[0]
    return get_max_key(table.with_highest(table.read(), key_col), key_col) + 1


def write_facts(
    table: StoredTable,
    facts: DataFrame,
    ranges: RangePartitioner,
    first_key: int,
    write: TableWriter,
) -> DataFrame:
    """Write facts keyed by ``ranges`` starting at ``first_key``, and return the stored rows.

    ``ranges`` is computed from the materialized input rows rather than the facts, so the facts
    themselves are computed and shuffled only once.
    """
    key_col = table.spec.columns[0]
    partition_col = table.spec.partition_by
    write(table, facts)
    return table.read().filter(
        F.col(partition_col).isin(ranges.days) & (F.col(key_col) >= first_key)
    )
