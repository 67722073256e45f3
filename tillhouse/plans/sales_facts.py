"""Load strategies for the sales fact table, which is partitioned by day."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import DataError
from tillhouse.operators.columns import union_branches
from tillhouse.operators.constraints import not_null_rules
from tillhouse.operators.lookups import Dimensions, missing_key_rules, new_members
from tillhouse.operators.ordered import RangePartitioner
from tillhouse.operators.routing import Split, split_by_reason, with_reject_reason
from tillhouse.operators.sales import (
    FACT_INPUTS,
    FACT_ORDER,
    Transform,
    sales_profit,
    sales_revenue,
    validate_recent_sales,
    screen_for_merge,
    to_facts,
)
from tillhouse.operators.sieve import split_by_bloom_filter
from tillhouse.plans.facts import TableWriter, next_key, write_facts
from tillhouse.plans.maintenance import refresh_statistics
from tillhouse.session import materialize, run_concurrently, store_if_large
from tillhouse.sources.flat_files import write_rejects
from tillhouse.sources.warehouse import StoredTable, Warehouse, format_batch_label
from tillhouse.specs import TableSpec
from tillhouse.tables import FACT_SALES, STAGED_SALES

# Valid sales pending a late-arriving store or product.
WAITING_SALES = TableSpec(
    "staging",
    "waiting_sales",
    tuple(f for f in STAGED_SALES.fields if f.name != "batch"),
)

# Key assignment already leaves new facts in table order, so skip the second sort on write.
_FACTS_IN_ORDER = replace(FACT_SALES, sort_by=())


def _materialize_and_split(
    validated: DataFrame, staged: DataFrame, count: int | None
) -> Split:
    """Materialize rows once, without measures, and split them. Rejects keep the staged columns."""
    checked = with_reject_reason(validated, not_null_rules(validated, FACT_SALES))
    is_rejected = F.isnotnull("reason")
    input_cols = [c for c in FACT_INPUTS if c in validated.columns]
    reject_cols = [
        F.when(is_rejected, F.col(c)).alias(c)
        for c in staged.columns
        if c not in input_cols
    ]
    materialized = store_if_large(
        checked.select(*input_cols, *reject_cols, "reason"), staged, count
    )
    return Split(
        materialized.filter(~is_rejected).select(*input_cols),
        materialized.filter(is_rejected).select(*staged.columns, "reason"),
    )


class _PreparedLoad:
    """Validated sales, materialized and ready to be written as facts.

    ``add_measures`` is applied after the last shuffle to keep the shuffled rows narrow.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        validated: DataFrame,
        staged: DataFrame,
        add_measures: Transform = sales_profit,
        count: int | None = None,
    ):
        self._warehouse = warehouse
        self._table = warehouse.table(_FACTS_IN_ORDER)
        self._measures = add_measures
        self.split, self._first_key = run_concurrently(
            warehouse.spark,
            lambda: _materialize_and_split(validated, staged, count),
            lambda: next_key(self._table),
        )

    def write(
        self,
        dims: Dimensions,
        run_ts: datetime,
        writer: TableWriter,
        batch: str | None = None,
    ) -> DataFrame:
        """Write the facts and quarantine the rejects; return the facts."""

        def load(accepted: DataFrame) -> DataFrame:
            partitioner = RangePartitioner(accepted, FACT_ORDER)

            def add_keys_and_measures(df: DataFrame) -> DataFrame:
                return self._measures(
                    partitioner.number(df, "sales_key", self._first_key)
                )

            facts = to_facts(accepted, dims, run_ts, add_keys_and_measures)
            return write_facts(self._table, facts, partitioner, self._first_key, writer)

        batch = batch or format_batch_label(run_ts)
        return self._warehouse.load_split(self.split, FACT_SALES.name, batch, load)


def append_new_sales(
    warehouse: Warehouse,
    staged: DataFrame,
    dims: Dimensions,
    run_ts: datetime,
    validate: Callable[
        [DataFrame, DataFrame, Dimensions], DataFrame
    ] = screen_for_merge,
    batch: str | None = None,
    count: int | None = None,
) -> DataFrame:
    """Append valid transactions that are not yet in the table, and return the new facts.

    The table itself records what is loaded, so a rerun adds only the rows an interrupted run
    missed. Excluded rows are quarantined with a reason. Pass the staged row ``count``, if known,
    to avoid an extra scan.
    """
    load = _PreparedLoad(
        warehouse,
        validate(staged, warehouse.read(FACT_SALES), dims),
        staged,
        count=count,
    )
    return load.write(dims, run_ts, StoredTable.append, batch)


def with_pending_sales(warehouse: Warehouse, staged: DataFrame) -> DataFrame:
    """Return ``staged`` plus the pending sales whose transaction IDs it does not contain."""
    table = warehouse.table(WAITING_SALES)
    if not table.exists():
        return staged
    return staged.unionByName(materialize(_exclude_transactions(table.read(), staged)))


def _exclude_transactions(pending: DataFrame, sales: DataFrame) -> DataFrame:
    """Anti-join ``pending`` with ``sales`` on transaction ID. A Bloom filter shrinks the join."""
    candidates, _ = split_by_bloom_filter(sales, pending, ["transaction_id"])
    return new_members(pending, candidates, "transaction_id")


def save_pending_sales(
    warehouse: Warehouse, rejected: DataFrame, attempted: DataFrame | None = None
) -> None:
    """Overwrite the pending sales with those rejected for an unknown store or product.

    The table is overwritten even if there are none. If a load did not retry every pending sale,
    pass the sales it ``attempted`` so that the rest stay pending.
    """
    table = warehouse.table(WAITING_SALES)
    pending = rejected.filter("reason IN ('unknown_store', 'unknown_product')")
    if attempted is not None and table.exists():
        pending = union_branches(
            pending, _exclude_transactions(table.read(), attempted)
        )
    table.replace(pending.hint("rebalance"))


def merge_sales(
    warehouse: Warehouse, staged: DataFrame, dims: Dimensions, run_ts: datetime
) -> DataFrame:
    """Run an incremental load: append new sales, refresh statistics and return the new facts.

    Statistics left stale by an import or a stream are refreshed while the sales are validated.
    """
    existing = warehouse.read(FACT_SALES)
    load, _ = run_concurrently(
        warehouse.spark,
        lambda: _PreparedLoad(
            warehouse, screen_for_merge(staged, existing, dims), staged
        ),
        lambda: refresh_statistics(warehouse, FACT_SALES),
    )
    facts = load.write(dims, run_ts, StoredTable.append)
    refresh_statistics(warehouse, FACT_SALES)
    return facts


def reload_sales(
    warehouse: Warehouse, staged: DataFrame, dims: Dimensions, run_ts: datetime
) -> DataFrame:
    """Fully reload the table from ``staged``. Readers see the old facts until the load succeeds."""
    load = _PreparedLoad(warehouse, screen_for_merge(staged, None, dims), staged)
    facts = load.write(dims, run_ts, StoredTable.replace)
    refresh_statistics(warehouse, FACT_SALES)
    return facts


def restate_sales_days(
    warehouse: Warehouse, staged: DataFrame, dims: Dimensions, run_ts: datetime
) -> DataFrame:
    """Overwrite the daily partitions for which ``staged`` has facts, leaving the rest untouched.

    ``staged`` must contain every row for those days. If a sale's date changed, it must cover both
    the old and the new day.
    """
    load = _PreparedLoad(warehouse, screen_for_merge(staged, None, dims), staged)
    return load.write(dims, run_ts, StoredTable.replace_partitions)


def load_recent_sales(
    warehouse: Warehouse,
    staged: DataFrame,
    dims: Dimensions,
    run_ts: datetime,
    fail_on_miss: bool = False,
) -> DataFrame:
    """Append a fact for every valid row from the last 24 hours, and return those facts.

    Unlike the other loads, this is not idempotent: it ignores existing facts, so a rerun inserts
    duplicates. Invalid sales are written to a flat file for the run date. Lookup misses are
    quarantined along with them or, with ``fail_on_miss``, fail the load before anything is written.
    """
    load = _PreparedLoad(
        warehouse, validate_recent_sales(staged, dims, run_ts), staged, sales_revenue
    )
    is_lookup_miss = F.col("reason").isin(*missing_key_rules())
    if fail_on_miss and (miss := load.split.rejected.filter(is_lookup_miss).first()):
        raise DataError(f"Transaction {miss.transaction_id}: {miss.reason}")
    folder = warehouse.error_folder("invalid_sales")
    facts, _ = run_concurrently(
        warehouse.spark,
        lambda: load.write(dims, run_ts, StoredTable.append),
        lambda: write_rejects(
            load.split.rejected.filter(~is_lookup_miss), folder, run_ts.date()
        ),
    )
    return facts


def export_merge_rejects(
    warehouse: Warehouse,
    staged: DataFrame,
    facts: DataFrame,
    dims: Dimensions,
    run_ts: datetime,
) -> DataFrame:
    """Write the rows that a merge into ``facts`` would reject to flat files, and return them."""
    rejected = split_by_reason(screen_for_merge(staged, facts, dims)).rejected
    rejected = materialize(rejected.select(*staged.columns, "reason"))
    write_rejects(rejected, warehouse.error_folder("rejected_sales"), run_ts.date())
    return rejected
