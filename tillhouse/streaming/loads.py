"""Streams that load the star schema with the same operators as the nightly run."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.dates import utc_now
from tillhouse.operators.customers import customer_updates
from tillhouse.operators.dedupe import keep_first
from tillhouse.operators.history import scd2_replay
from tillhouse.operators.lookups import Dimensions
from tillhouse.operators.sales import SalesBatch, screen_arrivals
from tillhouse.plans.sales_facts import append_new_sales, save_pending_sales
from tillhouse.session import (
    HASH_JOIN_SETTINGS,
    broadcast_if_small,
    create_control_df,
    default_settings,
    materialize,
)
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.state import StateTable, for_each_batch, get_stream_dir
from tillhouse.tables import CUSTOMER, DIM_CUSTOMER, FACT_SALES

Clock = Callable[[], datetime]


def merge_arriving_sales(
    warehouse: Warehouse,
    sales: DataFrame,
    dims: Dimensions | None = None,
    clock: Clock = utc_now,
) -> DataStreamWriter:
    """Append each batch's new transactions to the fact table. Input must be in extract order.

    Replaying a batch is idempotent: transactions already loaded are skipped. Unless ``dims`` is
    given, each batch reads the warehouse's current dimensions. Sales for an unknown store or
    product are saved as pending and retried by each nightly run.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        current_dims = dims or warehouse.dimensions()
        batch_label = f"stream-{batch_id}"
        # Any scan of a micro-batch, even a count, decodes all its columns, so compute its
        # statistics once and read the transaction IDs back from the stored output.
        with default_settings(batch_df.sparkSession, HASH_JOIN_SETTINGS):
            batch_stats = SalesBatch(batch_df)
            validate = partial(screen_arrivals, measured=batch_stats)
            inserted_df = append_new_sales(
                warehouse,
                batch_df,
                current_dims,
                clock(),
                validate,
                batch_label,
                batch_stats.count,
            )
        rejected_df = warehouse.quarantine(FACT_SALES.name).read_partition(batch_label)
        processed_ids_df = inserted_df.select("transaction_id").union(
            rejected_df.select("transaction_id")
        )
        save_pending_sales(warehouse, rejected_df, processed_ids_df)

    return for_each_batch(
        sales, get_stream_dir(warehouse, "sales_facts"), process_batch
    )


def _deduplicate_versions(versions: DataFrame) -> DataFrame:
    """Keep one row per version, preferring the expired row because versions never reopen."""
    return keep_first(versions, ["customer_key"], ["is_current"])


def customer_history(warehouse: Warehouse) -> StateTable:
    """Return the state table of all customer versions loaded from the stream."""
    return StateTable(
        warehouse, "customer_history", _deduplicate_versions, live_flag="is_current"
    )


def track_customer_history(
    warehouse: Warehouse, records: DataFrame, clock: Clock = utc_now
) -> DataStreamWriter:
    """Maintain :func:`customer_history` as SCD Type 2. Input must be in modification order.

    Each change creates a version effective from its own timestamp, even if a batch has several
    changes for one customer. A batch writes only the versions it inserts or expires, and reads
    only current versions from the latest snapshot. These include the maximum surrogate key,
    because a new version always has a higher key than the one it replaces.
    """
    table = customer_history(warehouse)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            return
        updates_df = materialize(customer_updates(batch_df))
        if table.exists():
            existing_df = table.live_parts()
        else:
            existing_df = create_control_df(warehouse.spark, [], DIM_CUSTOMER.schema)
        ids_df = broadcast_if_small(updates_df.select("customer_id").distinct())
        affected_df = materialize(
            _deduplicate_versions(existing_df.join(ids_df, "customer_id", "left_semi"))
        )
        scd2_result = scd2_replay(
            affected_df,
            updates_df,
            CUSTOMER,
            clock(),
            ["last_modified_date"],
            keys_above=existing_df,
        )
        table.upsert(scd2_result.touched, batch_id)

    return for_each_batch(records, table.folder, process_batch)
