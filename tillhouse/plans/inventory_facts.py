"""Inventory fact table load, which always overwrites complete snapshot days."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import date_key_of, timestamp_literal
from tillhouse.operators.columns import conform_to_schema
from tillhouse.operators.inventory import (
    SUPPLY_WINDOW_DAYS,
    validate_stock,
    snapshot_days,
    filter_to_affected_days,
)
from tillhouse.operators.lookups import Dimensions
from tillhouse.operators.ordered import RangePartitioner
from tillhouse.operators.routing import Split, split_by_reason
from tillhouse.plans.facts import next_key, write_facts
from tillhouse.session import run_concurrently, store_if_large
from tillhouse.sources.warehouse import StoredTable, Warehouse, format_batch_label
from tillhouse.tables import FACT_INVENTORY


def snapshots_updated_since(stock: DataFrame, since: datetime) -> DataFrame:
    """Return all stock rows for snapshot days with any row extracted at or after ``since``."""
    return filter_to_affected_days(
        stock, stock.filter(F.col("extract_date") >= timestamp_literal(since))
    )


def units_sold(
    facts: DataFrame, dims: Dimensions, snapshot_dates: Collection[date]
) -> DataFrame:
    """Return the sales from ``facts`` needed to compute days of supply for ``snapshot_dates``."""
    offsets = [timedelta(days=days_back) for days_back in range(SUPPLY_WINDOW_DAYS)]
    sale_dates = {
        day - min(offset, day - date.min)
        for day in snapshot_dates
        for offset in offsets
    }
    recent_sales = facts.filter(
        F.col("date_key").isin(sorted(map(date_key_of, sale_dates)))
    )
    return (
        recent_sales.join(dims.store.select("store_key", "store_id"), "store_key")
        .join(dims.product.select("product_key", "product_id"), "product_key")
        .select("store_id", "product_id", "transaction_date", "quantity")
    )


def load_inventory(
    warehouse: Warehouse,
    stock: DataFrame,
    dims: Dimensions,
    run_ts: datetime,
    sales: DataFrame | None = None,
) -> DataFrame:
    """Overwrite the partition for each snapshot day in ``stock``, and return the facts written.

    ``stock`` must contain every row for those days. Days of supply is computed if ``sales`` is
    provided.
    """
    table = warehouse.table(FACT_INVENTORY)
    validated, first_key = run_concurrently(
        table.spark,
        lambda: store_if_large(validate_stock(stock, dims, sales), stock),
        lambda: next_key(table),
    )

    def load(accepted: DataFrame) -> DataFrame:
        is_reload = table.exists()
        conformed = conform_to_schema(accepted, FACT_INVENTORY, run_ts)
        partitioner = RangePartitioner(accepted, FACT_INVENTORY.layout)
        keyed = partitioner.number(conformed, "inventory_key", first_key)
        facts = write_facts(
            table, keyed, partitioner, first_key, StoredTable.replace_partitions
        )
        if is_reload:
            table.empty_partitions(snapshot_days(stock) - snapshot_days(facts))
        return facts

    accepted, rejected = split_by_reason(validated)
    split = Split(accepted, rejected.select("source_row.*", "reason"))
    return warehouse.load_split(
        split, FACT_INVENTORY.name, format_batch_label(run_ts), load
    )
