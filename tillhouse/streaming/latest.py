"""Streams that maintain one up-to-date row per key, regardless of input order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.money import totals
from tillhouse.operators.changes import fold_changes
from tillhouse.operators.columns import union_branches
from tillhouse.operators.constraints import check_columns
from tillhouse.operators.inventory import newest_stock
from tillhouse.operators.orders import fold_order_copies
from tillhouse.operators.routing import Split, split_by_reason, with_reject_reason
from tillhouse.operators.sales import valid_sales
from tillhouse.session import materialize
from tillhouse.sources.order_pages import validate_pages, split_pages
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.state import StateTable, for_each_batch
from tillhouse.tables import STAGED_STOCK


def current_stock(warehouse: Warehouse) -> StateTable:
    """Return the state table of the latest stock count per store and product."""
    return StateTable(warehouse, "current_stock", newest_stock)


def track_stock(warehouse: Warehouse, counts: DataFrame) -> DataStreamWriter:
    """Upsert counts into :func:`current_stock`, quarantining those that fail type conversion."""
    table = current_stock(warehouse)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        warehouse.load_split(
            check_columns(batch_df, STAGED_STOCK, widths=False),
            "streamed_stock",
            str(batch_id),
            lambda accepted_df: table.upsert(accepted_df, batch_id),
        )

    return for_each_batch(counts, table.folder, process_batch)


def customer_status(warehouse: Warehouse) -> StateTable:
    """Return the state table of the latest change per customer, including deletes."""
    return StateTable(warehouse, "customer_status", fold_changes)


def track_customers(warehouse: Warehouse, changes: DataFrame) -> DataStreamWriter:
    """Upsert change records into :func:`customer_status`."""
    table = customer_status(warehouse)
    updates_df = changes.withColumn("first_version", F.col("change_version"))
    return for_each_batch(updates_df, table.folder, table.upsert)


def order_status(warehouse: Warehouse) -> StateTable:
    """Return the state table of each web order's latest record and number of records received."""
    return StateTable(warehouse, "order_status", fold_order_copies)


def track_orders(warehouse: Warehouse, pages: DataFrame) -> DataStreamWriter:
    """Upsert into :func:`order_status`, quarantining corrupt pages and orders without an ID."""
    table = order_status(warehouse)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        orders_df, corrupt_df = split_pages(materialize(validate_pages(batch_df)))
        rules = {"missing_order_id": F.isnull("order_id")}
        valid_df, null_id_df = split_by_reason(with_reject_reason(orders_df, rules))
        warehouse.load_split(
            Split(
                valid_df.withColumn("copies", F.lit(1)),
                union_branches(corrupt_df, null_id_df),
            ),
            "streamed_orders",
            str(batch_id),
            lambda accepted_df: table.upsert(accepted_df, batch_id),
        )

    return for_each_batch(pages, table.folder, process_batch)


def _aggregate_hourly_sales(rows: DataFrame) -> DataFrame:
    return rows.groupBy("store_id", "window_start", "window_end").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("quantity").alias("quantity"),
        *totals("total_amount"),
    )


def hourly_sales(warehouse: Warehouse) -> StateTable:
    """Return the state table of sales totals per store and one-hour tumbling window."""
    return StateTable(warehouse, "hourly_sales", _aggregate_hourly_sales)


def track_hourly_sales(warehouse: Warehouse, sales: DataFrame) -> DataStreamWriter:
    """Aggregate sales into :func:`hourly_sales`. Windows never close, so late data updates them."""
    table = hourly_sales(warehouse)
    windowed_df = (
        valid_sales(sales)
        .withColumn("hour", F.window("transaction_date", "1 hour"))
        .selectExpr(
            "store_id",
            "hour.start AS window_start",
            "hour.end AS window_end",
            "1L AS row_count",
            "quantity",
            "total_amount",
        )
    )
    return for_each_batch(windowed_df, table.folder, table.upsert)
