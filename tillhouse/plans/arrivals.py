"""Detect new data in each source and record what each nightly run has processed."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import as_timestamp, timestamp_literal
from tillhouse.operators.changes import is_delete
from tillhouse.operators.columns import union_branches
from tillhouse.operators.routing import after_watermark
from tillhouse.plans.bookmarks import (
    ARRIVAL_COLUMNS,
    SERIAL_COLUMNS,
    WATERMARK_COLUMNS,
    SourceOffset,
)
from tillhouse.session import broadcast_if_small, materialize
from tillhouse.sources.price_files import is_price_file
from tillhouse.sources.warehouse import Warehouse, format_batch_label
from tillhouse.specs import LONG, STRING, TableSpec, optional, required

PROCESSED_ITEMS = TableSpec(
    "audit",
    "processed_items",
    (
        required("kind", STRING),
        required("item_id", STRING),
        required("new_rows", LONG),
        optional("batch", STRING),
    ),
    partition_by="batch",
)

# Maps each source to its item kinds and their ID columns.
_ITEM_IDS = {
    "pos_sales": {"sale": "transaction_id"},
    "stock_levels": {"stock_day": "snapshot_date"},
    "crm_customers": {"customer_record": "customer_id"},
    "order_pages": {"page": "page_url"},
    "supplier_files": {"price_file": "file_name"},
    "master_updates": {
        "product": "product_row.product_id",
        "store": "store_row.store_id",
    },
}


def filter_unprocessed_rows(
    source: str, df: DataFrame, offset: SourceOffset, lookback: timedelta
) -> DataFrame:
    """Return the rows added to a source since ``offset``.

    With an arrival time column, select all rows that arrived after the offset, regardless of event
    time, plus those with a higher sequence number than any already read. Without one, filter by
    event time, starting ``lookback`` before the watermark.
    """
    arrival_col = ARRIVAL_COLUMNS.get(source)
    if arrival_col not in df.columns:
        cutoff = offset.dated and offset.dated - lookback
        return after_watermark(df, WATERMARK_COLUMNS[source], cutoff)
    if offset.arrived is None or offset.serial is None:
        return after_watermark(df, arrival_col, offset.arrived)
    has_higher_sequence = F.col(SERIAL_COLUMNS[source]) > offset.serial
    return df.filter(
        (F.col(arrival_col) > timestamp_literal(offset.arrived)) | has_higher_sequence
    )


def filter_unprocessed_files(
    warehouse: Warehouse, files: DataFrame, offset: SourceOffset, run_ts: datetime
) -> DataFrame:
    """Return price files modified since ``offset``, plus late arrivals with older timestamps.

    A late arrival is detected by a file name that no earlier run has recorded. Files from before
    tracking began, at ``offset.dated``, are treated as processed.
    """
    files = after_watermark(files.filter(is_price_file()), "modified_at", offset.dated)
    if offset.arrived == offset.dated:
        return files
    is_recent = F.col("modified_at") > timestamp_literal(offset.arrived)
    processed_files = warehouse.read(PROCESSED_ITEMS).filter(
        (F.col("kind") == "price_file") & (F.col("batch") != format_batch_label(run_ts))
    )
    older_files = files.filter(~is_recent).select("file_name")
    late_files = materialize(
        older_files.join(processed_files, F.expr("file_name = item_id"), "left_anti")
    )
    if late_files.isEmpty():
        return files.filter(is_recent)
    return files.filter(is_recent).unionByName(
        files.join(broadcast_if_small(late_files), "file_name")
    )


def measure_arrivals(
    source: str, df: DataFrame, run_ts: datetime
) -> tuple[int, SourceOffset]:
    """Return the row count and the highest offset, which ignores timestamps after ``run_ts``."""

    def max_timestamp(column: str | None) -> Column:
        if column not in df.columns:
            return F.lit(None)
        return F.max(
            F.when(
                as_timestamp(column) <= timestamp_literal(run_ts), as_timestamp(column)
            )
        )

    max_sequence = (
        F.max(SERIAL_COLUMNS[source]) if source in SERIAL_COLUMNS else F.lit(None)
    )
    max_times = [
        max_timestamp(columns.get(source))
        for columns in (WATERMARK_COLUMNS, ARRIVAL_COLUMNS)
    ]
    row_count, *offset_values = df.agg(F.count("*"), *max_times, max_sequence).first()
    return row_count, SourceOffset(*offset_values)


def record_processed(
    warehouse: Warehouse, increments: Mapping[str, DataFrame], run_ts: datetime
) -> None:
    """Record each item in the sources' new rows with its row count, including rejected rows."""
    item_counts = [
        df.groupBy(
            F.lit(kind).alias("kind"), F.col(id_col).cast("string").alias("item_id")
        ).count()
        for source, df in increments.items()
        for kind, id_col in _ITEM_IDS.get(source, {}).items()
    ]
    if "crm_changes" in increments:
        is_deleted = F.max_by(is_delete(), "change_version")
        kind = F.when(is_deleted, "deleted_customer").otherwise("customer")
        by_customer = increments["crm_changes"].groupBy(
            F.col("customer_id").alias("item_id")
        )
        item_counts.append(
            by_customer.agg(kind.alias("kind"), F.count("*").alias("count"))
        )
    processed_items = (
        union_branches(*item_counts)
        .withColumnRenamed("count", "new_rows")
        .dropna(subset="item_id")
    )
    warehouse.table(PROCESSED_ITEMS).replace_partition(
        processed_items, format_batch_label(run_ts)
    )
