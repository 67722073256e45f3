"""Queries that extract the five sources into staging."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.columns import add_audit_columns
from tillhouse.operators.routing import snapshot_for_day
from tillhouse.plans import extracts
from tillhouse.plans.bookmarks import Watermarks
from tillhouse.queries.common import RUN_TS, WATERMARK, create_empty_warehouse
from tillhouse.session import new_scratch_path
from tillhouse.sources.landing import scan_table
from tillhouse.sources.price_files import land_files, read_price_files


def extract_pos_sales(
    spark: SparkSession,
    data_dir: str,
    run_ts: datetime = RUN_TS,
    watermark: datetime = WATERMARK,
) -> DataFrame:
    """Stage the POS sales made after the watermark, tagged with the run timestamp."""
    warehouse = create_empty_warehouse(spark)
    Watermarks(warehouse).seed(watermark, run_ts)
    return extracts.extract_new_sales(
        warehouse, scan_table(spark, data_dir, "pos_sales"), run_ts
    )


def extract_inventory_snapshot(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Stage the inventory snapshot for the run date, with counts cast to integers."""
    stock = scan_table(spark, data_dir, "stock_levels")
    snapshot = add_audit_columns(
        snapshot_for_day(stock, "snapshot_date", run_ts.date()), run_ts
    )
    return extracts.stage_stock(create_empty_warehouse(spark), snapshot, run_ts)


def extract_crm_customers(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Stage active customer records that have first and last names and fit the column lengths."""
    customers = scan_table(spark, data_dir, "crm_customers")
    return extracts.stage_customers(create_empty_warehouse(spark), customers, run_ts)


def extract_ecommerce_orders(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Parse the e-commerce JSON pages and stage a typed row for each order."""
    pages = scan_table(spark, data_dir, "order_pages")
    return extracts.stage_orders(create_empty_warehouse(spark), pages, run_ts)


def extract_supplier_pricing(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Unpack the archived supplier files into a scratch directory and stage their prices."""
    scratch_dir = new_scratch_path(spark, "price-files")
    land_files(scan_table(spark, data_dir, "supplier_files"), scratch_dir)
    return extracts.stage_prices(
        create_empty_warehouse(spark), read_price_files(spark, scratch_dir), run_ts
    )
