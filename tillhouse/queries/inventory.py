"""Inventory fact loads and reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_literal
from tillhouse.operators import inventory
from tillhouse.plans.inventory_facts import snapshots_updated_since, load_inventory
from tillhouse.queries.common import (
    RUN_TS,
    WATERMARK,
    read_landed_dimensions,
    read_landed_prices,
    read_landed_sales,
    create_empty_warehouse,
)
from tillhouse.sources.landing import scan_table
from tillhouse.tables import FACT_INVENTORY


def transform_inventory_facts(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Build inventory facts for all snapshots, including inventory value and days of supply."""
    stock = scan_table(spark, data_dir, "stock_levels")
    sales = read_landed_sales(spark, data_dir)
    dims = read_landed_dimensions(spark, data_dir, run_ts)
    facts = load_inventory(create_empty_warehouse(spark), stock, dims, run_ts, sales)
    return facts.drop("inventory_key", "load_date")


def load_inventory_facts(
    spark: SparkSession,
    data_dir: str,
    run_ts: datetime = RUN_TS,
    watermark: datetime = WATERMARK,
) -> DataFrame:
    """Load snapshots extracted before the watermark, then reload each date updated since.

    Returns the stored facts aggregated by snapshot date and store.
    """
    stock = scan_table(spark, data_dir, "stock_levels")
    warehouse = create_empty_warehouse(spark)
    dims = read_landed_dimensions(spark, data_dir, run_ts)
    initial_snapshots = stock.filter(
        F.col("extract_date") < timestamp_literal(watermark)
    )
    load_inventory(warehouse, initial_snapshots, dims, watermark)
    load_inventory(warehouse, snapshots_updated_since(stock, watermark), dims, run_ts)
    return (
        warehouse.read(FACT_INVENTORY)
        .groupBy("snapshot_date", "store_key")
        .agg(
            F.count("*").alias("facts"),
            F.sum("quantity_on_hand").alias("quantity_on_hand"),
            F.sum("quantity_on_order").alias("quantity_on_order"),
        )
    )


def inventory_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate inventory quantities, value and reorder counts by day, region and category."""
    stock = scan_table(spark, data_dir, "stock_levels")
    dims = read_landed_dimensions(spark, data_dir)
    return inventory.inventory_summary(
        stock, dims, store=["region"], product=["category"]
    )


def reorder_report(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """List run-date positions at or below their reorder point, with effective supplier prices."""
    stock = scan_table(spark, data_dir, "stock_levels")
    prices = read_landed_prices(spark, data_dir)
    return inventory.positions_to_reorder(stock, prices, run_ts.date())


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of consecutive out-of-stock snapshots for each store and product."""
    return inventory.stockout_spells(scan_table(spark, data_dir, "stock_levels"))
