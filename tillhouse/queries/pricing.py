"""Supplier cost and margin queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import pricing
from tillhouse.plans.dimensions import load_supplier_costs
from tillhouse.queries.common import (
    RUN_TS,
    read_landed_prices,
    read_landed_sales,
    create_empty_warehouse,
)
from tillhouse.sources.landing import scan_table


def effective_supplier_cost(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Compare each current product's supplier cost as of the run date with its dimension cost."""
    products = scan_table(spark, data_dir, "dim_product")
    return pricing.cost_changes(
        products, read_landed_prices(spark, data_dir), run_ts.date()
    )


def supplier_price_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price validity periods for each supplier and product."""
    return pricing.price_periods(read_landed_prices(spark, data_dir))


def margin_at_supplier_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute margin by product and month, using the supplier price as of each sale date."""
    return pricing.monthly_margin(
        read_landed_sales(spark, data_dir), read_landed_prices(spark, data_dir)
    )


def apply_supplier_costs(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Return the product dimension with current costs updated to the effective supplier price."""
    products = scan_table(spark, data_dir, "dim_product")
    prices = read_landed_prices(spark, data_dir)
    return load_supplier_costs(create_empty_warehouse(spark), products, prices, run_ts)
