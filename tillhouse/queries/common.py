"""Default parameters and inputs shared by the queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.calendar import Calendar, build_date_dim
from tillhouse.operators.lookups import Dimensions
from tillhouse.operators.sales import latest_valid_sales
from tillhouse.plans.bootstrap import import_tables
from tillhouse.session import new_scratch_path
from tillhouse.sources.landing import scan_table, scan_tables
from tillhouse.sources.order_pages import parse_orders
from tillhouse.sources.price_files import parse_prices
from tillhouse.sources.warehouse import Warehouse
from tillhouse.specs import TableSpec

# Default run timestamp and watermark for the queries.
RUN_TS = datetime(2024, 1, 15, 2)
WATERMARK = datetime(2024, 1, 1)


def read_landed_dimensions(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS
) -> Dimensions:
    """Read the landed store, product and customer dimensions and build the run's date dimension."""
    landed_dims = scan_tables(
        spark, data_dir, "dim_store", "dim_product", "dim_customer"
    )
    return Dimensions(build_date_dim(spark, Calendar.for_run(run_ts)), *landed_dims)


def read_landed_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid, deduplicated POS transactions."""
    return latest_valid_sales(scan_table(spark, data_dir, "pos_sales"))


def read_landed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all parsed web orders, including duplicates."""
    return parse_orders(scan_table(spark, data_dir, "order_pages")).accepted


def read_landed_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid rows from the archived price files."""
    return parse_prices(scan_table(spark, data_dir, "supplier_files"))


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the shared scratch directory."""
    return Warehouse(spark, new_scratch_path(spark, "warehouse"))


def create_seeded_warehouse(
    spark: SparkSession, data_dir: str, *specs: TableSpec
) -> Warehouse:
    """Create a warehouse seeded with copies of the given landed tables."""
    warehouse = create_empty_warehouse(spark)
    import_tables(
        warehouse, {spec: scan_table(spark, data_dir, spec.name) for spec in specs}
    )
    return warehouse
