"""Queries that load the date, store and product dimensions."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.calendar import HOLIDAYS, Calendar
from tillhouse.plans import dimensions
from tillhouse.queries.common import RUN_TS, create_empty_warehouse
from tillhouse.sources.landing import scan_table, scan_tables
from tillhouse.tables import DIM_DATE, PRODUCT


def build_date_dimension(
    spark: SparkSession,
    data_dir: str,
    fiscal_start_month: int = 1,
    holidays: Mapping[str, tuple[str, ...]] = HOLIDAYS,
) -> DataFrame:
    """Build the date dimension spanning all years in which sales were extracted or loaded."""
    extract_dates = scan_table(spark, data_dir, "pos_sales").selectExpr(
        "extract_date AS time"
    )
    load_dates = scan_table(spark, data_dir, "fact_sales").selectExpr(
        "load_date AS time"
    )
    first_year, last_year = (
        extract_dates.union(load_dates)
        .agg(F.year(F.min("time")), F.year(F.max("time")))
        .first()
    )
    warehouse = create_empty_warehouse(spark)
    if first_year is None:
        return warehouse.read(DIM_DATE)
    return dimensions.load_calendar(
        warehouse, Calendar(first_year, last_year, fiscal_start_month, holidays)
    )


def load_store_dimension(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Upsert master data updates and return the store dimension with each row's change type."""
    dim, updates = scan_tables(spark, data_dir, "dim_store", "master_updates")
    stores = dimensions.load_stores(create_empty_warehouse(spark), dim, updates, run_ts)
    return stores.select("store_id", *stores.drop("store_id").columns)


def load_product_dimension(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Upsert master data updates in place (SCD Type 1) and return the product dimension."""
    dim, updates = scan_tables(spark, data_dir, "dim_product", "master_updates")
    return dimensions.load_products(create_empty_warehouse(spark), dim, updates, run_ts)


def load_product_history(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Apply every master data change as SCD Type 2 and return the new product versions."""
    dim, updates = scan_tables(spark, data_dir, "dim_product", "master_updates")
    revision = dimensions.load_product_versions(
        create_empty_warehouse(spark), dim, updates, run_ts
    )
    validity_columns = ["start_date", "end_date", "is_current"]
    return revision.opened.select(
        "update_id", "product_key", "product_id", *PRODUCT.tracked, *validity_columns
    )
