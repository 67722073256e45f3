"""Streaming jobs that replay landed tables in batches, restarting after each batch."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import total
from tillhouse.operators.keys import get_max_key
from tillhouse.queries.common import (
    RUN_TS,
    read_landed_dimensions,
    create_empty_warehouse,
    create_seeded_warehouse,
)
from tillhouse.session import new_scratch_path
from tillhouse.sources.landing import scan_table
from tillhouse.sources.price_files import land_files, read_price_file_stream
from tillhouse.streaming import latest, loads, staging
from tillhouse.streaming.replay import (
    process_available_data,
    assign_batches_by_hash,
    assign_batches_by_time,
    replay,
    write_replay_batches,
)
from tillhouse.tables import CUSTOMER, FACT_SALES


def stream_supplier_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage each incoming price file once and aggregate prices by file and supplier."""
    warehouse = create_empty_warehouse(spark)
    landing_dir = new_scratch_path(spark, "price-files")
    files = scan_table(spark, data_dir, "supplier_files")
    for batch_path in write_replay_batches(files, assign_batches_by_hash("file_name")):
        land_files(spark.read.schema(files.schema).parquet(batch_path), landing_dir)
        process_available_data(
            spark,
            staging.stage_price_stream(
                warehouse, read_price_file_stream(spark, landing_dir)
            ),
        )
    prices = warehouse.read(staging.STREAMED_PRICES)
    return prices.groupBy("file_name", "supplier_id").agg(
        F.count("*").alias("prices"),
        F.count_distinct("product_id").alias("products"),
        total("unit_cost").alias("total_cost"),
        F.min("effective_date").alias("first_effective"),
        F.max("effective_date").alias("last_effective"),
    )


def stream_sales_facts(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Merge streamed sales into a copy of the fact table and return the inserted facts."""
    warehouse = create_seeded_warehouse(spark, data_dir, FACT_SALES)
    dims = read_landed_dimensions(spark, data_dir, run_ts)
    max_existing_key = get_max_key(
        scan_table(spark, data_dir, "fact_sales"), "sales_key"
    )
    sales = scan_table(spark, data_dir, "pos_sales")
    job = partial(
        loads.merge_arriving_sales, warehouse, dims=dims, clock=lambda: run_ts
    )
    replay(sales, assign_batches_by_time(sales, "extract_date"), job)
    dimension_keys = ["date_key", "store_key", "product_key", "customer_key"]
    inserted = warehouse.read(FACT_SALES).filter(F.col("sales_key") > max_existing_key)
    return inserted.select(
        "transaction_id",
        *dimension_keys,
        "quantity",
        "revenue",
        "cost",
        "net_revenue",
        "transaction_date",
    )


def stream_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build SCD Type 2 customer history from streamed records, with one version per change."""
    warehouse = create_empty_warehouse(spark)
    records = scan_table(spark, data_dir, "crm_customers")
    batch_assignment = assign_batches_by_time(records, "last_modified_date")
    replay(records, batch_assignment, partial(loads.track_customer_history, warehouse))
    versions = loads.customer_history(warehouse).read()
    return versions.select(
        "customer_id", "start_date", "end_date", "is_current", *CUSTOMER.tracked
    )


def stream_customer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's latest change and deletion flag from out-of-order CDC events."""
    warehouse = create_empty_warehouse(spark)
    changes = scan_table(spark, data_dir, "crm_changes")
    batch_assignment = assign_batches_by_hash("change_version", "customer_id")
    replay(changes, batch_assignment, partial(latest.track_customers, warehouse))
    return latest.customer_status(warehouse).read()


def stream_dedupe_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and stage on-time sales, retaining only seven days of state."""
    warehouse = create_empty_warehouse(spark)
    sales = scan_table(spark, data_dir, "pos_sales")
    batch_assignment = assign_batches_by_time(sales, "extract_date")
    replay(sales, batch_assignment, partial(staging.stage_first_copies, warehouse))
    return warehouse.read(staging.STREAMED_SALES).drop("batch")


def stream_hourly_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate out-of-order sales by store in hourly tumbling windows."""
    warehouse = create_empty_warehouse(spark)
    sales = scan_table(spark, data_dir, "pos_sales")
    batch_assignment = assign_batches_by_hash("transaction_id", "transaction_date")
    replay(sales, batch_assignment, partial(latest.track_hourly_sales, warehouse))
    return latest.hourly_sales(warehouse).read()


def stream_order_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest state of each web order from pages that may arrive out of order."""
    warehouse = create_empty_warehouse(spark)
    pages = scan_table(spark, data_dir, "order_pages")
    replay(
        pages,
        assign_batches_by_hash("page_id"),
        partial(latest.track_orders, warehouse),
    )
    return latest.order_status(warehouse).read().drop("order_position")


def stream_current_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return current stock and a reorder flag per store and product from out-of-order snapshots."""
    warehouse = create_empty_warehouse(spark)
    stock = scan_table(spark, data_dir, "stock_levels")
    batch_assignment = assign_batches_by_hash("store_id", "extract_date")
    replay(stock, batch_assignment, partial(latest.track_stock, warehouse))
    return latest.current_stock(warehouse).read()
