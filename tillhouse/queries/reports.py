"""Business reports on sales and web orders."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators import orders, summaries
from tillhouse.operators.calendar import Calendar, build_date_dim
from tillhouse.operators.sales import costed_sales
from tillhouse.plans.summaries import (
    DAY_BY_STORE,
    write_buyer_sketches,
    write_summaries,
)
from tillhouse.queries.common import (
    RUN_TS,
    read_landed_dimensions,
    read_landed_orders,
    read_landed_sales,
    create_empty_warehouse,
)
from tillhouse.sources.landing import scan_table, scan_tables


def sales_by_year_region_category(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Aggregate revenue and profit by year, region and category directly from staged sales."""
    staged = scan_table(spark, data_dir, "pos_sales")
    dims = read_landed_dimensions(spark, data_dir, run_ts)
    sales = costed_sales(staged, dims, store=["region"], product=["category"])
    group_columns = [
        F.year("transaction_date").alias("sale_year"),
        "region",
        "category",
    ]
    return summaries.sales_summary(sales, group_columns).withColumnRenamed(
        "facts", "transactions"
    )


def load_sales_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the store, product, category and segment summaries; return the daily store summary."""
    warehouse = create_empty_warehouse(spark)
    facts = scan_table(spark, data_dir, "fact_sales")
    write_summaries(warehouse, facts, read_landed_dimensions(spark, data_dir))
    return warehouse.read(DAY_BY_STORE).drop("sale_month")


def monthly_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each category's monthly sales, revenue share and month-over-month growth."""
    facts, products = scan_tables(spark, data_dir, "fact_sales", "dim_product")
    return summaries.category_trends(facts, products)


def sales_geography_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales by store (level 0), state (1) and region (2), with a grand total (3)."""
    facts, stores = scan_tables(spark, data_dir, "fact_sales", "dim_store")
    measures = ["facts", "quantity", "revenue", "gross_profit", "net_revenue"]
    return summaries.geography_subtotals(facts, stores).select(
        "subtotal_level", "region", "state", "store_id", *measures
    )


def sales_by_segment_and_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales and buyers by segment and loyalty tier of each fact's customer version."""
    facts, customers = scan_tables(spark, data_dir, "fact_sales", "dim_customer")
    return summaries.segment_and_tier_sales(facts, customers)


def sales_by_fiscal_period(
    spark: SparkSession,
    data_dir: str,
    run_ts: datetime = RUN_TS,
    fiscal_start_month: int = 2,
) -> DataFrame:
    """Return total and average daily sales by fiscal period for holidays, weekends and weekdays."""
    date_dim = build_date_dim(spark, Calendar.for_run(run_ts, fiscal_start_month))
    return summaries.fiscal_period_sales(
        scan_table(spark, data_dir, "fact_sales"), date_dim
    )


def top_products_by_region(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return the top ``places`` products by net revenue for each region and month."""
    tables = ("fact_sales", "dim_store", "dim_product")
    facts, stores, products = scan_tables(spark, data_dir, *tables)
    return summaries.top_products(facts, stores, products, places)


def rolling_store_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gap-filled daily sales per store with 7-day, 28-day and month-to-date totals."""
    return summaries.rolling_store_sales(scan_table(spark, data_dir, "fact_sales"))


def sales_by_tier_at_sale_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly sales by the customer's loyalty tier at sale time and current tier."""
    customer_versions = scan_table(spark, data_dir, "dim_customer")
    return summaries.sales_by_tier_held(
        read_landed_sales(spark, data_dir), customer_versions
    )


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct customers by region and month, with totals, from stored daily sketches."""
    facts = scan_table(spark, data_dir, "fact_sales")
    dims = read_landed_dimensions(spark, data_dir)
    return summaries.distinct_buyers(
        write_buyer_sketches(create_empty_warehouse(spark), facts, dims)
    )


def order_fulfilment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return web order count, total value and mean hours to ship by month and status."""
    return orders.fulfilment_summary(read_landed_orders(spark, data_dir))


def customer_value_across_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's store and web purchase counts and spend, and last purchase time."""
    customers = scan_table(spark, data_dir, "crm_customers")
    sales = read_landed_sales(spark, data_dir)
    return orders.value_across_channels(
        customers, sales, read_landed_orders(spark, data_dir)
    )
