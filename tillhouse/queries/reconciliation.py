"""Reconciliation and profiling of staged sales and loaded facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators import reconcile, statistics
from tillhouse.operators.columns import map_columns
from tillhouse.operators.sales import sales_revenue, latest_valid_sales
from tillhouse.operators.summaries import with_store_attributes, sale_day, sale_month
from tillhouse.plans.maintenance import store_profile
from tillhouse.queries.common import read_landed_sales, create_empty_warehouse
from tillhouse.sources.landing import scan_table, scan_tables

# Maps each checksummed fact column to its staging name, in checksum order.
_CHECKSUM_COLUMNS = {
    "transaction_id": "transaction_id",
    "quantity": "quantity",
    "unit_price": "unit_price",
    "discount_percent": "discount",
    "net_revenue": "total_amount",
}
_RECONCILIATION_KEYS = ["sale_day", "store_id"]


def _read_sales_and_facts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    facts, stores = scan_tables(spark, data_dir, "fact_sales", "dim_store")
    column_mapping = {
        **_CHECKSUM_COLUMNS,
        **{name: name for name in _RECONCILIATION_KEYS},
    }
    target = map_columns(
        with_store_attributes(facts, stores).select("*", sale_day()), column_mapping
    )
    return read_landed_sales(spark, data_dir).select("*", sale_day()), target


def reconcile_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row counts and amounts of staged sales and loaded facts by day and store."""
    source, target = _read_sales_and_facts(spark, data_dir)
    return reconcile.reconcile_counts(
        source, target, _RECONCILIATION_KEYS, "total_amount"
    )


def reconcile_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare portable checksums of staged sales and loaded facts by day and store."""
    source, target = _read_sales_and_facts(spark, data_dir)
    return reconcile.reconcile_checksums(
        source, target, _RECONCILIATION_KEYS, [*_CHECKSUM_COLUMNS.values()]
    )


def diff_rebuilt_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff legacy facts against facts rebuilt from extracts up to the last legacy load date."""
    facts, staged = scan_tables(spark, data_dir, "fact_sales", "pos_sales")
    staged_as_of_load = staged.filter(
        F.col("extract_date") <= facts.agg(F.max("load_date")).scalar()
    )
    amount_columns = ["revenue", "discount_amount", "net_revenue"]
    legacy = facts.select(
        "transaction_id", "transaction_date", "quantity", *amount_columns
    )
    rebuilt = sales_revenue(latest_valid_sales(staged_as_of_load)).withColumn(
        "net_revenue", F.col("total_amount")
    )
    return reconcile.diff_tables(legacy, rebuilt.to(legacy.schema), "transaction_id")


def profile_sales_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each fact column with exact row, null and distinct counts and min/max values."""
    facts = scan_table(spark, data_dir, "fact_sales")
    return store_profile(create_empty_warehouse(spark), "fact_sales", facts)


def approx_fact_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate six percentiles of each sales measure by month, with at most 0.1% rank error."""
    facts = scan_table(spark, data_dir, "fact_sales").select("*", sale_month())
    measures = ["quantity", "unit_price", "net_revenue", "gross_profit"]
    return statistics.estimate_quantiles(
        facts, ["sale_month"], measures, [1, 25, 50, 75, 95, 99]
    )


def approx_frequent_keys(
    spark: SparkSession, data_dir: str, min_support: float = 0.01
) -> DataFrame:
    """Find stores, products and customers with at least a ``min_support`` share of staged rows."""
    sales = scan_table(spark, data_dir, "pos_sales")
    return statistics.frequent_values(
        sales, ["store_id", "product_id", "customer_id"], min_support
    )
