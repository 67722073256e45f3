"""Data cleansing, validation and checks that emulate database constraints."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators import quality
from tillhouse.operators.columns import add_full_name, apply_defaults, union_branches
from tillhouse.operators.constraints import (
    column_violations,
    duplicate_keys,
    find_orphans,
)
from tillhouse.operators.customers import fill_optional
from tillhouse.plans import cleansing
from tillhouse.plans.audit import record_issues
from tillhouse.queries.common import (
    RUN_TS,
    read_landed_dimensions,
    read_landed_orders,
    read_landed_prices,
    create_empty_warehouse,
)
from tillhouse.sources.landing import scan_table, scan_tables
from tillhouse.sources.order_pages import parse_orders
from tillhouse.tables import ISSUE_LOG, STAGED_CUSTOMERS

CUSTOMER_DEFAULTS = {
    "country": "Unknown",
    "loyalty_tier": "Unknown",
    "segment": "Unknown",
    "loyalty_points": 0,
}


def cleanse_customers(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Return one standardized row per active customer, flagging invalid emails and dates."""
    customers = scan_table(spark, data_dir, "crm_customers")
    return cleansing.load_cleansed_customers(
        create_empty_warehouse(spark), customers, run_ts
    ).select(
        "customer_id",
        "full_name",
        "email",
        "email_valid",
        "phone",
        "address",
        "city",
        "state",
        "zip_code",
        "country",
        "loyalty_tier",
        "segment",
        "dates_valid",
    )


def fill_customer_defaults(
    spark: SparkSession,
    data_dir: str,
    run_ts: datetime = RUN_TS,
    defaults: Mapping[str, Any] = CUSTOMER_DEFAULTS,
) -> DataFrame:
    """Convert blank optional fields to null and apply defaults to every customer record."""
    optional_columns = ["email", "phone", "country", "loyalty_tier", "segment"]
    filled_customers = fill_optional(
        scan_table(spark, data_dir, "crm_customers"), optional_columns, defaults
    )
    return apply_defaults(filled_customers, STAGED_CUSTOMERS, run_ts).select(
        "customer_id",
        "last_modified_date",
        *optional_columns,
        "loyalty_points",
        "defaults_used",
        "extract_timestamp",
    )


def validate_ecommerce_orders(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Label each web order record, including duplicates, with ``valid`` or a rejection reason."""
    orders = read_landed_orders(spark, data_dir)
    customers = scan_table(spark, data_dir, "crm_customers")
    return cleansing.load_valid_orders(
        create_empty_warehouse(spark), orders, customers, run_ts
    ).selectExpr(
        "page_id", "order_position", "order_id", "coalesce(reason, 'valid') AS verdict"
    )


def mark_invalid_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each staged sale with all of its value, cross-field and lookup rule violations."""
    sales = scan_table(spark, data_dir, "pos_sales")
    dims = read_landed_dimensions(spark, data_dir)
    flagged_sales = cleansing.load_flagged_sales(
        create_empty_warehouse(spark), sales, dims
    )
    return flagged_sales.select(
        "transaction_id", "extract_date", "total_amount", "issues", "is_valid"
    )


def log_quality_issues(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Log the number of sales, inventory and customer records affected by each quality issue."""
    customers = scan_table(spark, data_dir, "crm_customers")
    parent_tables = {
        **quality.known_members(read_landed_dimensions(spark, data_dir)),
        "customer": customers,
    }
    sales_check = quality.build_sales_check(
        scan_table(spark, data_dir, "pos_sales"), parent_tables
    )
    checks = {
        "pos_sales": sales_check.only(
            "not_positive", *[f"unknown_{name}" for name in parent_tables]
        ),
        "stock_levels": quality.build_stock_check(
            scan_table(spark, data_dir, "stock_levels"), parent_tables
        ),
        "crm_customers": quality.build_customer_check(customers),
    }
    warehouse = create_empty_warehouse(spark)
    record_issues(warehouse, checks, run_ts)
    return warehouse.read(ISSUE_LOG).drop("issue_id", "issue_description")


def route_error_rows(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Write rejected rows from four sources to dated error files and return their contents."""
    sales_check = quality.build_sales_check(
        scan_table(spark, data_dir, "pos_sales"), {}
    )
    stock_check = quality.build_stock_check(
        scan_table(spark, data_dir, "stock_levels"), {}
    )
    customer_check = quality.build_customer_check(
        scan_table(spark, data_dir, "crm_customers")
    )
    parse_result = parse_orders(scan_table(spark, data_dir, "order_pages"))
    rejects = {
        "pos_sales": (
            quality.find_rule_violations(sales_check, "not_positive"),
            "transaction_id",
        ),
        "stock_levels": (
            quality.find_rule_violations(stock_check, "missing_quantity"),
            quality.stock_row_id(),
        ),
        "crm_customers": (
            quality.find_rule_violations(customer_check, "missing_name"),
            "customer_id",
        ),
        "order_pages": (parse_result.rejected, "page_url"),
    }
    return cleansing.write_error_files(
        create_empty_warehouse(spark), rejects, run_ts.date()
    )


def sales_lookup_misses(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Find dates, stores, products and customers in sales that are missing from the dimensions."""
    dims = read_landed_dimensions(spark, data_dir, run_ts)
    return quality.lookup_misses(scan_table(spark, data_dir, "pos_sales"), dims)


def check_column_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the customer export against the staging table's NOT NULL and length constraints."""
    customers = add_full_name(scan_table(spark, data_dir, "crm_customers"))
    return column_violations(customers, STAGED_CUSTOMERS)


def check_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """The business keys that occur more than once in sources, current versions and facts."""
    business_keys = {
        "pos_sales": "transaction_id",
        "crm_customers": "customer_id",
        "stock_levels": quality.stock_row_id(),
        "dim_store": "store_id",
        "dim_product": "product_id",
        "dim_customer": "customer_id",
        "fact_sales": "transaction_id",
    }
    duplicate_dfs = []
    for table, key in business_keys.items():
        df = scan_table(spark, data_dir, table)
        current_df = df.filter("is_current") if "is_current" in df.columns else df
        duplicate_dfs.append(
            duplicate_keys(current_df, key).select(
                F.lit(table).alias("table_name"), "*"
            )
        )
    return union_branches(*duplicate_dfs)


def check_foreign_keys(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Report orphaned sales facts for each of the four dimension foreign keys."""
    facts = scan_table(spark, data_dir, "fact_sales")
    dims = read_landed_dimensions(spark, data_dir, run_ts)
    warehouse = create_empty_warehouse(spark)
    return cleansing.audit_foreign_keys(
        warehouse, "fact_sales", facts, dims, "net_revenue", run_ts
    )


def check_source_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned store, product and customer references in stock, prices and web orders."""
    stock, customers = scan_tables(spark, data_dir, "stock_levels", "crm_customers")
    dim_members = quality.known_members(read_landed_dimensions(spark, data_dir))
    foreign_keys = [
        ("stock_levels", stock, "store_id", dim_members["store"]),
        ("stock_levels", stock, "product_id", dim_members["product"]),
        (
            "supplier_files",
            read_landed_prices(spark, data_dir),
            "product_id",
            dim_members["product"],
        ),
        ("order_pages", read_landed_orders(spark, data_dir), "customer_id", customers),
    ]
    orphan_dfs = [
        find_orphans(child_df, parent_df, column).selectExpr(
            f"'{table}' AS source_table",
            f"'{column}' AS column_name",
            f"{column} AS missing_value",
        )
        for table, child_df, column, parent_df in foreign_keys
    ]
    orphans = union_branches(*orphan_dfs)
    return orphans.groupBy(*orphans.columns).agg(F.count("*").alias("orphan_rows"))
