"""Rule-based ways of finding customers who are on file more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import identity
from tillhouse.operators.customers import dedupe_customers
from tillhouse.plans.cleansing import merge_customers
from tillhouse.queries.common import create_empty_warehouse
from tillhouse.sources.landing import scan_table


def dedupe_customers_by_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each customer to the surviving record among customers with the same email."""
    customers = dedupe_customers(scan_table(spark, data_dir, "crm_customers"))
    return merge_customers(
        create_empty_warehouse(spark), identity.email_survivors(customers), "email_key"
    )


def near_duplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer pairs with the same house number and zip, and names within edit distance 2."""
    return identity.near_duplicates(
        dedupe_customers(scan_table(spark, data_dir, "crm_customers"))
    )


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer IDs into connected components linked by shared emails or phone numbers."""
    return identity.identity_groups(scan_table(spark, data_dir, "crm_customers"))
