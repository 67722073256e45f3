"""Queries that load, validate, repair and report on the SCD Type 2 customer dimension."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators import history_checks
from tillhouse.operators.columns import union_branches
from tillhouse.operators.customers import active_customers, loadable_customers
from tillhouse.operators.history import changed_members, latest_expired
from tillhouse.plans import dimensions, feeds
from tillhouse.plans.maintenance import repair_customers
from tillhouse.queries.common import RUN_TS, create_empty_warehouse
from tillhouse.session import materialize
from tillhouse.sources.landing import scan_table, scan_tables
from tillhouse.tables import CUSTOMER, DIM_CUSTOMER


def _read_dimension_and_source(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    customers = scan_table(spark, data_dir, "crm_customers")
    return scan_table(spark, data_dir, "dim_customer"), loadable_customers(customers)


def load_customer_history(
    spark: SparkSession,
    data_dir: str,
    run_ts: datetime = RUN_TS,
    null_safe: bool = True,
) -> DataFrame:
    """Expire changed versions, insert new ones and return the full customer dimension.

    If ``null_safe`` is false, a change to or from null does not create a new version.
    """
    warehouse = create_empty_warehouse(spark)
    dim, source = _read_dimension_and_source(spark, data_dir)
    dimensions.load_customer_versions(
        warehouse, dim, materialize(source), run_ts, null_safe
    )
    return warehouse.read(DIM_CUSTOMER)


def changes_hidden_by_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current versions whose changes are detected only by a null-safe comparison."""
    dim, source = _read_dimension_and_source(spark, data_dir)
    detected = changed_members(dim, source, CUSTOMER, null_safe=False)
    missed = changed_members(dim, source, CUSTOMER).join(
        detected, "customer_key", "left_anti"
    )
    return missed.select("customer_key", "customer_id", "start_date")


def classify_customer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change class and changed columns for each incoming customer."""
    classified = dimensions.classify_customers(
        *_read_dimension_and_source(spark, data_dir)
    )
    return classified.select(
        "customer_id", "customer_key", "change_class", "changed_columns"
    )


def load_customer_history_classified(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Return the versions expired and inserted by a load that rejects email and phone changes."""
    dim, source = _read_dimension_and_source(spark, data_dir)
    revision = dimensions.load_classified_customers(
        create_empty_warehouse(spark), dim, source, run_ts
    )
    other_fields = DIM_CUSTOMER.schema_without(
        "customer_id", "record_created_date", "record_modified_date"
    )
    change_kind_expr = "IF(is_current, 'inserted', 'expired') AS change_kind"
    return revision.touched.selectExpr(
        "customer_id", change_kind_expr, *other_fields.names
    )


def apply_customer_changes(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Update history only for customers in the change feed and return the outcome for each."""
    tables = ("dim_customer", "crm_changes", "crm_customers")
    dim, changes, customers = scan_tables(spark, data_dir, *tables)
    return feeds.apply_changes(
        create_empty_warehouse(spark), dim, changes, customers, run_ts
    )


def latest_expired_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently expired versions of each active customer."""
    active = active_customers(scan_table(spark, data_dir, "crm_customers"))
    return latest_expired(
        active, scan_table(spark, data_dir, "dim_customer"), CUSTOMER
    ).select(
        "customer_key",
        "customer_id",
        "start_date",
        "end_date",
        "loyalty_tier",
        "segment",
        "has_current",
    )


def check_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlaps, gaps, empty periods and incorrect current flags in the customer dimension."""
    return history_checks.check_scd2(
        scan_table(spark, data_dir, "dim_customer"), CUSTOMER
    )


def repair_customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge redundant customer versions; return surviving versions with merged-row and fact counts."""
    dim, facts = scan_tables(spark, data_dir, "dim_customer", "fact_sales")
    repair = repair_customers(create_empty_warehouse(spark), dim, facts)
    remapped_facts = history_checks.remap_fact_keys(
        facts, repair.merged, "customer_key"
    )
    key_references = union_branches(
        repair.merged.selectExpr("surviving_key AS customer_key", "true AS is_version"),
        remapped_facts.selectExpr("customer_key", "true AS is_fact"),
    )
    counts = key_references.groupBy("customer_key").agg(
        F.count("is_version").alias("merged_rows"), F.count("is_fact").alias("facts")
    )
    surviving_versions = repair.dimension.select(
        "customer_key", "customer_id", "start_date", "end_date", "is_current"
    )
    return surviving_versions.join(counts, "customer_key", "left").fillna(
        0, ["merged_rows", "facts"]
    )


def loyalty_tier_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly loyalty tier transitions, with the average days spent in the previous tier."""
    return history_checks.loyalty_tier_moves(
        scan_table(spark, data_dir, "dim_customer")
    )
