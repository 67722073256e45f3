"""Load strategies and file layout maintenance for the sales fact table."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.money import totals
from tillhouse.operators.columns import union_branches
from tillhouse.operators.sales import key_new_transactions
from tillhouse.plans import sales_facts
from tillhouse.plans.maintenance import ROWS_PER_FILE, compact, repair_facts
from tillhouse.queries.common import (
    RUN_TS,
    read_landed_dimensions,
    create_empty_warehouse,
    create_seeded_warehouse,
)
from tillhouse.sources.landing import scan_table, scan_tables
from tillhouse.tables import FACT_SALES, UNKNOWN_KEY


def transform_sales_facts(
    spark: SparkSession,
    data_dir: str,
    run_ts: datetime = RUN_TS,
    fail_on_miss: bool = False,
) -> DataFrame:
    """Build facts for the last 24 hours of staged sales, deriving net revenue from the discount."""
    staged = scan_table(spark, data_dir, "pos_sales")
    dims = read_landed_dimensions(spark, data_dir, run_ts)
    facts = sales_facts.load_recent_sales(
        create_empty_warehouse(spark), staged, dims, run_ts, fail_on_miss
    )
    projected = facts.drop(
        "transaction_id", "sales_key", "cost", "gross_profit", "load_date"
    )
    return facts.select("transaction_id", *projected.columns)


def merge_sales_facts(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Insert valid staged sales not yet in the fact table and return the inserted facts."""
    staged = scan_table(spark, data_dir, "pos_sales")
    dims = read_landed_dimensions(spark, data_dir, run_ts)
    warehouse = create_seeded_warehouse(spark, data_dir, FACT_SALES)
    facts = sales_facts.merge_sales(warehouse, staged, dims, run_ts)
    return facts.select("transaction_id", *facts.drop("transaction_id").columns)


def sales_load_rejects(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Return every staged row rejected by the incremental load, with its rejection reason."""
    staged, facts = scan_tables(spark, data_dir, "pos_sales", "fact_sales")
    dims = read_landed_dimensions(spark, data_dir, run_ts)
    rejects = sales_facts.export_merge_rejects(
        create_empty_warehouse(spark), staged, facts, dims, run_ts
    )
    return rejects.drop("source_system")


def reload_sales_facts(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Fully reload the fact table from staging and return totals by day and store."""
    staged = scan_table(spark, data_dir, "pos_sales")
    dims = read_landed_dimensions(spark, data_dir, run_ts)
    warehouse = create_seeded_warehouse(spark, data_dir, FACT_SALES)
    sales_facts.reload_sales(warehouse, staged, dims, run_ts)
    return (
        warehouse.read(FACT_SALES)
        .groupBy("date_key", "store_key")
        .agg(
            F.count("*").alias("facts"),
            F.count_if(F.col("customer_key") == UNKNOWN_KEY).alias(
                "unknown_customer_facts"
            ),
            F.sum("quantity").alias("quantity"),
            *totals("revenue", "cost", "net_revenue"),
        )
    )


def replace_sales_partitions(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Overwrite the days in staging and return daily totals with row counts before and after."""
    staged = scan_table(spark, data_dir, "pos_sales")
    dims = read_landed_dimensions(spark, data_dir, run_ts)
    warehouse = create_seeded_warehouse(spark, data_dir, FACT_SALES)
    restated = sales_facts.restate_sales_days(warehouse, staged, dims, run_ts)
    combined = union_branches(
        warehouse.read(FACT_SALES),
        restated.selectExpr("date_key", "true AS in_batch"),
        scan_table(spark, data_dir, "fact_sales").selectExpr(
            "date_key", "true AS is_old"
        ),
    )
    return combined.groupBy("date_key").agg(
        (F.count("in_batch") > 0).alias("restated"),
        F.count("is_old").alias("old_facts"),
        F.count("sales_key").alias("facts"),
        F.sum("quantity").alias("quantity"),
        *totals("net_revenue"),
    )


def cluster_sales_facts(
    spark: SparkSession, data_dir: str, fragmentation_factor: int = 4
) -> DataFrame:
    """Compact a fact table with many small files and return totals by day and store.

    The table is seeded with ``fragmentation_factor`` unsorted files per target file.
    """
    facts = scan_table(spark, data_dir, "fact_sales")
    warehouse = create_empty_warehouse(spark)
    unsorted_spec = replace(FACT_SALES, partition_by=None, sort_by=())
    num_files = fragmentation_factor * max(
        spark.sparkContext.defaultParallelism, facts.count() // ROWS_PER_FILE
    )
    warehouse.table(unsorted_spec).replace(facts.repartition(num_files, "sales_key"))
    return (
        compact(
            warehouse.table(replace(unsorted_spec, sort_by=tuple(FACT_SALES.layout)))
        )
        .groupBy("date_key", "store_key")
        .agg(
            F.count("*").alias("facts"),
            F.count_distinct("product_key").alias("products"),
            F.min("sales_key").alias("min_sales_key"),
            F.max("sales_key").alias("max_sales_key"),
            *totals("net_revenue"),
        )
    )


def assign_sales_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive surrogate keys to staged transactions not yet in the fact table."""
    staged, facts = scan_tables(spark, data_dir, "pos_sales", "fact_sales")
    return key_new_transactions(staged, facts)


def repair_sales_facts(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Deduplicate facts, backfill missing costs and correct date keys; return the affected rows."""
    facts = scan_table(spark, data_dir, "fact_sales")
    dims = read_landed_dimensions(spark, data_dir, run_ts)
    repaired = repair_facts(create_empty_warehouse(spark), facts, dims, run_ts)
    return repaired.selectExpr(
        "sales_key",
        "transaction_id",
        "coalesce(reason, repairs) AS faults",
        "date_key",
        "cost",
        "gross_profit",
    ).filter("faults <> ''")
