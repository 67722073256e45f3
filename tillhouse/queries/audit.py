"""The audit trail of extracts and load steps."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.executions import run_history
from tillhouse.operators.increments import (
    extract_history,
    extract_trend,
    last_extract_times,
)
from tillhouse.plans.audit import import_executions, rebuild_extract_log
from tillhouse.queries.common import RUN_TS, create_empty_warehouse
from tillhouse.sources.landing import scan_table, scan_tables


def log_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log each sales and stock extract's row count, high-water mark and previous row count."""
    sales, stock = scan_tables(spark, data_dir, "pos_sales", "stock_levels")
    return extract_trend(
        rebuild_extract_log(create_empty_warehouse(spark), sales, stock)
    )


def log_package_executions(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Log each started execution of a load step, with the outcome from its latest end event."""
    events = scan_table(spark, data_dir, "package_events")
    executions = import_executions(create_empty_warehouse(spark), events, run_ts)
    key_columns = ["package_name", "start_time"]
    return executions.select(
        *key_columns, *executions.drop(*key_columns, "batch_id").columns
    )


def package_run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize outcomes, row counts, durations and unusually slow runs per load step and month."""
    return run_history(scan_table(spark, data_dir, "package_events"))


def source_freshness(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Return each source system's last extract time and number of missed nightly extracts."""
    sales, stock = scan_tables(spark, data_dir, "pos_sales", "stock_levels")
    return last_extract_times(extract_history(sales, stock), run_ts)
