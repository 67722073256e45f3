"""Initialize a warehouse and import tables from a legacy one."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.calendar import Calendar
from tillhouse.operators.columns import conform_to_schema
from tillhouse.operators.increments import BEGINNING_OF_TIME
from tillhouse.operators.ordered import RangePartitioner
from tillhouse.plans.bookmarks import Watermarks
from tillhouse.plans.dimensions import load_calendar
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import StoredTable, Warehouse
from tillhouse.specs import TableSpec
from tillhouse.tables import (
    CORE_TABLES,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    DIM_STORE,
    FACT_SALES,
    UNKNOWN_KEY,
)

# Tables imported from a legacy warehouse.
LEGACY_TABLES = (DIM_STORE, DIM_PRODUCT, DIM_CUSTOMER, FACT_SALES)

_FILES_PER_PARTITION = 2


def init_warehouse(warehouse: Warehouse, drop_existing: bool = False) -> None:
    """Create missing core tables as empty tables. Truncate existing ones if ``drop_existing``."""
    tables = [warehouse.table(spec) for spec in CORE_TABLES]
    tables_to_init = [table for table in tables if drop_existing or not table.exists()]
    run_concurrently(warehouse.spark, *[table.truncate for table in tables_to_init])


def import_tables(
    warehouse: Warehouse, legacy_tables: Mapping[TableSpec, DataFrame]
) -> None:
    """Copy legacy rows unchanged, including keys, into target tables that are missing or empty."""
    tasks = [
        partial(_import_table, warehouse.table(spec), rows)
        for spec, rows in legacy_tables.items()
    ]
    run_concurrently(warehouse.spark, *tasks)


def _import_table(table: StoredTable, rows: DataFrame) -> None:
    if not table.exists() or table.read().isEmpty():
        layout = table.spec.layout
        partition_col = table.spec.partition_by
        if layout and not (
            partition_col and _is_clustered_by_partition(rows, partition_col)
        ):
            rows = RangePartitioner(rows, layout).arrange(rows)
        table.replace(rows)


def _is_clustered_by_partition(rows: DataFrame, partition_col: str) -> bool:
    """Check whether writing without a shuffle gives enough parallelism and few files per partition."""
    output_files = rows.select(
        F.spark_partition_id().alias("_task"), partition_col
    ).distinct()
    file_count, task_count, partition_count = output_files.agg(
        F.count("*"), F.count_distinct("_task"), F.count_distinct(partition_col)
    ).first()
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return (
        2 * task_count >= parallelism
        and file_count <= task_count + _FILES_PER_PARTITION * partition_count
    )


def add_unknown_customer(warehouse: Warehouse) -> None:
    """Add the unknown member, if missing, so guests and unmatched customers have a dimension row."""
    table = warehouse.table(DIM_CUSTOMER)
    if table.read().filter(F.col("customer_key") == UNKNOWN_KEY).isEmpty():
        unknown_member = warehouse.spark.range(1, numPartitions=1).selectExpr(
            f"{UNKNOWN_KEY} AS customer_key",
            "'(unknown)' AS customer_id",
            "'Unknown customer' AS full_name",
        )
        table.append(conform_to_schema(unknown_member, DIM_CUSTOMER, BEGINNING_OF_TIME))


def bootstrap(
    warehouse: Warehouse,
    legacy_tables: Mapping[TableSpec, DataFrame],
    run_ts: datetime,
    watermark: datetime | None = None,
    calendar: Calendar | None = None,
    drop_existing: bool = False,
) -> None:
    """Prepare a warehouse for its first nightly run. This operation is idempotent."""
    if drop_existing:
        init_warehouse(warehouse, drop_existing=True)
    run_concurrently(
        warehouse.spark,
        lambda: import_tables(warehouse, legacy_tables),
        lambda: load_calendar(warehouse, calendar or Calendar.for_run(run_ts)),
        lambda: Watermarks(warehouse).seed(watermark, run_ts),
    )
    add_unknown_customer(warehouse)
    init_warehouse(warehouse)
