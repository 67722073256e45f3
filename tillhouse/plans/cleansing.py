"""Data quality jobs that run between staging and the star schema."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.names import ColumnOrName
from tillhouse.operators.columns import union_branches
from tillhouse.operators.constraints import orphan_facts, orphan_summary
from tillhouse.operators.customers import (
    cleanse_customer_records,
    cleansing_rules,
    screen_customers,
)
from tillhouse.operators.lookups import Dimensions
from tillhouse.operators.orders import latest_orders, validate_orders
from tillhouse.operators.quality import (
    QualityCheck,
    build_sales_check,
    known_members,
    mark_invalid,
    normalize_rejects,
)
from tillhouse.operators.routing import Split, split_by_reason
from tillhouse.plans.audit import record_issues
from tillhouse.session import materialize, run_concurrently
from tillhouse.sources.flat_files import read_rejects, write_rejects
from tillhouse.sources.warehouse import Warehouse, format_batch_label
from tillhouse.specs import TableSpec

CLEANSED_CUSTOMERS = TableSpec("staging", "cleansed_customers")
SURVIVING_CUSTOMERS = TableSpec("staging", "surviving_customers")
CUSTOMER_ID_MAP = TableSpec("staging", "customer_id_map")
VALID_ORDERS = TableSpec("staging", "valid_orders", partition_by="batch")
FLAGGED_SALES = TableSpec("staging", "marked_sales")


def load_cleansed_customers(
    warehouse: Warehouse,
    records: DataFrame,
    run_ts: datetime,
    validate: Callable[[DataFrame], DataFrame] = screen_customers,
) -> DataFrame:
    """Write one cleansed row per active customer, quarantine the other rows and log the issues."""
    validated = materialize(validate(records))
    accepted, rejected = split_by_reason(validated)
    quality_check = QualityCheck(cleanse_customer_records(validated), cleansing_rules())
    table = warehouse.table(CLEANSED_CUSTOMERS)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.load_split(
            Split(cleanse_customer_records(accepted), rejected),
            table.spec.name,
            format_batch_label(run_ts),
            table.replace,
        ),
        lambda: record_issues(warehouse, {"crm_customers": quality_check}, run_ts),
    )
    return table.read()


def merge_customers(
    warehouse: Warehouse, matched: DataFrame, *extra_cols: str
) -> DataFrame:
    """Write the surviving customers and the customer-to-survivor ID map, and return the map."""
    matched = materialize(matched)
    survivors = matched.filter("customer_id = survivor_id").drop("survivor_id")
    mapping = matched.select("customer_id", *extra_cols, "survivor_id", "group_size")
    id_map = warehouse.table(CUSTOMER_ID_MAP)
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.table(SURVIVING_CUSTOMERS).replace(survivors),
        lambda: id_map.replace(mapping),
    )
    return id_map.read()


def load_valid_orders(
    warehouse: Warehouse, orders: DataFrame, customers: DataFrame, run_ts: datetime
) -> DataFrame:
    """Write a run's valid orders and quarantine the rest; return all with their ``reason``."""
    validated = materialize(validate_orders(orders, customers))
    batch = format_batch_label(run_ts)
    write_partition = partial(
        warehouse.table(VALID_ORDERS).replace_partition, value=batch
    )
    warehouse.load_split(split_by_reason(validated), "orders", batch, write_partition)
    return validated


def current_orders(warehouse: Warehouse) -> DataFrame:
    """Return the latest version of each order across all runs, if that version is valid."""
    order_versions = union_branches(
        warehouse.read(VALID_ORDERS), warehouse.quarantine("orders").read()
    )
    return split_by_reason(latest_orders(order_versions)).accepted.drop("batch")


def load_flagged_sales(
    warehouse: Warehouse, sales: DataFrame, dims: Dimensions
) -> DataFrame:
    """Write every staged sale with the list of rules it violates."""
    flagged = mark_invalid(build_sales_check(sales, known_members(dims)))
    return warehouse.table(FLAGGED_SALES).replace(flagged).read()


def write_error_files(
    warehouse: Warehouse,
    rejects: Mapping[str, tuple[DataFrame, ColumnOrName]],
    run_date: date,
    gzip_threshold: int | None = None,
) -> DataFrame:
    """Write a day's rejected rows from all sources in a common format and read them back.

    The files are gzipped if the row count exceeds ``gzip_threshold``.
    """
    errors = normalize_rejects(rejects)
    folder = warehouse.error_folder("rows")
    use_gzip = gzip_threshold is not None and errors.count() > gzip_threshold
    write_rejects(errors, folder, run_date, by=["source_table"], gzip=use_gzip)
    return read_rejects(warehouse.spark, folder, run_date, errors.schema)


def audit_foreign_keys(
    warehouse: Warehouse,
    table_name: str,
    facts: DataFrame,
    dims: Dimensions,
    amount_col: str,
    run_ts: datetime,
) -> DataFrame:
    """Copy facts with no matching dimension row to quarantine and summarize them by foreign key."""
    dims_by_key = dims.by_key(facts)
    quarantine = warehouse.quarantine(f"{table_name}_orphans")
    orphans, fact_count = run_concurrently(
        warehouse.spark,
        lambda: quarantine.replace_partition(
            orphan_facts(facts, dims_by_key), format_batch_label(run_ts)
        ),
        facts.count,
    )
    summary = orphan_summary(orphans, list(dims_by_key), amount_col)
    checked_rows = F.lit(fact_count).cast("long").alias("checked_rows")
    return summary.select("key_column", checked_rows, *summary.columns[1:])
