"""Dimension loads. Each replaces its table atomically, so versions expire and open together.

Each load takes the existing dimension as an argument. This is normally the warehouse table, or
the dimension migrated from a legacy system on an initial load.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.calendar import Calendar, build_date_dim
from tillhouse.operators.constraints import require_unique
from tillhouse.operators.history import (
    Scd2Result,
    scd2_apply,
    scd2_apply_classified,
    scd2_replay,
    scd_classify,
)
from tillhouse.operators.lookups import new_members
from tillhouse.operators.pricing import effective_cost
from tillhouse.operators.routing import Split, conditional_split
from tillhouse.operators.upsert import (
    is_current_row,
    latest_records,
    split_master_records,
    scd1_apply,
    scd1_overwrite,
)
from tillhouse.session import materialize, run_concurrently
from tillhouse.sources.warehouse import StoredTable, Warehouse, format_batch_label
from tillhouse.specs import Dimension
from tillhouse.tables import (
    CUSTOMER,
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    DIM_STORE,
    PRODUCT,
    STORE,
)

# For the classified load: immutable attributes, and attributes tracked as SCD Type 2.
FIXED_ATTRIBUTES = ("email", "phone")
CHANGING_ATTRIBUTES = ("loyalty_tier", "segment", "address", "city", "state")


def load_calendar(warehouse: Warehouse, calendar: Calendar) -> DataFrame:
    """Insert the calendar dates that are missing from the date dimension."""
    table = warehouse.table(DIM_DATE)
    dates = build_date_dim(warehouse.spark, calendar)
    if not table.exists():
        return table.replace(dates).read()
    existing = table.read()
    missing = dates.join(existing, "date_key", "left_anti")
    return (
        existing
        if missing.isEmpty()
        else table.replace(existing.unionByName(missing)).read()
    )


def _apply_updates(
    table: StoredTable,
    dim: DataFrame,
    records: DataFrame,
    dimension: Dimension,
    run_ts: datetime,
) -> tuple[DataFrame, int | None]:
    """Apply records past the table's bookmark and return the updated dimension and new bookmark.

    Older records never overwrite a member, since other loads may have changed it in the meantime.
    An out-of-order record is still inserted if its member is not in the dimension.
    """
    last_applied_id = table.bookmark
    if last_applied_id is not None:
        is_unprocessed = F.col("update_id") > last_applied_id
        current = dim.filter(is_current_row(dim))
        late_inserts = new_members(
            records.filter(~is_unprocessed), current, dimension.business_key
        )
        records = records.filter(is_unprocessed).union(late_inserts)
    updated, (bookmark,) = run_concurrently(
        table.spark,
        lambda: scd1_apply(dim, latest_records(records, dimension), dimension, run_ts),
        records.agg(F.greatest(F.max("update_id"), F.lit(last_applied_id))).first,
    )
    return updated, bookmark


def load_stores(
    warehouse: Warehouse, dim: DataFrame, updates: DataFrame, run_ts: datetime
) -> DataFrame:
    """Upsert unprocessed, complete store records; return all stores with their ``change_kind``."""
    table = warehouse.table(DIM_STORE)

    def upsert(records: DataFrame) -> DataFrame:
        stores, bookmark = _apply_updates(table, dim, records, STORE, run_ts)
        stores = materialize(stores)
        table.replace(
            stores, lambda df: require_unique(df, "store_id", "store_key"), bookmark
        )
        return stores

    records = split_master_records(updates, "store_row", STORE)
    return warehouse.load_split(
        records, "store_records", format_batch_label(run_ts), upsert
    )


def load_products(
    warehouse: Warehouse, dim: DataFrame, updates: DataFrame, run_ts: datetime
) -> DataFrame:
    """Upsert each product from its latest unprocessed, complete record (SCD Type 1)."""
    table = warehouse.table(DIM_PRODUCT)

    def upsert(records: DataFrame) -> DataFrame:
        products, bookmark = _apply_updates(table, dim, records, PRODUCT, run_ts)
        return table.replace(products, bookmark=bookmark).read()

    records = split_master_records(updates, "product_row", PRODUCT)
    return warehouse.load_split(
        records, "product_records", format_batch_label(run_ts), upsert
    )


def load_supplier_costs(
    warehouse: Warehouse, dim: DataFrame, prices: DataFrame, run_ts: datetime
) -> DataFrame:
    """Set each current product's cost to the effective supplier price, if it is positive."""
    costs = effective_cost(prices, run_ts.date()).filter("unit_cost > 0")
    products = scd1_overwrite(dim, costs.select("product_id", "unit_cost"), PRODUCT)
    table = warehouse.table(DIM_PRODUCT)
    return table.replace(products, bookmark=table.bookmark).read()


def load_product_versions(
    warehouse: Warehouse, dim: DataFrame, updates: DataFrame, run_ts: datetime
) -> Scd2Result:
    """Load products as SCD Type 2, creating a version for each complete record with a change.

    The table's bookmark tracks the last applied update, so no update is applied twice.
    """
    table = warehouse.table(DIM_PRODUCT)

    def write_versions(records: DataFrame) -> Scd2Result:
        bookmark = table.bookmark
        unprocessed = (
            records
            if bookmark is None
            else records.filter(F.col("update_id") > bookmark)
        )
        result = scd2_replay(
            dim, unprocessed, PRODUCT, run_ts, ["received_at", "update_id"]
        )
        new_bookmark = unprocessed.agg(
            F.coalesce(F.max("update_id"), F.lit(bookmark))
        ).first()[0]
        table.replace(result.dimension, bookmark=new_bookmark)
        return result

    records = split_master_records(updates, "product_row", PRODUCT)
    return warehouse.load_split(
        records, "product_records", format_batch_label(run_ts), write_versions
    )


def load_customer_versions(
    warehouse: Warehouse,
    dim: DataFrame,
    customers: DataFrame,
    run_ts: datetime,
    null_safe: bool = True,
) -> Scd2Result:
    """Load new and changed customers as SCD Type 2. Expects one row per customer."""
    result = scd2_apply(dim, customers, CUSTOMER, run_ts, null_safe)
    warehouse.table(DIM_CUSTOMER).replace(result.dimension)
    return result


def classify_customers(dim: DataFrame, customers: DataFrame) -> DataFrame:
    """Return each customer's name, fixed and changing attributes, and change class."""
    incoming = customers.select(
        "customer_id", "full_name", *FIXED_ATTRIBUTES, *CHANGING_ATTRIBUTES
    )
    return scd_classify(dim, incoming, CUSTOMER, FIXED_ATTRIBUTES, CHANGING_ATTRIBUTES)


def load_classified_customers(
    warehouse: Warehouse, dim: DataFrame, customers: DataFrame, run_ts: datetime
) -> Scd2Result:
    """Load customers by change class. Fixed-attribute changes are quarantined, not applied."""

    def write_versions(classified: DataFrame) -> Scd2Result:
        result = scd2_apply_classified(dim, classified, CUSTOMER, run_ts)
        warehouse.table(DIM_CUSTOMER).replace(result.dimension)
        return result

    routes = conditional_split(
        materialize(classify_customers(dim, customers)),
        {"refused": F.col("change_class") == "fixed_changed"},
        default="allowed",
    )
    split = Split(
        routes["allowed"], routes["refused"].withColumnRenamed("change_class", "reason")
    )
    return warehouse.load_split(
        split, "fixed_attribute_changes", format_batch_label(run_ts), write_versions
    )
