"""Incremental customer jobs that use the source system's change tracking to avoid full reloads."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.changes import (
    get_change_outcomes,
    get_changes_between,
    is_delete,
    modified_customers,
    get_net_changes,
)
from tillhouse.operators.customers import loadable_customers
from tillhouse.operators.history import scd2_apply
from tillhouse.plans.bookmarks import Cursor
from tillhouse.session import materialize
from tillhouse.sources.warehouse import Warehouse
from tillhouse.specs import TableSpec
from tillhouse.tables import CUSTOMER, DIM_CUSTOMER

MODIFIED_CUSTOMERS = TableSpec("feeds", "modified_customers")
CUSTOMER_CHANGES = TableSpec("feeds", "customer_changes")


def publish_modified_customers(
    warehouse: Warehouse, customers: DataFrame, since: datetime | None
) -> DataFrame:
    """Write the records modified after ``since``, sorted oldest first across and within files."""
    return (
        warehouse.table(MODIFIED_CUSTOMERS)
        .replace(modified_customers(customers, since))
        .read()
    )


def synced_version(warehouse: Warehouse) -> Cursor:
    """Return the cursor for the last version published by :func:`publish_customer_changes`."""
    return Cursor(warehouse, "customer_changes_published")


def applied_version(warehouse: Warehouse) -> Cursor:
    """Return the cursor for the last version applied to the dimension by :func:`apply_changes`."""
    return Cursor(warehouse, "customer_changes_applied")


def publish_customer_changes(
    warehouse: Warehouse,
    changes: DataFrame,
    customers: DataFrame,
    after: int | None,
    through: int | None,
) -> DataFrame:
    """Write the net changes between two versions, then record ``through`` as the synced version.

    ``through=None`` means that no changes have been committed yet.
    """
    committed = changes.filter(F.lit(through is not None))
    table = warehouse.table(CUSTOMER_CHANGES)
    table.replace(get_changes_between(committed, customers, after, through))
    synced_version(warehouse).set(after if through is None else through)
    return table.read()


def apply_changes(
    warehouse: Warehouse,
    dim: DataFrame,
    changes: DataFrame,
    customers: DataFrame,
    run_ts: datetime,
) -> DataFrame:
    """Apply customer changes since the last call, including deletes, as SCD Type 2.

    Returns the outcome for each changed customer.
    """
    cursor = applied_version(warehouse)
    net_changes = materialize(get_net_changes(changes, after=cursor.get()))
    upsert_ids = net_changes.filter(~is_delete()).select("customer_id")
    source = materialize(loadable_customers(customers).join(upsert_ids, "customer_id"))
    result = scd2_apply(
        dim, source, CUSTOMER, run_ts, deleted=net_changes.filter(is_delete())
    )
    warehouse.table(DIM_CUSTOMER).replace(result.dimension)
    last_version = net_changes.agg(F.max("change_version")).first()[0]
    if last_version is not None:
        cursor.set(last_version)
    return get_change_outcomes(net_changes, source, result)
