"""SCD Type 1 upserts, which overwrite dimension attributes and keep no history."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.names import pack_struct, quoted
from tillhouse.functions.rules import attributes_differ
from tillhouse.operators.columns import conform_to_schema
from tillhouse.operators.constraints import check_columns
from tillhouse.operators.dedupe import keep_first
from tillhouse.operators.keys import assign_surrogate_keys
from tillhouse.operators.lookups import enrich, new_members
from tillhouse.operators.routing import Split
from tillhouse.specs import Dimension


def split_master_records(
    updates: DataFrame, struct_col: str, dimension: Dimension
) -> Split:
    """Extract master records from ``struct_col`` and split them into complete and incomplete."""
    records = updates.filter(F.isnotnull(struct_col)).select(
        "update_id", "received_at", f"{struct_col}.*"
    )
    return check_columns(records, dimension.table, widths=False)


def latest_records(records: DataFrame, dimension: Dimension) -> DataFrame:
    """Return the latest master record for each business key."""
    latest = keep_first(records, [dimension.business_key], [F.desc("update_id")])
    return latest.drop("update_id", "received_at")


def is_current_row(dim: DataFrame) -> Column:
    """Return a predicate for current rows, which is always true for an unversioned dimension."""
    return F.col("is_current") if "is_current" in dim.columns else F.lit(True)


def scd1_overwrite(
    dim: DataFrame, source: DataFrame, dimension: Dimension
) -> DataFrame:
    """Overwrite dimension attributes from ``source``, which must have one row per business key.

    Matched rows keep their surrogate key and take every attribute in the source, including nulls.
    Expired rows and members absent from the source are not modified. ``change_kind`` marks each
    row as ``updated`` or ``unchanged``.
    """
    business_key = dimension.business_key
    attributes = [
        name for name in source.columns if name != business_key and name in dim.columns
    ]
    needs_update = (
        is_current_row(dim)
        & F.isnotnull("_new")
        & attributes_differ(attributes, "_new")
    )
    update_exprs = {
        name: F.expr(f"IF(_updated, _new.{quoted(name)}, {quoted(name)})")
        for name in attributes
    }
    return (
        enrich(
            dim,
            source.select(business_key, pack_struct(attributes).alias("_new")),
            business_key,
        )
        .withColumn("_updated", needs_update)
        .withColumns(
            {
                **update_exprs,
                "change_kind": F.expr("IF(_updated, 'updated', 'unchanged')"),
            }
        )
        .drop("_new", "_updated")
    )


def scd1_apply(
    dim: DataFrame, source: DataFrame, dimension: Dimension, run_ts: datetime
) -> DataFrame:
    """Upsert: apply :func:`scd1_overwrite` and add members with no current row as ``inserted``."""
    business_key = dimension.business_key
    new_rows = conform_to_schema(
        new_members(source, dim.filter(is_current_row(dim)), business_key),
        dimension.table,
        run_ts,
    )
    inserted = assign_surrogate_keys(
        new_rows, dim, dimension.surrogate_key, [business_key]
    )
    return scd1_overwrite(dim, source, dimension).unionByName(
        inserted.withColumn("change_kind", F.lit("inserted"))
    )
