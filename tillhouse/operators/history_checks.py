"""Validate, repair and query the version history of an SCD2 dimension."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import truncate_to_day, truncate_to_month
from tillhouse.functions.names import pack_struct
from tillhouse.functions.rules import all_matching_rules, attributes_differ
from tillhouse.operators.lookups import enrich
from tillhouse.operators.ordered import OrderedGroups
from tillhouse.session import broadcast_if_small, materialize
from tillhouse.specs import Dimension
from tillhouse.tables import CUSTOMER


class RepairResult(NamedTuple):
    """A repaired dimension and a mapping from each removed key to its ``surviving_key``."""

    dimension: DataFrame
    merged: DataFrame


def _versions_in_order(dim: DataFrame, dimension: Dimension) -> OrderedGroups:
    return OrderedGroups(
        dim, [dimension.business_key], ["start_date", dimension.surrogate_key]
    )


_FLAG_MISMATCH = "is_current = (end_date IS NOT NULL)"
_OVERLAP = "_reach.endless OR start_date < _reach.end_date"


def _with_neighbour_versions(dim: DataFrame, dimension: Dimension) -> DataFrame:
    """Add the ``_next`` version's key and ``_reach``, the latest end of any earlier version."""
    return _versions_in_order(dim, dimension).annotate(
        dim,
        following={"_next": F.col(dimension.surrogate_key)},
        greatest_before={
            "_reach": F.expr("struct(end_date IS NULL AS endless, end_date)")
        },
    )


def flag_invalid_versions(dim: DataFrame, dimension: Dimension) -> DataFrame:
    """Add ``is_broken``: ``is_current`` contradicts ``end_date`` or an earlier version overlaps."""
    is_broken_sql = f"({_FLAG_MISMATCH} OR {_OVERLAP}) IS TRUE AS is_broken"
    return _with_neighbour_versions(dim, dimension).select(
        *dim.columns, F.expr(is_broken_sql)
    )


def check_scd2(dim: DataFrame, dimension: Dimension) -> DataFrame:
    """Validate periods and current flags, returning one row per version and ``problem`` found."""
    business_key = dimension.business_key
    surrogate_key = dimension.surrogate_key
    periods_df = dim.select(
        surrogate_key, business_key, "start_date", "end_date", "is_current"
    )
    versions_df = _with_neighbour_versions(periods_df, dimension)
    invalid_counts_df = (
        dim.groupBy(business_key)
        .agg(F.count_if("is_current").alias("_current"))
        .filter("_current <> 1")
    )
    rules = {
        "empty_period": F.expr("end_date <= start_date"),
        "flag_mismatch": F.expr(_FLAG_MISMATCH),
        "overlap": F.expr(_OVERLAP),
        "gap": F.expr("start_date > _reach.end_date"),
        "several_current": F.expr("is_current AND _current > 1"),
        "no_current": F.expr("_next IS NULL AND _current = 0"),
    }
    violation = F.explode(F.split(F.nullif(all_matching_rules(rules), F.lit("")), ","))
    return enrich(versions_df, invalid_counts_df, business_key).select(
        surrogate_key, violation.alias("problem"), business_key
    )


def repair_history(dim: DataFrame, dimension: Dimension) -> RepairResult:
    """Merge consecutive duplicate versions into the earliest, and rebuild periods and flags.

    Afterwards every member has one current version and no gaps or overlaps between periods.
    """
    surrogate_key = dimension.surrogate_key
    tracked_cols = dimension.tracked
    groups = _versions_in_order(dim, dimension)
    lagged_df = groups.annotate(dim, previous={"_before": pack_struct(tracked_cols)})
    is_survivor = F.isnull("_before") | attributes_differ(tracked_cols, "_before")
    flagged_df = materialize(
        groups.annotate(
            lagged_df.withColumn("_survives", is_survivor).drop("_before"),
            previous={
                "surviving_key": F.when(F.col("_survives"), F.col(surrogate_key))
            },
        )
    )
    repaired_df = groups.annotate(
        flagged_df.filter("_survives"), following={"_next": F.col("start_date")}
    )
    repaired_df = repaired_df.withColumns(
        {"end_date": F.col("_next"), "is_current": F.isnull("_next")}
    )
    key_mapping_df = flagged_df.filter("NOT _survives").select(
        surrogate_key, "surviving_key"
    )
    return RepairResult(
        repaired_df.select(*dim.columns), broadcast_if_small(key_mapping_df)
    )


def remap_fact_keys(facts: DataFrame, key_mapping_df: DataFrame, key: str) -> DataFrame:
    """Replace foreign keys that reference merged versions with their surviving keys."""
    joined_df = enrich(facts, key_mapping_df, key)
    return joined_df.withColumn(key, F.coalesce("surviving_key", key)).drop(
        "surviving_key"
    )


def loyalty_tier_moves(dim_customer: DataFrame) -> DataFrame:
    """Count loyalty tier transitions per month, with the average days in the previous tier."""
    groups = _versions_in_order(dim_customer, CUSTOMER)
    versions_df = dim_customer.select(
        "customer_id", "customer_key", "start_date", "loyalty_tier"
    )
    tier_starts_df = groups.annotate(
        versions_df, previous={"_before": pack_struct(["loyalty_tier"])}
    ).filter(F.isnull("_before") | attributes_differ(["loyalty_tier"], "_before"))
    transitions_df = groups.annotate(
        tier_starts_df, previous={"_since": F.col("start_date")}
    )
    return (
        transitions_df.filter("_before IS NOT NULL")
        .groupBy(
            truncate_to_month("start_date").alias("move_month"),
            F.col("_before.loyalty_tier").alias("from_tier"),
            F.col("loyalty_tier").alias("to_tier"),
        )
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("customer_id").alias("customers"),
            F.avg(
                F.datediff(truncate_to_day("start_date"), truncate_to_day("_since"))
            ).alias("avg_days_in_tier"),
        )
    )
