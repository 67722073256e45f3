"""Change data capture (CDC) feeds for the customer system, by version or modification time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_literal
from tillhouse.functions.names import pack_struct
from tillhouse.functions.rules import first_matching_rule
from tillhouse.operators.columns import union_branches
from tillhouse.operators.customers import dedupe_customers
from tillhouse.operators.history import Scd2Result
from tillhouse.operators.ordered import number_rows
from tillhouse.operators.routing import after_watermark

_CHANGE_METADATA_COLUMNS = ["change_version", "change_type", "committed_at"]
_FEED_ATTRIBUTES = ["customer_id", "first_name", "last_name", "email", "phone"]


def is_delete() -> Column:
    return F.col("change_type") == "D"


def get_versions_as_of(changes: DataFrame, *timestamps: datetime) -> list[int | None]:
    """Return the highest version committed as of each timestamp, or None if there is none."""
    version = F.col("change_version")
    committed_at = F.col("committed_at")
    max_versions = [
        F.max(F.when(committed_at <= timestamp_literal(ts), version))
        for ts in timestamps
    ]
    return list(changes.agg(*max_versions).first())


def get_net_changes(
    changes: DataFrame, after: int | None = None, through: int | None = None
) -> DataFrame:
    """Return each customer's latest change and change count for versions ``(after, through]``."""
    version = F.col("change_version")
    if after is not None:
        changes = changes.filter(version > after)
    if through is not None:
        changes = changes.filter(version <= through)
    return (
        changes.select("customer_id", "change_version", "change_type")
        .distinct()
        .groupBy("customer_id")
        .agg(
            F.max(version).alias("change_version"),
            F.max_by("change_type", version).alias("change_type"),
            F.count("*").alias("changes"),
        )
    )


def get_changes_between(
    changes: DataFrame,
    customers: DataFrame,
    after: int | None,
    through: int | None,
    attributes: Sequence[str] = (
        "first_name",
        "last_name",
        "email",
        "last_modified_date",
    ),
) -> DataFrame:
    """Join net changes to current customer attributes. Deletes are kept with null attributes."""
    current_customers = dedupe_customers(customers).select("customer_id", *attributes)
    feed = get_net_changes(changes, after, through).join(
        current_customers, "customer_id", "left"
    )
    return feed.withColumns(
        {name: F.when(~is_delete(), F.col(name)) for name in attributes}
    )


def get_change_outcomes(
    net_changes: DataFrame, source: DataFrame, scd2_result: Scd2Result
) -> DataFrame:
    """Return the outcome of the SCD2 merge from ``source`` for each customer in ``net_changes``."""
    change_flags = union_branches(
        net_changes.select("customer_id", is_delete().alias("deleted")),
        source.selectExpr("customer_id", "true AS has_source"),
        scd2_result.existing.select("customer_id", "just_closed", "is_current"),
        scd2_result.opened.selectExpr(
            "customer_id", "true AS just_opened", "is_current"
        ),
    )
    closed_count = F.count_if("just_closed")
    opened_count = F.count_if("just_opened")
    outcome_rules = {
        "deleted": F.max("deleted"),
        "no_source": F.count("has_source") == 0,
        "changed": closed_count > 0,
        "new": opened_count > 0,
    }
    return (
        change_flags.groupBy("customer_id")
        .agg(
            first_matching_rule(outcome_rules, "unchanged").alias("outcome"),
            closed_count.alias("rows_closed"),
            opened_count.alias("rows_opened"),
            F.count_if("is_current").alias("current_rows"),
            F.count("deleted").alias("_in_feed"),
        )
        .filter("_in_feed > 0")
        .drop("_in_feed")
    )


def fold_changes(changes: DataFrame) -> DataFrame:
    """Compact the feed to each customer's latest change and lowest ``first_version``.

    Can be reapplied to its own output. Deleted customers keep a tombstone row, so a late-arriving
    older update cannot restore them.
    """
    return (
        changes.groupBy("customer_id")
        .agg(
            F.max_by(pack_struct(_CHANGE_METADATA_COLUMNS), "change_version").alias(
                "_last"
            ),
            F.min("first_version").alias("first_version"),
        )
        .select("customer_id", "_last.*", "first_version")
        .select(
            "customer_id",
            *_CHANGE_METADATA_COLUMNS,
            is_delete().alias("is_deleted"),
            "first_version",
        )
    )


def modified_customers(customers: DataFrame, watermark: datetime | None) -> DataFrame:
    """Return records modified after ``watermark``, numbered oldest first in ``feed_position``."""
    columns = [*_FEED_ATTRIBUTES, "last_modified_date"]
    modified = after_watermark(customers, "last_modified_date", watermark).select(
        *columns
    )
    numbered = number_rows(
        modified, ["last_modified_date", *_FEED_ATTRIBUTES], "feed_position"
    )
    return numbered.select("feed_position", *columns)
