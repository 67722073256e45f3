"""Load Type 2 slowly changing dimensions (SCD2), which keep every version of a member.

A version is valid from ``start_date`` (inclusive) to ``end_date`` (exclusive, null while open).
Loads tolerate inconsistent history in which a member has multiple current versions or none.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_literal
from tillhouse.functions.names import pack_struct
from tillhouse.functions.rules import (
    all_matching_rules,
    attributes_differ,
    first_matching_rule,
)
from tillhouse.operators.columns import conform_to_schema, union_branches
from tillhouse.operators.dedupe import keep_first
from tillhouse.operators.keys import assign_surrogate_keys
from tillhouse.operators.lookups import enrich, mark_matched, new_members
from tillhouse.operators.ordered import OrderedGroups
from tillhouse.session import materialize
from tillhouse.specs import Dimension


class Scd2Result(NamedTuple):
    """The result of an SCD2 load.

    Attributes:
        existing: all pre-existing rows after the load; ``just_closed`` flags those it closed.
        opened: the versions inserted by the load.
    """

    existing: DataFrame
    opened: DataFrame

    @property
    def closed(self) -> DataFrame:
        return self.existing.filter("just_closed").drop("just_closed")

    @property
    def dimension(self) -> DataFrame:
        return self._with_opened(self.existing.drop("just_closed"))

    @property
    def touched(self) -> DataFrame:
        return self._with_opened(self.closed)

    def _with_opened(self, df: DataFrame) -> DataFrame:
        return df.unionByName(self.opened.select(*df.columns))


def _close_versions(
    df: DataFrame, dimension: Dimension, condition: Column, end_ts: Column
) -> DataFrame:
    just_closed = F.col("just_closed")
    timestamp_cols = filter(None, ("end_date", dimension.modified_column))
    updates = {
        name: F.when(just_closed, end_ts).otherwise(F.col(name))
        for name in timestamp_cols
    }
    return (
        df.withColumn("just_closed", F.col("is_current") & condition)
        .withColumns({**updates, "is_current": F.col("is_current") & ~just_closed})
        .select(*dimension.table.columns, "just_closed")
    )


def _open(
    df: DataFrame, dim: DataFrame, dimension: Dimension, run_ts: datetime
) -> DataFrame:
    versions_df = conform_to_schema(df, dimension.table, run_ts)
    return assign_surrogate_keys(
        versions_df, dim, dimension.surrogate_key, [dimension.business_key]
    )


def _with_current_version(
    df: DataFrame, dim: DataFrame, dimension: Dimension, attributes: Sequence[str]
) -> DataFrame:
    """Add ``_current``: the surrogate key and attributes of the current version, or null."""
    business_key = dimension.business_key
    surrogate_key = dimension.surrogate_key
    current_df = keep_first(
        dim.filter("is_current"), [business_key], [F.desc(surrogate_key)]
    )
    version = pack_struct([surrogate_key, *attributes]).alias("_current")
    return enrich(df, current_df.select(business_key, version), business_key)


def _flag_outdated_versions(
    dim: DataFrame,
    source: DataFrame,
    dimension: Dimension,
    null_safe: bool,
    deleted: DataFrame | None = None,
) -> DataFrame:
    """Return current versions, flagged ``_outdated`` if changed in the source or deleted."""
    business_key = dimension.business_key
    incoming_df = source.select(
        business_key,
        pack_struct(dimension.tracked).alias("_new"),
        F.expr("false _deleted"),
    )
    if deleted is not None:
        incoming_df = union_branches(
            incoming_df, deleted.select(business_key, F.lit(True).alias("_deleted"))
        )
    has_changed = F.lit(False)
    for name in dimension.tracked:
        normalize = dimension.compared_as.get(name, F.col)
        old = normalize(name)
        new = normalize(f"_new.{name}")
        has_changed |= ~old.eqNullSafe(new) if null_safe else old != new
    is_outdated = (F.col("_deleted") | F.isnotnull("_new") & has_changed).eqNullSafe(
        True
    )
    joined_df = enrich(dim.filter("is_current"), incoming_df, business_key)
    return joined_df.withColumn("_outdated", is_outdated).drop("_new", "_deleted")


def scd2_expire(
    dim: DataFrame,
    source: DataFrame,
    dimension: Dimension,
    run_ts: datetime,
    null_safe: bool = True,
    deleted: DataFrame | None = None,
) -> DataFrame:
    """Expire each current version that differs from its source row or is listed in ``deleted``.

    Only current versions are joined to the source, and only once. Already expired versions pass
    through without a shuffle.
    """
    flagged_df = materialize(
        _flag_outdated_versions(dim, source, dimension, null_safe, deleted)
    )
    expired_df = dim.filter("is_current IS NOT TRUE").select(*dimension.table.columns)
    updated_df = _close_versions(
        flagged_df, dimension, F.col("_outdated"), timestamp_literal(run_ts)
    )
    return updated_df.unionByName(expired_df.withColumn("just_closed", F.lit(False)))


def changed_members(
    dim: DataFrame, source: DataFrame, dimension: Dimension, null_safe: bool = True
) -> DataFrame:
    """Return current versions that differ from their source row and would be expired by a load."""
    return (
        _flag_outdated_versions(dim, source, dimension, null_safe)
        .filter("_outdated")
        .drop("_outdated")
    )


def scd2_apply(
    dim: DataFrame,
    source: DataFrame,
    dimension: Dimension,
    run_ts: datetime,
    null_safe: bool = True,
    deleted: DataFrame | None = None,
    keys_above: DataFrame | None = None,
) -> Scd2Result:
    """Merge ``source``, which must have one row per business key, into an SCD2 dimension.

    Changed versions are expired, then a version is inserted for each source member without a
    current one, whether changed, reactivated or new. Members absent from the source are left
    unchanged. The merge is idempotent.

    Args:
        null_safe: if False, changes to or from null are ignored.
        deleted: members to expire without a new version; must be unique and not in ``source``.
        keys_above: the full dimension, for surrogate key assignment when ``dim`` is only the
            subset affected by the load.
    """
    existing_df = scd2_expire(dim, source, dimension, run_ts, null_safe, deleted)
    inserts_df = new_members(
        source, existing_df.filter("is_current"), dimension.business_key
    )
    full_dim_df = dim if keys_above is None else keys_above
    return Scd2Result(
        existing_df, _open(materialize(inserts_df), full_dim_df, dimension, run_ts)
    )


def scd2_replay(
    dim: DataFrame,
    updates: DataFrame,
    dimension: Dimension,
    run_ts: datetime,
    order_by: Sequence[str],
    keys_above: DataFrame | None = None,
) -> Scd2Result:
    """Apply any number of updates per member, each at its own effective time.

    ``order_by`` must start with the effective time column and be unique within a member. An update
    creates a version if it differs from the previous update or, for the first update, from the
    current version. Inserted rows keep the ``order_by`` columns. If ``dim`` is only the subset
    affected by the updates, pass the full dimension as ``keys_above``.
    """
    business_key = dimension.business_key
    tracked_cols = dimension.tracked
    effective_ts = F.col(order_by[0])
    groups = OrderedGroups(updates, [business_key], order_by)
    lagged_df = groups.annotate(
        _with_current_version(updates, dim, dimension, tracked_cols),
        previous={"_before": pack_struct(tracked_cols)},
    ).withColumn(
        "_before",
        F.coalesce("_before", F.col("_current").dropFields(dimension.surrogate_key)),
    )
    changes_df = lagged_df.filter(
        F.isnull("_before") | attributes_differ(tracked_cols, "_before")
    )
    periods_df = groups.annotate(
        changes_df.drop("_before", "_current"), following={"end_date": effective_ts}
    )
    versions_df = periods_df.withColumns(
        {"start_date": effective_ts, "is_current": F.isnull("end_date")}
    )
    inserts_df = assign_surrogate_keys(
        conform_to_schema(versions_df, dimension.table, run_ts, keep=order_by),
        dim if keys_above is None else keys_above,
        dimension.surrogate_key,
        [business_key, *order_by],
    )
    first_starts_df = inserts_df.groupBy(business_key).agg(
        F.min("start_date").alias("_superseded")
    )
    joined_df = enrich(dim, first_starts_df, business_key)
    superseded_at = F.col("_superseded")
    return Scd2Result(
        _close_versions(joined_df, dimension, superseded_at.isNotNull(), superseded_at),
        inserts_df,
    )


def scd_classify(
    dim: DataFrame,
    source: DataFrame,
    dimension: Dimension,
    fixed_cols: Sequence[str],
    changing_cols: Sequence[str],
) -> DataFrame:
    """Classify each source row by comparing it with its member's current version.

    Adds that version's surrogate key, ``changed_columns`` and a ``change_class``. In order of
    precedence, the classes are ``new``, ``fixed_changed``, ``changing_changed`` and ``unchanged``.
    """
    surrogate_key = dimension.surrogate_key
    class_rules = {
        "new": F.isnull("_current"),
        "fixed_changed": attributes_differ(fixed_cols, "_current"),
        "changing_changed": attributes_differ(changing_cols, "_current"),
    }
    column_diffs = {
        name: attributes_differ([name], "_current")
        for name in (*fixed_cols, *changing_cols)
    }
    return (
        _with_current_version(source, dim, dimension, [*fixed_cols, *changing_cols])
        .withColumns(
            {
                surrogate_key: F.col("_current")[surrogate_key],
                "change_class": first_matching_rule(class_rules, "unchanged"),
                "changed_columns": F.when(
                    F.isnotnull("_current"), all_matching_rules(column_diffs)
                ),
            }
        )
        .drop("_current")
    )


def expire_by_key(
    dim: DataFrame, keys: DataFrame, dimension: Dimension, run_ts: datetime
) -> DataFrame:
    """Expire the current versions whose surrogate keys are in ``keys``.

    Only the end date and the current flag are updated; the modified date is preserved.
    """
    flagged_df = mark_matched(dim, keys, dimension.surrogate_key, "_listed")
    return _close_versions(
        flagged_df,
        replace(dimension, modified_column=None),
        F.col("_listed"),
        timestamp_literal(run_ts),
    )


def scd2_apply_classified(
    dim: DataFrame, classified_df: DataFrame, dimension: Dimension, run_ts: datetime
) -> Scd2Result:
    """Apply the changing-attribute updates and new members identified by :func:`scd_classify`.

    Rows that change a fixed attribute are skipped entirely.
    """
    changed_df = classified_df.filter("change_class = 'changing_changed'")
    inserts_df = classified_df.filter("change_class IN ('new', 'changing_changed')")
    return Scd2Result(
        expire_by_key(dim, changed_df, dimension, run_ts),
        _open(inserts_df, dim, dimension, run_ts),
    )


def last_end_date(dim: DataFrame, dimension: Dimension) -> DataFrame:
    """Return each member's latest end date as ``last_end``, with a ``has_current`` flag."""
    return dim.groupBy(dimension.business_key).agg(
        F.max("end_date").alias("last_end"), F.max("is_current").alias("has_current")
    )


def latest_expired(
    members: DataFrame, dim: DataFrame, dimension: Dimension
) -> DataFrame:
    """Return the most recently expired versions of the given members, including ties."""
    business_key = dimension.business_key
    keys_df = members.select(business_key).distinct()
    end_dates_df = last_end_date(dim, dimension).join(
        keys_df, business_key, "left_semi"
    )
    expired_df = enrich(dim.filter("NOT is_current"), end_dates_df, business_key)
    return expired_df.filter("end_date = last_end").drop("last_end")
