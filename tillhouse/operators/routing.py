"""Time-based filters and conditional routing of rows to multiple outputs."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_literal
from tillhouse.functions.rules import Rules, first_matching_rule


class Split(NamedTuple):
    """Accepted and rejected rows. Each input row is in exactly one; rejects have a ``reason``."""

    accepted: DataFrame
    rejected: DataFrame


def after_watermark(
    df: DataFrame, column: str, watermark: datetime | None
) -> DataFrame:
    """Return rows strictly after ``watermark``, or all rows if there is no watermark yet."""
    return (
        df
        if watermark is None
        else df.filter(F.col(column) > timestamp_literal(watermark))
    )


def trailing_window(
    df: DataFrame, column: str, run_ts: datetime, days: int = 1
) -> DataFrame:
    """Return rows at most ``days`` older than ``run_ts``, including any dated after it."""
    return df.filter(F.col(column) >= timestamp_literal(run_ts - timedelta(days=days)))


def snapshot_for_day(df: DataFrame, column: str, snapshot_date: date) -> DataFrame:
    """Return the daily snapshot for ``snapshot_date``."""
    return df.filter(F.col(column) == F.lit(snapshot_date))


def conditional_split(
    df: DataFrame, routes: Rules, default: str
) -> dict[str, DataFrame]:
    """Assign each row to the first matching route, falling back to ``default``."""
    route = first_matching_rule(routes, default)
    return {name: df.filter(route == name) for name in (*routes, default)}


def with_reject_reason(df: DataFrame, rules: Rules) -> DataFrame:
    """Set ``reason`` to the first matching reject rule, or null, keeping any existing reason."""
    reason = first_matching_rule(rules)
    if "reason" in df.columns:
        reason = F.coalesce("reason", reason)
    return df.withColumn("reason", reason)


def split_by_reason(df: DataFrame) -> Split:
    """Split rows into accepted (null ``reason``) and rejected (non-null ``reason``)."""
    return Split(
        df.filter("reason IS NULL").drop("reason"), df.filter("reason IS NOT NULL")
    )
