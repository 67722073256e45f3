"""Skew-tolerant deduplication by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.names import ColumnOrName
from tillhouse.operators.skew import is_skewed


def latest_first_order(
    df: DataFrame, keys: Sequence[str], order_col: str
) -> list[Column]:
    """Return sort expressions that put the latest ``order_col`` first.

    Ties are broken by the remaining columns, descending with nulls last, so the first row per
    key is deterministic regardless of input order or partitioning.
    """
    tiebreakers = [
        name for name in df.columns if name != order_col and name not in keys
    ]
    return [F.desc(name) for name in (order_col, *tiebreakers)]


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row for each key according to ``order_by``.

    Spark applies a rank limit before and after the shuffle, so a hot key shuffles at most one row
    per input partition. Partitioning by a hash first lets both sorts compare numbers instead of
    IDs with a common prefix.
    """
    window = Window.partitionBy(F.xxhash64(*keys), *keys).orderBy(*order_by)
    return (
        df.withColumn("_rank", F.row_number().over(window))
        .filter("_rank = 1")
        .drop("_rank")
    )


def keep_latest(df: DataFrame, keys: Sequence[str], order_col: str) -> DataFrame:
    """Return the row with the latest ``order_col`` for each key."""
    return keep_first(df, keys, latest_first_order(df, keys, order_col))


def mark_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    flag_col: str,
    skewed: bool | None = None,
) -> DataFrame:
    """Keep all rows and set ``flag_col`` on exactly one per key, even among identical rows.

    For skewed data, rows are ranked within each input partition and only the top rows are then
    ranked across partitions, so no task processes an entire hot key. If ``skewed`` is None, skew
    is detected from the data first.
    """

    def is_first(*partition_cols: ColumnOrName) -> Column:
        return (
            F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by))
            == 1
        )

    if not (is_skewed(df, keys) if skewed is None else skewed):
        return df.withColumn(flag_col, is_first(*keys))
    salted_df = df.withColumn("_heat", F.spark_partition_id()).withColumn(
        flag_col, is_first(*keys, "_heat")
    )
    duplicate_salt = F.when(~F.col(flag_col), F.col("_heat"))
    return salted_df.withColumn(
        flag_col, F.col(flag_col) & is_first(*keys, duplicate_salt)
    ).drop("_heat")
