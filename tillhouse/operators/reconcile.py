"""Reconcile two tables by row counts, checksums or a row-level diff.

Both sides are unioned and grouped once, which avoids a join and treats null keys as equal.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tillhouse.functions.money import zero_if_null
from tillhouse.functions.names import quoted
from tillhouse.functions.rules import first_matching_rule
from tillhouse.operators.lookups import enrich


def _union_sides(
    first_df: DataFrame, second_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    return (
        first_df.select(*columns)
        .withColumn("_first", F.lit(True))
        .unionByName(second_df.select(*columns).withColumn("_first", F.lit(False)))
    )


def _aggregate_per_side(
    grouped: GroupedData, value: Column, metric_name: str
) -> DataFrame:
    is_source = F.col("_first")
    return grouped.agg(
        F.count_if(is_source).alias("source_rows"),
        F.count_if(~is_source).alias("target_rows"),
        F.sum(F.when(is_source, value)).alias(f"source_{metric_name}"),
        F.sum(F.when(~is_source, value)).alias(f"target_{metric_name}"),
    )


def reconcile_counts(
    source_df: DataFrame,
    target_df: DataFrame,
    group_cols: Sequence[str],
    amount_col: str,
) -> DataFrame:
    """Compare row counts and total amounts per group, reporting the result in ``verdict``."""
    grouped = _union_sides(source_df, target_df, [*group_cols, amount_col]).groupBy(
        *group_cols
    )
    verdict_rules = {
        "source_only": F.expr("target_rows = 0"),
        "target_only": F.expr("source_rows = 0"),
        "count_differs": F.expr("source_rows <> target_rows"),
        "amount_differs": F.expr("source_amount <> target_amount"),
    }
    return (
        _aggregate_per_side(grouped, F.col(amount_col), "amount")
        .withColumns(
            {name: zero_if_null(name) for name in ("source_amount", "target_amount")}
        )
        .withColumn("verdict", first_matching_rule(verdict_rules, "match"))
    )


def row_checksum(columns: Sequence[str]) -> Column:
    """Return a numeric row checksum that can be reproduced in any database.

    The checksum is the first eight hex digits of the MD5 of the ``|``-delimited values, with nulls
    encoded as ``NULL``.
    """
    values_sql = ", ".join(
        f"coalesce(CAST({quoted(name)} AS STRING), 'NULL')" for name in columns
    )
    hex_prefix_sql = f"substring(md5(concat_ws('|', {values_sql})), 1, 8)"
    return F.expr(
        f"CAST(CAST(conv({hex_prefix_sql}, 16, 10) AS BIGINT) AS DECIMAL(28,0))"
    )


def reconcile_checksums(
    source_df: DataFrame,
    target_df: DataFrame,
    group_cols: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Compare row counts and summed checksums per group, setting ``is_match`` if both match."""
    grouped = _union_sides(source_df, target_df, [*group_cols, *columns]).groupBy(
        *group_cols
    )
    return _aggregate_per_side(grouped, row_checksum(columns), "checksum").withColumn(
        "is_match",
        F.expr("source_rows = target_rows AND source_checksum <=> target_checksum"),
    )


def diff_tables(old_df: DataFrame, new_df: DataFrame, key: str) -> DataFrame:
    """Return rows that occur more often on one ``side``, with the count difference as ``surplus``.

    ``in_both`` distinguishes changed rows, whose key is on both sides, from deletes and inserts.
    """
    columns = old_df.columns
    diff_df = (
        _union_sides(old_df, new_df, columns)
        .groupBy(*columns)
        .agg(F.sum(F.expr("IF(_first, 1, -1)")).alias("_excess"))
        .filter("_excess <> 0")
    )
    key_presence_df = (
        _union_sides(old_df, new_df, [key])
        .groupBy(key)
        .agg(F.expr("min(_first) < max(_first) AS _both"))
    )
    return enrich(diff_df, key_presence_df, key).select(
        F.expr("IF(_excess > 0, 'old', 'new') AS side"),
        *columns,
        F.expr("abs(_excess) AS surplus"),
        F.expr("_both IS TRUE AS in_both"),
    )
