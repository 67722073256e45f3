"""Table statistics, computed exactly or estimated from bounded-size sketches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType, TimestampNTZType

from tillhouse.functions.names import quoted
from tillhouse.operators.columns import union_branches

# 2**14 HyperLogLog registers estimate a distinct count with a standard error of about 0.8%.
DISTINCT_SKETCH_BITS = 14

# The relative rank error of an approximate quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 5_000

# Tracking this many values keeps the top-k sketch's count error below 0.1% of all rows.
_FREQUENT_VALUES_TRACKED = 5_000


def _as_text(value: str, data_type: DataType) -> str:
    if isinstance(data_type, TimestampNTZType):
        return f"substring_index(CAST({value} AS STRING), '.', 1)"
    return f"CAST({value} AS STRING)"


def _one_row_per_column(
    df: DataFrame, stats_exprs: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    stats_df = df.selectExpr(f"array({', '.join(stats_exprs)}) AS reports")
    return stats_df.select(F.posexplode("reports")).select(
        F.lit(list(columns))[F.col("pos")].alias("column_name"), "col.*"
    )


def _distinct_counts(df: DataFrame) -> DataFrame:
    """Compute the exact ``distinct_count`` of each non-empty column.

    Multiple distinct counts in one aggregate would expand every row, at full width, per column.
    Unpivoting to narrow (column, value) pairs deduplicates the values before the shuffle.
    """
    count_dfs = []
    for data_type in dict.fromkeys(field.dataType for field in df.schema):
        columns = [field.name for field in df.schema if field.dataType == data_type]
        count_dfs.append(
            df.select(F.posexplode(F.array(*columns)).alias("pos", "value"))
            .groupBy("pos")
            .agg(F.count_distinct("value").alias("distinct_count"))
            .select(F.lit(columns)[F.col("pos")].alias("column_name"), "distinct_count")
        )
    return union_branches(*count_dfs)


def table_statistics(df: DataFrame) -> DataFrame:
    """Compute exact row, null and distinct counts and min/max values for every column."""
    fields = df.schema.fields
    stats_exprs = [
        f"""struct(
            count(*) AS row_count,
            count(*) - count({quoted(f.name)}) AS null_count,
            {_as_text(f"min({quoted(f.name)})", f.dataType)} AS min_value,
            {_as_text(f"max({quoted(f.name)})", f.dataType)} AS max_value)"""
        for f in fields
    ]
    return (
        _one_row_per_column(df, stats_exprs, df.columns)
        .join(_distinct_counts(df), "column_name", "left")
        .selectExpr(
            "column_name",
            "row_count",
            "null_count",
            "coalesce(distinct_count, 0) AS distinct_count",
            "min_value",
            "max_value",
        )
    )


def partition_statistics(df: DataFrame, partition_col: str) -> DataFrame:
    """Compute statistics per ``partition_value`` that :func:`combine_statistics` can merge.

    Storing them lets a load refresh table statistics incrementally from the changed partitions.
    """
    quoted_cols = list(map(quoted, df.columns))
    # Hash in a projection to use codegen; Spark interprets sketch arguments row by row.
    hash_exprs = [
        f"nvl2({name}, xxhash64({name}), NULL) AS _hash{i}"
        for i, name in enumerate(quoted_cols)
    ]
    stats_exprs = [
        F.expr(f"""struct(
                count(*) - count({name}) AS nulls, min({name}) AS least, max({name}) AS most,
                hll_sketch_agg(_hash{i}) AS sketch) AS {name}""")
        for i, name in enumerate(quoted_cols)
    ]
    by_partition = df.selectExpr("*", *hash_exprs).groupBy(
        F.col(partition_col).alias("partition_value")
    )
    return by_partition.agg(F.count("*").alias("row_count"), *stats_exprs)


def combine_statistics(partition_stats_df: DataFrame) -> DataFrame:
    """Merge partition statistics. Like :func:`table_statistics`, but estimates distinct counts."""
    fields = [
        f
        for f in partition_stats_df.schema.fields
        if isinstance(f.dataType, StructType)
    ]
    stats_exprs = []
    for field in fields:
        name = quoted(field.name)
        data_type = field.dataType["least"].dataType
        stats_exprs.append(f"""struct(
                coalesce(sum(row_count), 0) AS row_count,
                coalesce(sum({name}.nulls), 0) AS null_count,
                hll_sketch_estimate(hll_union_agg({name}.sketch)) AS distinct_estimate,
                {_as_text(f"min({name}.least)", data_type)} AS min_value,
                {_as_text(f"max({name}.most)", data_type)} AS max_value)""")
    return _one_row_per_column(
        partition_stats_df, stats_exprs, [field.name for field in fields]
    )


def estimate_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    measure_cols: Sequence[str],
    percentiles: Sequence[int],
) -> DataFrame:
    """Compute approximate percentiles, returning one row per group, ``measure`` and ``pct``."""
    quantiles_sql = ", ".join(f"{percentile / 100}D" for percentile in percentiles)
    stats_exprs = [
        F.struct(
            F.lit(name).alias("measure"),
            F.count(name).alias("value_count"),
            F.expr(
                f"percentile_approx({quoted(name)}, array({quantiles_sql}), {_QUANTILE_ACCURACY})"
            )
            .cast("array<decimal(18,2)>")
            .alias("estimates"),
        )
        for name in measure_cols
    ]
    return (
        df.groupBy(*group_cols)
        .agg(F.array(*stats_exprs).alias("reports"))
        .select(*group_cols, F.inline("reports"))
        .select(
            *group_cols,
            "measure",
            "value_count",
            F.posexplode("estimates").alias("pos", "estimate"),
        )
        .withColumn("pct", F.lit(list(percentiles))[F.col("pos")])
        .select(*group_cols, "measure", "pct", "value_count", "estimate")
    )


def frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Find values occurring in at least ``min_support`` of a column's non-null rows.

    Uses bounded memory, has no false negatives and reports no value below half of ``min_support``.
    """
    if not 0.004 <= min_support <= 1:
        raise ValueError("The sketch can only vouch for shares from 0.4% to 100%")
    top_k_dfs = []
    for name in columns:
        values_df = df.select(F.col(name).cast("string").alias("value")).filter(
            "value IS NOT NULL"
        )
        top_k_sql = f"approx_top_k(value, {int(2 / min_support)}, {_FREQUENT_VALUES_TRACKED}) AS top"
        top_k_dfs.append(
            values_df.selectExpr(top_k_sql, "count(*) AS total_rows").select(
                F.lit(name).alias("column_name"),
                F.inline("top").alias("key_value", "estimated_rows"),
                "total_rows",
            )
        )
    count_threshold = F.col("total_rows") * (min_support + min_support / 2) / 2
    return union_branches(*top_k_dfs).filter(F.col("estimated_rows") >= count_threshold)
