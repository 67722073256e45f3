"""Global prefix sums without a single-partition window."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.skew import range_partition
from tillhouse.session import materialize


def with_prefix_sums(
    df: DataFrame, order_columns: Sequence[str], measures: Mapping[str, Column]
) -> tuple[DataFrame, dict[str, int]]:
    """Add an exclusive prefix sum column for each named measure. Also return the grand totals.

    Rows are range-partitioned by ``order_columns``. Only the partition totals are collected; their
    cumulative sums are the offsets added to each partition's local running total.
    """
    partitioned = materialize(
        range_partition(df, order_columns).withColumn("_range", F.spark_partition_id())
    )
    sum_exprs = [F.sum(measure).alias(name) for name, measure in measures.items()]
    partition_totals = {
        row["_range"]: row
        for row in partitioned.groupBy("_range").agg(*sum_exprs).collect()
    }
    num_partitions = max(partition_totals, default=0) + 1

    partition_window = Window.partitionBy("_range").orderBy(*order_columns)
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    columns, grand_totals = {}, {}
    for name, measure in measures.items():
        subtotals = [
            partition_totals[index][name] if index in partition_totals else 0
            for index in range(num_partitions)
        ]
        *offsets, grand_totals[name] = accumulate(subtotals, initial=0)
        offset = F.expr(f"array({', '.join(f'{value}L' for value in offsets)})[_range]")
        columns[name] = offset + F.sum(measure).over(running_window) - measure
    with_sums = partitioned.repartitionById(num_partitions, "_range").withColumns(
        columns
    )
    return with_sums.drop("_range"), grand_totals
