"""Order-dependent calculations that never need a whole table or group in one task.

A standard window function sorts each group in a single task. These operators instead
range-partition the rows into similarly sized ranges, process each range separately, and propagate
one summary per range across partition boundaries.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tillhouse.functions.names import pack_struct
from tillhouse.operators.skew import range_partition, is_skewed
from tillhouse.session import materialize, get_shuffle_partitions

NamedColumns = Mapping[str, Column]

# monotonically_increasing_id() stores the row position within a partition in this many low bits.
_POSITION_BITS = 33

_MIN_ROWS_PER_RANGE = 10_000
_MAX_ROWS_PER_RANGE = 2_000_000
_SAMPLES_PER_RANGE = 100
_MAX_BRANCHES = 32


def number_rows(
    rows: DataFrame, order_by: Sequence[str], output_column: str, start: int = 1
) -> DataFrame:
    """Add ``output_column`` with consecutive row numbers from ``start``, sorted by ``order_by``.

    The result is materialized, range-partitioned and sorted, so it can be read repeatedly and
    written in that order without another shuffle.
    """
    partitioned = materialize(
        range_partition(rows, order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                output_column: F.monotonically_increasing_id(),
            }
        )
    )
    sizes = dict(partitioned.groupBy("_range").count().collect())
    return partitioned.withColumn(
        output_column, F.col(output_column) + _range_offset(sizes, start)
    ).drop("_range")


def _range_offset(sizes: Mapping[int, int], start: int) -> Column:
    """Return the per-range offset that makes monotonically increasing ids consecutive.

    Assumes that each row's ``_range`` equals its partition id.
    """
    offsets = []
    for range_id in range(max(sizes, default=0) + 1):
        offsets.append(f"{start - (range_id << _POSITION_BITS)}L")
        start += sizes.get(range_id, 0)
    return F.expr(f"array({', '.join(offsets)})[_range]")


def count_up_to(sorted_array: Column, length: int, value: Column) -> Column:
    """Count the elements that are at most ``value`` in a constant ascending array of ``length``.

    For short arrays, the binary search is unrolled into branches that Spark compiles. For long
    arrays that would generate too much code, so it runs as a loop.
    """

    def build_branches(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        upper_branch = F.when(
            sorted_array[middle] <= value, build_branches(middle + 1, high)
        )
        return upper_branch.otherwise(build_branches(low, middle))

    def advance(count: Column, step: Column) -> Column:
        return F.when(
            F.get(sorted_array, count + step - 1) <= value, count + step
        ).otherwise(count)

    if length < _MAX_BRANCHES:
        return build_branches(0, length)
    steps = [1 << bit for bit in reversed(range(length.bit_length()))]
    return F.aggregate(F.lit(steps), F.lit(0), advance)


def _with_range_id(
    rows: DataFrame, boundaries: Column, length: int, value: Column
) -> DataFrame:
    """Add ``_range``, the :func:`count_up_to` of ``value``, using codegen for any ``length``.

    Long binary searches use one projection per step, as Spark would interpret a loop row by row.
    """
    if length < _MAX_BRANCHES:
        return rows.withColumn("_range", count_up_to(boundaries, length, value))
    count = F.col("_range")
    rows = rows.withColumns({"_sought": value, "_range": F.lit(0)})
    for bit in reversed(range(length.bit_length())):
        should_advance = F.get(boundaries, count + ((1 << bit) - 1)) <= F.col("_sought")
        rows = rows.withColumn(
            "_range", count + F.when(should_advance, 1 << bit).otherwise(0)
        )
    return rows.drop("_sought")


class RangePartitioner:
    """Computes range boundaries and sizes for stored rows by scanning only their sort columns.

    Because the sizes are known up front, :meth:`number` needs one shuffle and, unlike
    :func:`number_rows`, no extra materialization. The first ``order_by`` column must identify a
    day. Boundaries fall between days if that balances the ranges or keeps all cores busy, and are
    otherwise chosen by sampling.

    Attributes:
        days: the distinct days in the input, ascending.
    """

    def __init__(self, rows: DataFrame, order_by: Sequence[str]):
        self._order = list(order_by)
        counts = rows.groupBy(order_by[0]).count().collect()
        rows_per_day = dict(
            sorted(counts, key=lambda row: (row[0] is not None, row[0]))
        )
        self.days = list(rows_per_day)
        total_rows = sum(rows_per_day.values())
        spark = rows.sparkSession
        max_day_rows = max(rows_per_day.values(), default=0)
        max_ranges = max(
            get_shuffle_partitions(spark), total_rows // _MAX_ROWS_PER_RANGE + 1
        )
        self._count = min(total_rows // _MIN_ROWS_PER_RANGE + 1, max_ranges)
        max_task_rows = min(
            total_rows // (2 * spark.sparkContext.defaultParallelism),
            _MAX_ROWS_PER_RANGE,
        )
        if max_day_rows * self._count <= total_rows or max_day_rows <= max_task_rows:
            self._cut_between_days(rows_per_day, total_rows)
        else:
            self._cut_by_sample(rows.select(*order_by), total_rows)

    def _cut_between_days(
        self, rows_per_day: Mapping[Any, int], total_rows: int
    ) -> None:
        sizes, first_days = Counter(), {}
        for day, count in rows_per_day.items():
            index = sizes.total() * self._count // total_rows
            first_days.setdefault(index, day)
            sizes[index] += count
        boundaries = list(first_days.values())[1:]
        self._search = (F.lit(boundaries), len(boundaries), F.col(self._order[0]))
        self._sizes = dict(enumerate(sizes.values()))

    def _cut_by_sample(self, keys_df: DataFrame, total_rows: int) -> None:
        sample = keys_df.sample(
            min(self._count * _SAMPLES_PER_RANGE / total_rows, 1.0), seed=0
        )
        boundary_sql = f"n -> sampled[BIGINT(n) * size(sampled) DIV {self._count}]"
        (boundaries_json,) = (
            sample.agg(
                F.sort_array(F.collect_list(pack_struct(self._order))).alias("sampled")
            )
            .selectExpr(
                f"to_json(transform(sequence(1, {self._count - 1}), {boundary_sql}))"
            )
            .first()
        )
        boundaries = F.from_json(F.lit(boundaries_json), ArrayType(keys_df.schema))
        self._search = (boundaries, self._count - 1, pack_struct(self._order))
        self._sizes = dict(
            _with_range_id(keys_df, *self._search).groupBy("_range").count().collect()
        )

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Shuffle the original rows, which may have extra columns, into one partition per range."""
        return self._placed(rows).drop("_range")

    def number(self, rows: DataFrame, output_column: str, start: int = 1) -> DataFrame:
        """Range-partition and sort the original rows, then number them from ``start``."""
        sorted_df = self._placed(rows).sortWithinPartitions(*self._order)
        row_number = F.monotonically_increasing_id() + _range_offset(self._sizes, start)
        return sorted_df.withColumn(output_column, row_number).drop("_range")

    def _placed(self, rows: DataFrame) -> DataFrame:
        return _with_range_id(rows, *self._search).repartitionById(
            self._count, "_range"
        )


def exact_medians(
    rows: DataFrame, keys: Sequence[str], value: str, output_column: str
) -> DataFrame:
    """Return the exact median per key, ignoring nulls. Even counts average the middle two."""
    values = rows.select(*keys, value).filter(F.col(value).isNotNull())
    ranked = number_rows(values, [*keys, value], "_rank")
    median_ranks = (
        ranked.groupBy(*keys)
        .agg(F.expr("min(_rank) + max(_rank) AS _twice"))
        .selectExpr("explode(array(_twice DIV 2, (_twice + 1) DIV 2)) AS _rank")
    )
    return (
        ranked.join(median_ranks, "_rank", "left_semi")
        .groupBy(*keys)
        .agg(F.avg(value).alias(output_column))
    )


class OrderedGroups:
    """Skew-tolerant window functions. The sort order must be unique within each key.

    Skew is measured once, on the rows passed to the constructor, unless ``hot`` already declares
    it. :meth:`annotate` may then be applied to those rows or to any subset of them.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        hot: bool = False,
    ):
        self._keys = list(keys)
        self._order = list(order_by)
        self._must_split = hot or not keys or is_skewed(rows, keys)

    def annotate(
        self,
        rows: DataFrame,
        previous: NamedColumns | None = None,
        following: NamedColumns | None = None,
        greatest_before: NamedColumns | None = None,
    ) -> DataFrame:
        """Add a column for each named expression, evaluated over other rows with the same key.

        Args:
            previous: the last non-null value among the preceding rows.
            following: the value in the next row. The expression must never be null.
            greatest_before: the maximum value among the preceding rows.
        """
        specs = (previous or {}, following or {}, greatest_before or {})
        if not self._must_split:
            window = Window.partitionBy(*self._keys).orderBy(*self._order)
            return rows.withColumns(_neighbour_columns(window, *specs))

        partitioned = range_partition(rows, self._keys + self._order)
        partitioned = materialize(
            partitioned.withColumn("_range", F.spark_partition_id())
        )
        segment_keys = [*self._keys, "_range"]
        num_partitions = get_shuffle_partitions(rows.sparkSession)
        windowed = partitioned.repartitionById(num_partitions, "_range").withColumns(
            _neighbour_columns(
                Window.partitionBy(*segment_keys).orderBy(*self._order), *specs
            )
        )
        # Safe to broadcast: at most two rows per range, as only its first and last key span ranges.
        boundary_values = F.broadcast(self._across_cuts(partitioned, *specs))
        merged_columns = {
            name: merge(name, F.col("_carried")[name])
            for merge, columns in zip((F.coalesce, F.coalesce, F.greatest), specs)
            for name in columns
        }
        return (
            windowed.join(
                boundary_values, pack_struct(segment_keys) == F.col("_piece"), "left"
            )
            .withColumns(merged_columns)
            .drop("_range", "_piece", "_carried")
        )

    def _across_cuts(
        self,
        partitioned: DataFrame,
        previous: NamedColumns,
        following: NamedColumns,
        greatest_before: NamedColumns,
    ) -> DataFrame:
        """For keys that span ranges, compute the values each segment needs from the other ranges."""
        sort_key = pack_struct(self._order)
        segment_aggs = (
            {
                name: F.max_by(v, F.when(v.isNotNull(), sort_key))
                for name, v in previous.items()
            },
            {name: F.min_by(value, sort_key) for name, value in following.items()},
            {name: F.max(value) for name, value in greatest_before.items()},
        )
        segment_keys = [*self._keys, "_range"]
        segments = partitioned.groupBy(*segment_keys).agg(
            *[
                value.alias(name)
                for aggs in segment_aggs
                for name, value in aggs.items()
            ]
        )
        key_window = Window.partitionBy(*self._keys)
        boundary_columns = _neighbour_columns(
            key_window.orderBy("_range"),
            *[{name: F.col(name) for name in aggs} for aggs in segment_aggs],
        )
        return (
            segments.withColumns(
                {**boundary_columns, "_pieces": F.count("*").over(key_window)}
            )
            .filter("_pieces > 1")
            .select(
                pack_struct(segment_keys).alias("_piece"),
                pack_struct(boundary_columns).alias("_carried"),
            )
        )


def _neighbour_columns(
    window: WindowSpec,
    previous: NamedColumns,
    following: NamedColumns,
    greatest_before: NamedColumns,
) -> dict[str, Column]:
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    return {
        **{
            name: F.last(value, ignorenulls=True).over(preceding)
            for name, value in previous.items()
        },
        **{name: F.lead(value).over(window) for name, value in following.items()},
        **{
            name: F.max(value).over(preceding)
            for name, value in greatest_before.items()
        },
    }
