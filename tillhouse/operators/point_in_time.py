"""Point-in-time (as-of) joins between events and dimension versions.

Joining on the business key and then filtering by validity period would produce a Cartesian product
of each key's events and versions. Instead, short histories are joined as one small array per key,
and long histories are flattened into a timeline and merged with the events in time order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import epoch_micros
from tillhouse.functions.names import pack_struct, quoted
from tillhouse.operators.columns import union_branches
from tillhouse.operators.lookups import enrich, mark_matched
from tillhouse.operators.ordered import OrderedGroups
from tillhouse.session import broadcast_if_small, materialize
from tillhouse.specs import Dimension

SHORT_HISTORY_THRESHOLD = 64

# Timestamps are mapped to ticks: microseconds, shifted so that every year is in 0 .. 2**59.
_TICK_BITS = 59


def join_version_as_of(
    events: DataFrame,
    time_column: str,
    dim_df: DataFrame,
    dimension: Dimension,
    attributes: Sequence[str],
    short_history_threshold: int = SHORT_HISTORY_THRESHOLD,
) -> DataFrame:
    """Add a ``version`` struct holding the dimension version in effect at ``time_column``.

    The struct contains the validity period, surrogate key and ``attributes``, and is null if no
    version covers that time. Overlaps resolve to the latest start date, then the highest key.
    """
    join_key = dimension.business_key
    fields = ["start_date", dimension.surrogate_key, "end_date", *attributes]
    versions = dim_df.filter("end_date IS NULL OR end_date > start_date").select(
        join_key, pack_struct(fields).alias("version")
    )
    long_history_keys = (
        versions.groupBy(join_key)
        .count()
        .filter(F.col("count") > short_history_threshold)
    )
    if long_history_keys.isEmpty():
        return _as_of_join_with_arrays(events, time_column, versions, join_key)
    events, long_history_keys = materialize(events), broadcast_if_small(
        materialize(long_history_keys)
    )

    def filter_rows(df: DataFrame, condition: str) -> DataFrame:
        return (
            mark_matched(df, long_history_keys, join_key, "_long")
            .filter(condition)
            .drop("_long")
        )

    short_df = _as_of_join_with_arrays(
        filter_rows(events, "NOT _long"),
        time_column,
        filter_rows(versions, "NOT _long"),
        join_key,
    )
    long_df = _as_of_join_with_timeline(
        filter_rows(events, "_long"),
        time_column,
        filter_rows(versions, "_long"),
        join_key,
    )
    return short_df.unionByName(long_df)


def _as_of_join_with_arrays(
    events: DataFrame, time_column: str, versions: DataFrame, join_key: str
) -> DataFrame:
    histories = versions.groupBy(join_key).agg(
        F.collect_list("version").alias("_history")
    )
    predicate = "v -> v.start_date <= {0} AND (v.end_date IS NULL OR v.end_date > {0})"
    effective_version = F.expr(
        f"array_max(filter(_history, {predicate.format(quoted(time_column))}))"
    )
    return (
        enrich(events, histories, join_key)
        .withColumn("version", effective_version)
        .drop("_history")
    )


def _as_of_join_with_timeline(
    events: DataFrame, time_column: str, versions: DataFrame, join_key: str
) -> DataFrame:
    transitions = _build_timeline(versions, join_key).select(
        join_key, "_tick", pack_struct(["version"]).alias("_turn")
    )
    events_with_ticks = events.withColumn("_tick", _to_ticks(time_column))
    merged = union_branches(events_with_ticks, transitions).withColumn(
        "_is_event", F.isnull("_turn")
    )
    groups = OrderedGroups(merged, [join_key], ["_tick", "_is_event"], hot=True)
    forward_filled = groups.annotate(merged, previous={"_last_turn": F.col("_turn")})
    return forward_filled.filter("_is_event").select(
        *events.columns, "_last_turn.version"
    )


def _to_ticks(time_column: str) -> Column:
    return epoch_micros(time_column) + (1 << (_TICK_BITS - 1))


def _build_timeline(versions: DataFrame, join_key: str) -> DataFrame:
    """Return the effective version, or null, at each tick where any version starts or ends.

    This is a segment tree implemented as a join. Each period is split into aligned blocks whose
    lengths are powers of two, at most two per length. A tick lies in one block of each length, so
    both sides grow by a constant factor regardless of how many periods overlap.
    """
    periods = versions.select(
        join_key,
        "version",
        _to_ticks("version.start_date").alias("_from"),
        F.coalesce(_to_ticks("version.end_date"), F.lit(1 << _TICK_BITS)).alias("_to"),
    )
    level = F.explode(F.sequence(F.lit(0), F.lit(_TICK_BITS)))
    blocks = (
        periods.withColumn("_level", level)
        .withColumns(
            {
                "_low": F.expr("shiftright(_from - 1, _level) + 1"),
                "_high": F.expr("shiftright(_to, _level)"),
            }
        )
        .filter("_low < _high")
        .withColumn(
            "_block",
            F.expr(
                "explode(array(IF(_low & 1 = 1, _low, -1), IF(_high & 1 = 1, _high - 1, -1)))"
            ),
        )
        .filter("_block >= 0")
        .groupBy(join_key, "_level", "_block")
        .agg(F.max("version").alias("version"))
    )
    return (
        periods.select(join_key, F.expr("explode(array(_from, _to)) AS _tick"))
        .distinct()
        .withColumn("_level", level)
        .withColumn("_block", F.expr("shiftright(_tick, _level)"))
        .join(blocks, [join_key, "_level", "_block"], "left")
        .groupBy(join_key, "_tick")
        .agg(F.max("version").alias("version"))
    )
