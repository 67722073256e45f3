"""Bitmap joins on surrogate keys, for dimensions too large to broadcast directly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from tillhouse.functions.names import quoted
from tillhouse.session import exceeds_broadcast_rows, is_broadcastable, materialize


def build_key_bitmaps(dim: DataFrame, key: str) -> DataFrame | None:
    """Encode dimension keys as bitmaps, one row per 64-key block and attribute combination.

    Returns None if the key is not a long, if ``dim`` is already small enough to broadcast, or if
    sparse keys or high-cardinality attributes make the bitmaps too large to broadcast as well.
    """
    if dim.schema[key].dataType != LongType() or not exceeds_broadcast_rows(dim):
        return None
    attribute_cols = [name for name in dim.columns if name != key]
    blocks = dim.groupBy(F.shiftright(key, 6).alias("_block"), *attribute_cols)
    bitmaps = materialize(
        blocks.agg(F.expr(f"bit_or(1L << INT({quoted(key)} & 63)) AS _bits"))
    )
    return bitmaps if is_broadcastable(bitmaps) else None


def join_bitmaps(df: DataFrame, bitmaps: DataFrame, key: str) -> DataFrame:
    """Add dimension attributes without a shuffle; they are null where ``key`` has no match."""
    is_bit_set = F.expr(f"getbit(_bits, INT({quoted(key)} & 63)) = 1")
    join_condition = (F.shiftright(key, 6) == F.col("_block")) & is_bit_set
    return df.join(F.broadcast(bitmaps), join_condition, "left").drop("_block", "_bits")
