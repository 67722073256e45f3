"""Dimension key and attribute lookups.

No lookup forces a broadcast. Spark broadcasts a dimension if its measured size is small enough.
Otherwise it uses a shuffle join and splits skewed partitions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, fields
from typing import Any, Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.errors import DataError
from tillhouse.functions.dates import truncate_to_day
from tillhouse.functions.names import pack_struct, quoted
from tillhouse.functions.rules import Rules
from tillhouse.operators.routing import Split, split_by_reason, with_reject_reason
from tillhouse.session import get_shuffle_partitions
from tillhouse.specs import Dimension
from tillhouse.tables import CUSTOMER, PRODUCT, UNKNOWN_KEY

_GUEST_IDS_PER_PARTITION = 500


@dataclass(frozen=True)
class Dimensions:
    """The four dimensions referenced by the fact tables."""

    date: DataFrame
    store: DataFrame
    product: DataFrame
    customer: DataFrame

    def by_key(self, facts: DataFrame) -> dict[str, DataFrame]:
        """Map each foreign key column in ``facts`` to its dimension."""
        dims_by_key = {
            f"{field.name}_key": getattr(self, field.name) for field in fields(self)
        }
        return {
            key: dim_df for key, dim_df in dims_by_key.items() if key in facts.columns
        }


def current_members(
    dim_df: DataFrame, dimension: Dimension, *attributes: str
) -> DataFrame:
    """Return the business key, surrogate key and ``attributes`` of each current member.

    If a corrupt history has several current versions, the highest surrogate key is used, so a
    lookup never fans out.
    """
    key = dimension.surrogate_key
    return (
        dim_df.filter("is_current")
        .groupBy(dimension.business_key)
        .agg(
            F.max(key).alias(key),
            *[F.max_by(name, key).alias(name) for name in attributes],
        )
    )


def enrich(
    df: DataFrame, lookup_df: DataFrame, join_key: str, hot: bool = True
) -> DataFrame:
    """Left join ``df`` to ``lookup_df``, which must be unique on ``join_key``.

    Null keys never match. The join still uses null-safe equality because that forces a separate
    shuffle of ``lookup_df`` even if it was just grouped by ``join_key``, and Spark only splits a
    skewed join partition when both sides come directly from a shuffle. For the same reason,
    combine consecutive lookups on the same key into one. If there is no skew, pass ``hot=False``
    to use plain equality, which lets both sides reuse their existing partitioning.
    """
    right_df = lookup_df.withColumnRenamed(join_key, "_member").filter(
        "_member IS NOT NULL"
    )
    join_condition = F.expr(f"{quoted(join_key)} {'<=>' if hot else '='} _member")
    return df.join(right_df, join_condition, "left").drop("_member")


def mark_matched(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    flag_column: str,
    hot: bool = True,
) -> DataFrame:
    """Add ``flag_column``, true where the row's ``join_key`` exists in ``lookup_df``."""
    distinct_keys = (
        lookup_df.select(join_key).distinct().withColumn(flag_column, F.lit(True))
    )
    return enrich(df, distinct_keys, join_key, hot).withColumn(
        flag_column, F.isnotnull(flag_column)
    )


def new_members(df: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Return the rows whose ``join_key`` has no match in ``lookup_df``."""
    return (
        mark_matched(df, lookup_df, join_key, "_known")
        .filter("NOT _known")
        .drop("_known")
    )


def lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    attributes: Sequence[str],
    on_miss: Literal["fail", "redirect"] | Mapping[str, Any] = "redirect",
) -> Split:
    """Look up ``attributes`` in any table, after validating that it is unique on ``join_key``.

    ``on_miss`` controls how unmatched rows are handled: ``"redirect"`` rejects them, ``"fail"``
    raises, and a mapping accepts them with those default values for the looked-up columns.
    """
    if not isinstance(on_miss, Mapping) and on_miss not in ("fail", "redirect"):
        raise ValueError(f"Unknown on_miss: {on_miss!r}")
    if (
        not lookup_df.dropna(subset=[join_key])
        .groupBy(join_key)
        .count()
        .filter("count > 1")
        .isEmpty()
    ):
        raise DataError(f"The lookup table holds some {join_key} more than once")
    joined = enrich(
        df,
        lookup_df.select(join_key, *attributes, F.lit(True).alias("_found")),
        join_key,
    )
    is_unmatched = F.isnull("_found")
    rules = {f"unknown_{join_key}": is_unmatched}
    if isinstance(on_miss, Mapping):
        defaults = {
            name: F.when(is_unmatched, v).otherwise(F.col(name))
            for name, v in on_miss.items()
        }
        joined, rules = joined.withColumns(defaults), {}
    result = split_by_reason(with_reject_reason(joined, rules).drop("_found"))
    if on_miss == "fail" and not result.rejected.isEmpty():
        raise DataError(f"Some {join_key} is missing from the lookup table")
    return result


def lookup_date_key(df: DataFrame, dim_date: DataFrame, date_column: str) -> DataFrame:
    """Add the ``date_key`` for ``date_column``, or null if the day is not in ``dim_date``."""
    date_keys = dim_date.selectExpr("date AS _day", "date_key")
    return df.join(
        date_keys, truncate_to_day(date_column) == F.col("_day"), "left"
    ).drop("_day")


def lookup_store_key(
    df: DataFrame, dim_store: DataFrame, *attributes: str
) -> DataFrame:
    """Add ``store_key`` and the given ``attributes``. Closed stores match too."""
    return df.join(
        dim_store.select("store_id", "store_key", *attributes), "store_id", "left"
    )


def lookup_product_key(
    df: DataFrame, dim_product: DataFrame, *attributes: str
) -> DataFrame:
    """Add the current ``product_key`` and the given ``attributes``."""
    return enrich(df, current_members(dim_product, PRODUCT, *attributes), "product_id")


def lookup_customer_key(df: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Add the current ``customer_key``, using ``UNKNOWN_KEY`` for guests and unmatched customers.

    Guests have a null id, so their join key is salted with a short row hash to avoid skew.
    """
    num_salts = F.lit(
        get_shuffle_partitions(df.sparkSession) * _GUEST_IDS_PER_PARTITION
    )
    salt = F.pmod(F.xxhash64(pack_struct(df.columns)), num_salts).cast("string")
    salted = df.withColumns(
        {
            "_guest": F.isnull("customer_id"),
            "customer_id": F.coalesce("customer_id", salt),
        }
    )
    joined = enrich(salted, current_members(dim_customer, CUSTOMER), "customer_id")
    unsalted_columns = {
        "customer_id": F.expr("IF(_guest, NULL, customer_id)"),
        "customer_key": F.expr(
            f"coalesce(IF(_guest, NULL, customer_key), {UNKNOWN_KEY})"
        ),
    }
    return joined.withColumns(unsalted_columns).drop("_guest")


def lookup_required_keys(
    df: DataFrame,
    dims: Dimensions,
    date_column: str,
    store: Sequence[str] = (),
    product: Sequence[str] = (),
) -> DataFrame:
    """Add the date, store and product keys, plus the named store and product attributes."""
    with_date_key = lookup_date_key(df, dims.date, date_column)
    return lookup_product_key(
        lookup_store_key(with_date_key, dims.store, *store), dims.product, *product
    )


def missing_key_rules() -> Rules:
    """Return rules that flag keys left unresolved by :func:`lookup_required_keys`."""
    return {
        "unknown_date": F.isnull("date_key"),
        "unknown_store": F.isnull("store_key"),
        "unknown_product": F.isnull("product_key"),
    }


def star_join(
    df: DataFrame,
    dims: Dimensions,
    date_column: str,
    store: Sequence[str] = (),
    product: Sequence[str] = (),
) -> DataFrame:
    """Apply :func:`lookup_required_keys` and keep only the rows where all three keys resolve."""
    with_keys = lookup_required_keys(df, dims, date_column, store, product)
    return with_keys.filter(
        "date_key IS NOT NULL AND store_key IS NOT NULL AND product_key IS NOT NULL"
    )
