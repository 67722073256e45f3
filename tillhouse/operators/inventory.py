"""Derive inventory facts, stockouts and reorder lists from daily stock snapshots.

Windows are partitioned by position (store and product) over daily rows, so partition size is
bounded by the number of days.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import truncate_to_day
from tillhouse.functions.money import total
from tillhouse.functions.names import pack_struct
from tillhouse.operators.columns import union_branches
from tillhouse.operators.constraints import (
    conversion_rules,
    convert_types,
    not_null_rules,
)
from tillhouse.operators.dedupe import keep_first, keep_latest
from tillhouse.operators.lookups import (
    Dimensions,
    enrich,
    lookup_product_key,
    lookup_required_keys,
    lookup_store_key,
    missing_key_rules,
)
from tillhouse.operators.pricing import effective_cost
from tillhouse.operators.routing import (
    snapshot_for_day,
    split_by_reason,
    with_reject_reason,
)
from tillhouse.operators.sales import daily_units
from tillhouse.operators.sieve import BloomFilter, split_duplicate_candidates
from tillhouse.specs import MONEY_LIMIT
from tillhouse.tables import STAGED_STOCK

POSITION_KEY = ["store_id", "product_id"]
SUPPLY_WINDOW_DAYS = 28

_SNAPSHOT_KEY = [*POSITION_KEY, "snapshot_date"]
_QUANTITY_COLUMNS = ["quantity_on_hand", "quantity_on_order", "reorder_point"]


def needs_reorder() -> Column:
    """Return whether stock is at or below its reorder point; false if none is set."""
    return F.expr("(quantity_on_hand <= reorder_point) IS TRUE")


def snapshot_days(stock: DataFrame) -> set[date]:
    """Collect the distinct snapshot dates. At one row per day, the result fits on the driver."""
    return {
        day for (day,) in stock.select("snapshot_date").dropna().distinct().collect()
    }


def filter_to_affected_days(stock: DataFrame, changed_df: DataFrame) -> DataFrame:
    """Filter stock to the snapshot dates in ``changed_df``, allowing predicate pushdown."""
    return stock.filter(F.col("snapshot_date").isin(sorted(snapshot_days(changed_df))))


def _validate_counts(stock: DataFrame, unique_df: DataFrame | None = None) -> DataFrame:
    """Return the latest count per position and day as integers, with a ``reason`` if invalid.

    If casting changes a value, ``source_row`` preserves the original row. ``unique_df`` holds
    additional counts already known to be unique per position and day, which skip deduplication.
    """
    latest_df = keep_latest(stock, _SNAPSHOT_KEY, "extract_date")
    if unique_df is not None:
        latest_df = latest_df.union(unique_df)
    rules = {
        **not_null_rules(stock, STAGED_STOCK),
        **conversion_rules(stock, STAGED_STOCK),
    }
    is_lossless = F.expr(
        " AND ".join(
            f"{name} <=> try_cast({name} AS INT)" for name in _QUANTITY_COLUMNS
        )
    )
    validated_df = with_reject_reason(
        latest_df.withColumn("source_row", F.when(~is_lossless, F.struct("*"))), rules
    )
    return convert_types(validated_df, STAGED_STOCK)


def latest_valid_stock(stock: DataFrame) -> DataFrame:
    """Keep the latest stock count per position and day, then drop invalid counts."""
    return split_by_reason(_validate_counts(stock)).accepted.drop("source_row")


def with_days_of_supply(
    counts: DataFrame, sales: DataFrame, window_days: int = SUPPLY_WINDOW_DAYS
) -> DataFrame:
    """Add whole ``days_of_supply`` at the trailing ``window_days`` sales rate; null if no sales.

    Daily sales are unioned with the counts and summed over a sliding window, which avoids a range
    join between each count and every day in its window.
    """
    daily_sales_df = daily_units(sales, *POSITION_KEY).withColumnsRenamed(
        {"sale_day": "snapshot_date", "units": "_sold"}
    )
    position_window = Window.partitionBy(*POSITION_KEY).orderBy(
        F.unix_date("snapshot_date")
    )
    trailing_window = position_window.rangeBetween(1 - window_days, 0)
    numerator_sql = f"(CAST(quantity_on_hand AS BIGINT) * {window_days})"
    return (
        union_branches(counts, daily_sales_df)
        .withColumn("_units", F.nullif(F.sum("_sold").over(trailing_window), F.lit(0)))
        .filter("_sold IS NULL")
        .withColumn(
            "days_of_supply",
            F.expr(f"({numerator_sql} - pmod({numerator_sql}, _units)) DIV _units"),
        )
        .drop("_sold", "_units")
    )


def _filter_to_supply_windows(sales: DataFrame, stock: DataFrame) -> DataFrame:
    """Filter sales to the snapshots' lookback dates, which are few enough to broadcast."""
    date_range_sql = (
        f"sequence(date_sub(snapshot_date, {SUPPLY_WINDOW_DAYS - 1}), snapshot_date)"
    )
    dates_df = (
        stock.select("snapshot_date")
        .distinct()
        .selectExpr(f"explode({date_range_sql}) AS _day")
    )
    return sales.join(
        F.broadcast(dates_df),
        truncate_to_day("transaction_date") == F.col("_day"),
        "left_semi",
    )


def validate_stock(
    stock: DataFrame, dims: Dimensions, sales: DataFrame | None = None
) -> DataFrame:
    """Return the latest stock count per position and day, with dimension keys and measures.

    Rejected rows have a ``reason`` and keep the original row in ``source_row``.
    """
    counts = _validate_counts(*split_duplicate_candidates(stock, _SNAPSHOT_KEY))
    if sales is not None:
        candidate_sales_df = BloomFilter(stock, POSITION_KEY).candidates(
            _filter_to_supply_windows(sales, stock)
        )
        counts = with_days_of_supply(counts, candidate_sales_df)
    keyed_df = lookup_required_keys(
        counts, dims, "snapshot_date", product=["unit_cost"]
    )
    inventory_df = keyed_df.withColumn(
        "inventory_value", F.expr("quantity_on_hand * unit_cost")
    )
    range_rules = {"amount_out_of_range": F.abs("inventory_value") >= MONEY_LIMIT}
    validated_df = with_reject_reason(
        inventory_df, {**missing_key_rules(), **range_rules}
    )
    reconstructed_row = pack_struct(stock.columns).cast(stock.schema.simpleString())
    source_row = F.when(
        F.isnotnull("reason"), F.coalesce("source_row", reconstructed_row)
    )
    return validated_df.withColumn("source_row", source_row)


def inventory_summary(
    stock: DataFrame, dims: Dimensions, store: Sequence[str], product: Sequence[str]
) -> DataFrame:
    """Aggregate quantities, value and reorder counts by day and by store and product attributes."""
    keyed_df = lookup_product_key(
        lookup_store_key(latest_valid_stock(stock), dims.store, *store),
        dims.product,
        *product,
        "unit_cost",
    )
    return (
        keyed_df.filter("store_key IS NOT NULL AND product_key IS NOT NULL")
        .groupBy("snapshot_date", *store, *product)
        .agg(
            F.count("*").alias("positions"),
            F.sum("quantity_on_hand").alias("quantity_on_hand"),
            F.sum("quantity_on_order").alias("quantity_on_order"),
            total(F.expr("quantity_on_hand * unit_cost")).alias("inventory_value"),
            F.count_if(needs_reorder()).alias("to_reorder"),
        )
    )


def positions_to_reorder(stock: DataFrame, prices: DataFrame, day: date) -> DataFrame:
    """Return positions at or below reorder point on ``day``, with the effective supplier price."""
    low_stock_df = latest_valid_stock(
        snapshot_for_day(stock, "snapshot_date", day)
    ).filter(needs_reorder())
    return enrich(low_stock_df, effective_cost(prices, day), "product_id").select(
        *POSITION_KEY, *_QUANTITY_COLUMNS, "supplier_id", "unit_cost"
    )


def stockout_spells(stock: DataFrame) -> DataFrame:
    """Group consecutive out-of-stock snapshots into periods. Missing days do not end a period."""
    descending_window = Window.partitionBy(*POSITION_KEY).orderBy(
        F.desc("snapshot_date")
    )
    restock_date = F.min(F.expr("IF(quantity_on_hand > 0, snapshot_date, NULL)")).over(
        descending_window
    )
    return (
        latest_valid_stock(stock)
        .withColumn("back_in_stock", restock_date)
        .filter("quantity_on_hand <= 0")
        .groupBy(*POSITION_KEY, "back_in_stock")
        .agg(
            F.min("snapshot_date").alias("first_day"),
            F.max("snapshot_date").alias("last_day"),
            F.count("*").alias("snapshots"),
        )
        .select(*POSITION_KEY, "first_day", "last_day", "snapshots", "back_in_stock")
    )


def newest_stock(counts: DataFrame) -> DataFrame:
    """Return the latest stock count per position, ignoring late recounts of older snapshots."""
    order_cols = ["snapshot_date", "extract_date", *_QUANTITY_COLUMNS]
    latest_df = keep_first(
        counts.select(*POSITION_KEY, *order_cols),
        POSITION_KEY,
        [F.desc(c) for c in order_cols],
    )
    return latest_df.withColumn("needs_reorder", needs_reorder())
