"""Web orders. The source resends an order on every change, so the latest record is used."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import truncate_to_month, seconds_between
from tillhouse.functions.money import zero_if_null, safe_divide, totals
from tillhouse.functions.names import pack_struct
from tillhouse.operators.columns import union_branches
from tillhouse.operators.constraints import not_null_rules, max_length_rules
from tillhouse.operators.dedupe import keep_first, mark_first
from tillhouse.operators.lookups import mark_matched
from tillhouse.operators.routing import with_reject_reason
from tillhouse.tables import STAGED_ORDERS

_ARRIVAL_ORDER = ["page_id", "order_position"]
_STATE_COLUMNS = [
    "customer_id",
    "order_date",
    "ship_date",
    "order_status",
    "total_amount",
]


def latest_orders(orders: DataFrame) -> DataFrame:
    """Return the latest record for each non-null ``order_id``."""
    orders_with_id = orders.filter("order_id IS NOT NULL")
    return keep_first(
        orders_with_id, ["order_id"], [F.desc(name) for name in _ARRIVAL_ORDER]
    )


def fold_order_copies(orders: DataFrame) -> DataFrame:
    """Deduplicate orders, keeping the latest record and summing ``copies``. Idempotent."""
    latest = F.max_by(
        pack_struct(_ARRIVAL_ORDER + _STATE_COLUMNS), pack_struct(_ARRIVAL_ORDER)
    )
    return (
        orders.groupBy("order_id")
        .agg(latest.alias("_last"), F.sum("copies").alias("copies"))
        .select("order_id", "_last.*", "copies")
    )


def validate_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return all orders, with ``reason`` set to the first failed validation rule, if any."""
    flagged = mark_first(
        orders, ["order_id"], [F.desc(name) for name in _ARRIVAL_ORDER], "_last"
    )
    rules = {
        "missing_field": F.greatest(*not_null_rules(orders, STAGED_ORDERS).values()),
        "superseded": ~F.col("_last"),
        "too_long": F.greatest(*max_length_rules(orders, STAGED_ORDERS).values()),
        "negative_total": F.expr("total_amount < 0"),
        "shipped_before_ordered": F.expr("ship_date < order_date"),
        "unknown_customer": ~F.col("_known"),
    }
    joined = mark_matched(flagged, customers, "customer_id", "_known")
    return with_reject_reason(joined, rules).drop("_last", "_known")


def fulfilment_summary(orders: DataFrame) -> DataFrame:
    """Aggregate order counts, total value and average hours to ship by month and status."""
    is_shipped = F.expr("ship_date >= order_date")
    seconds_to_ship = F.sum(
        F.when(is_shipped, seconds_between("order_date", "ship_date"))
    )
    return (
        latest_orders(orders)
        .filter("order_date IS NOT NULL")
        .groupBy(
            truncate_to_month("order_date").alias("order_month"),
            F.lower(F.trim("order_status")).alias("order_status"),
        )
        .agg(
            F.count("*").alias("order_count"),
            *totals("total_amount"),
            F.count_if(is_shipped).alias("shipped"),
            safe_divide(seconds_to_ship, F.count_if(is_shipped) * 3600).alias(
                "avg_hours_to_ship"
            ),
        )
    )


def value_across_channels(
    customers: DataFrame, sales: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return in-store and web purchase counts and spend for each known customer."""
    valid_orders = latest_orders(orders).filter(
        "order_date IS NOT NULL AND total_amount >= 0"
    )
    activity = union_branches(
        customers.selectExpr("customer_id", "true AS known"),
        sales.selectExpr(
            "customer_id", "total_amount AS in_store", "transaction_date AS bought"
        ),
        valid_orders.selectExpr(
            "customer_id", "total_amount AS on_web", "order_date AS bought"
        ),
    )
    return (
        activity.groupBy("customer_id")
        .agg(
            F.count("in_store").alias("store_sales"),
            zero_if_null(F.sum("in_store")).alias("store_amount"),
            F.count("on_web").alias("web_orders"),
            zero_if_null(F.sum("on_web")).alias("web_amount"),
            F.max("bought").alias("last_purchase"),
            F.max("known").alias("known"),
        )
        .filter("known")
        .drop("known")
    )
