"""Supplier price history.

Prices and sales are first reduced to daily grain, so window size is bounded by the number of days.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import truncate_to_day, truncate_to_month
from tillhouse.functions.money import total
from tillhouse.operators.columns import union_branches
from tillhouse.operators.dedupe import keep_first
from tillhouse.operators.lookups import current_members
from tillhouse.tables import PRODUCT


def effective_cost(prices: DataFrame, as_of: date) -> DataFrame:
    """Return each product's latest price on or before ``as_of``, breaking ties by lowest cost."""
    candidates = prices.filter(F.col("effective_date") <= F.lit(as_of)).select(
        "product_id", "supplier_id", "unit_cost", "effective_date"
    )
    order_by = [F.desc("effective_date"), "unit_cost", "supplier_id"]
    return keep_first(candidates, ["product_id"], order_by)


def cost_changes(dim_product: DataFrame, prices: DataFrame, as_of: date) -> DataFrame:
    """Compare each current product's dimension cost with its supplier cost on ``as_of``."""
    products = current_members(dim_product, PRODUCT, "unit_cost").selectExpr(
        "product_id", "unit_cost AS dimension_cost"
    )
    return products.join(
        effective_cost(prices, as_of), "product_id", "left"
    ).selectExpr(
        "product_id",
        "dimension_cost",
        "supplier_id",
        "unit_cost AS supplier_cost",
        "effective_date",
        "try_cast(unit_cost - dimension_cost AS DECIMAL(18,2)) AS cost_change",
    )


def price_periods(prices: DataFrame) -> DataFrame:
    """Collapse consecutive equal prices into validity periods per supplier and product.

    Conflicting prices for the same day resolve to the newest file, then the lowest cost.
    """
    keys = ["supplier_id", "product_id"]
    daily_prices = keep_first(
        prices, [*keys, "effective_date"], [F.desc("modified_at"), "unit_cost"]
    )
    window = Window.partitionBy(*keys).orderBy("effective_date")
    return (
        daily_prices.withColumn("previous_cost", F.lag("unit_cost").over(window))
        .filter("NOT unit_cost <=> previous_cost")
        .select(
            *keys,
            F.col("effective_date").alias("valid_from"),
            F.lead("effective_date").over(window).alias("valid_to"),
            "unit_cost",
            "previous_cost",
        )
    )


def monthly_margin(sales: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute margin per product and month, using the supplier price in effect on each sale date.

    Sales before a product's first price count as transactions but are excluded from all amounts.
    """
    daily_sales = sales.groupBy(
        "product_id", truncate_to_day("transaction_date").alias("day")
    ).agg(
        F.count("*").alias("sales"),
        F.sum("quantity").alias("units"),
        total(F.expr("quantity * unit_price")).alias("takings"),
    )
    daily_prices = prices.groupBy(
        "product_id", F.col("effective_date").alias("day")
    ).agg(F.min("unit_cost").alias("unit_cost"))
    prices_first_window = Window.partitionBy("product_id").orderBy(
        "day", F.asc_nulls_first("sales")
    )
    return (
        union_branches(daily_sales, daily_prices)
        .withColumn(
            "unit_cost", F.last("unit_cost", ignorenulls=True).over(prices_first_window)
        )
        .filter("sales IS NOT NULL")
        .groupBy("product_id", truncate_to_month("day").alias("sale_month"))
        .agg(
            F.sum("sales").alias("transactions"),
            F.sum(F.expr("IF(unit_cost IS NULL, 0, sales)")).alias("priced"),
            total(F.expr("IF(unit_cost IS NULL, NULL, takings)")).alias("revenue"),
            total(F.expr("units * unit_cost")).alias("supplier_cost"),
        )
        .withColumn("margin", F.expr("revenue - supplier_cost"))
    )
