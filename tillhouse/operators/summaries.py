"""Reporting summaries of the sales facts.

Facts are generally pre-aggregated by surrogate key before joining a potentially large dimension,
so the join shuffles one row per key instead of one per sale. Facts with no matching dimension row
are kept with null attributes, unless a report documents otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import truncate_to_day, truncate_to_month
from tillhouse.functions.money import (
    sum_money,
    zero_if_null,
    safe_divide,
    total,
    totals,
)
from tillhouse.functions.rules import first_matching_rule
from tillhouse.operators.columns import union_branches
from tillhouse.operators.key_bitmaps import join_bitmaps, build_key_bitmaps
from tillhouse.operators.lookups import current_members, enrich
from tillhouse.operators.point_in_time import join_version_as_of
from tillhouse.operators.statistics import DISTINCT_SKETCH_BITS
from tillhouse.session import materialize
from tillhouse.specs import MONEY
from tillhouse.tables import CUSTOMER, UNKNOWN_KEY

AMOUNTS = ("revenue", "discount_amount", "cost", "gross_profit", "net_revenue")


def sale_day() -> Column:
    return truncate_to_day("transaction_date").alias("sale_day")


def sale_month() -> Column:
    return truncate_to_month("transaction_date").alias("sale_month")


def _measures(df: DataFrame) -> list[Column]:
    """Build aggregate expressions for the additive measures of raw or pre-aggregated facts."""
    fact_count = F.sum("facts") if "facts" in df.columns else F.count("*")
    amounts = [
        (
            sum_money(name)
            if df.schema[name].dataType == MONEY
            else total(name).alias(name)
        )
        for name in AMOUNTS
    ]
    return [fact_count.alias("facts"), F.sum("quantity").alias("quantity"), *amounts]


def sales_summary(
    df: DataFrame, group_cols: Sequence[Column | str], subtotals: bool = False
) -> DataFrame:
    """Count and sum facts per group. ``subtotals`` adds rollup rows and a ``subtotal_level``."""
    if not subtotals:
        return df.groupBy(*group_cols).agg(*_measures(df))
    level = F.bit_count(F.grouping_id()).alias("subtotal_level")
    return df.rollup(*group_cols).agg(level, *_measures(df))


def _summarize_by_member(
    facts: DataFrame,
    dim: DataFrame,
    join_key: str,
    dim_cols: Sequence[str],
    group_cols: Sequence[Column | str] = (),
) -> DataFrame:
    return sales_summary(facts, [*group_cols, join_key]).join(
        dim.select(join_key, *dim_cols), join_key, "left"
    )


def daily_store_totals(facts: DataFrame) -> DataFrame:
    """Return the fact count, distinct transaction count and sums per day and store key.

    The distinct count is aggregated separately. A single aggregation would shuffle every partial
    sum once per transaction.
    """
    group_cols = [sale_day(), "store_key"]
    distinct_counts = facts.groupBy(*group_cols).agg(
        F.count_distinct("transaction_id").alias("transactions")
    )
    combined = union_branches(sales_summary(facts, group_cols), distinct_counts)
    fact_count, *sums = _measures(combined)
    transactions = F.sum("transactions").alias("transactions")
    return combined.groupBy("sale_day", "store_key").agg(
        fact_count, transactions, *sums
    )


def with_store_attributes(df: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Add ``store_id`` and ``region`` after ``store_key``."""
    enriched = df.join(
        dim_store.select("store_key", "store_id", "region"), "store_key", "left"
    )
    insert_at = df.columns.index("store_key") + 1
    return enriched.select(
        *df.columns[:insert_at], "store_id", "region", *df.columns[insert_at:]
    )


def monthly_product_totals(facts: DataFrame) -> DataFrame:
    """Aggregate sales by month and product key."""
    return sales_summary(facts, [sale_month(), "product_key"])


def roll_up_by_category(product_totals: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Aggregate monthly product totals by the category of the product version that was sold."""
    enriched = enrich(
        product_totals, dim_product.select("product_key", "category"), "product_key"
    )
    return sales_summary(enriched, ["sale_month", "category"])


def monthly_segment_totals(facts: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Aggregate sales by month and the segment of the customer version each fact references.

    A customer buys only a few times a month, so pre-aggregating would add a second shuffle of wider
    rows. Only guest sales, which all share one key, are pre-aggregated before a join that may shuffle.
    """
    is_guest = F.col("customer_key").eqNullSafe(UNKNOWN_KEY)
    group_cols = ["sale_month", "segment"]
    sales = facts.withColumn("sale_month", truncate_to_month("transaction_date"))
    segments = dim_customer.select("customer_key", "segment")
    if (bitmaps := build_key_bitmaps(segments, "customer_key")) is not None:
        return sales_summary(join_bitmaps(sales, bitmaps, "customer_key"), group_cols)
    guest_totals = _summarize_by_member(
        sales.filter(is_guest), segments, "customer_key", ["segment"], group_cols[:1]
    )
    customer_totals = sales_summary(
        sales.filter(~is_guest).join(segments, "customer_key", "left"), group_cols
    )
    return sales_summary(union_branches(guest_totals, customer_totals), group_cols)


def category_trends(facts: DataFrame, dim_product: DataFrame) -> DataFrame:
    """Return monthly sales per category, with net revenue share and month-over-month growth."""
    net_revenue = F.col("net_revenue")
    previous_revenue = F.col("previous_net_revenue")
    previous_month_window = (
        Window.partitionBy("category")
        .orderBy(F.expr("year(sale_month) * 12 + month(sale_month)"))
        .rangeBetween(-1, -1)
    )
    output_cols = ["sale_month", "category", "facts", "quantity", "net_revenue"]
    category_totals = materialize(
        roll_up_by_category(monthly_product_totals(facts), dim_product).select(
            *output_cols
        )
    )
    monthly_totals = category_totals.groupBy("sale_month").agg(
        F.sum(net_revenue).alias("_month_total")
    )
    with_previous = category_totals.withColumn(
        "previous_net_revenue", F.max(net_revenue).over(previous_month_window)
    )
    return enrich(with_previous, monthly_totals, "sale_month").select(
        *output_cols,
        safe_divide(net_revenue, "_month_total").alias("month_share"),
        previous_revenue,
        safe_divide(net_revenue - previous_revenue, previous_revenue).alias("growth"),
    )


def geography_subtotals(facts: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Aggregate sales by store, with state and region subtotals and a grand total."""
    levels = ["region", "state", "store_id"]
    return sales_summary(
        _summarize_by_member(facts, dim_store, "store_key", levels),
        levels,
        subtotals=True,
    )


def segment_and_tier_sales(facts: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Aggregate sales and distinct buyers by the segment and tier of each fact's customer version."""
    group_cols = ["segment", "loyalty_tier"]
    version_totals = _summarize_by_member(
        facts, dim_customer, "customer_key", ["customer_id", *group_cols]
    )
    return (
        version_totals.groupBy(
            F.isnotnull("customer_id").alias("is_known"), *group_cols
        )
        .agg(
            F.sum("facts").alias("facts"),
            F.count_distinct("customer_id").alias("customers"),
            *totals("net_revenue", "discount_amount"),
        )
        .withColumn("avg_net_revenue", safe_divide("net_revenue", "facts"))
    )


def fiscal_period_sales(facts: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Aggregate sales by fiscal period and day type, averaging over all calendar days of that type.

    Facts outside the date dimension are excluded.
    """
    day_types = {"holiday": F.col("is_holiday"), "weekend": F.col("is_weekend")}
    return (
        dim_date.join(sales_summary(facts, ["date_key"]), "date_key", "left")
        .groupBy(
            "fiscal_period", first_matching_rule(day_types, "weekday").alias("day_type")
        )
        .agg(
            F.count("*").alias("calendar_days"),
            F.sum("facts").alias("facts"),
            *totals("net_revenue"),
        )
        .filter("facts > 0")
        .withColumn("net_revenue_per_day", safe_divide("net_revenue", "calendar_days"))
    )


def top_products(
    facts: DataFrame, dim_store: DataFrame, dim_product: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return the ``top_n`` known products by net revenue for each region and month."""
    regional_facts = facts.join(dim_store.select("store_key", "region"), "store_key")
    group_cols = ["region", sale_month()]
    version_totals = _summarize_by_member(
        regional_facts, dim_product, "product_key", ["product_id"], group_cols
    )
    matched = version_totals.filter("product_id IS NOT NULL")
    rank_window = Window.partitionBy("region", "sale_month").orderBy(
        F.desc("net_revenue"), "product_id"
    )
    return (
        sales_summary(matched, ["region", "sale_month", "product_id"])
        .withColumn("sales_rank", F.row_number().over(rank_window))
        .filter(F.col("sales_rank") <= top_n)
        .select(
            "region",
            "sale_month",
            "sales_rank",
            "product_id",
            "quantity",
            "net_revenue",
        )
    )


def rolling_store_sales(facts: DataFrame) -> DataFrame:
    """Return gap-filled daily sales per store, with 7-day, 28-day and month-to-date net revenue."""
    store_window = Window.partitionBy("store_key").orderBy(F.unix_date("sale_day"))
    mtd_window = Window.partitionBy("store_key", truncate_to_month("sale_day")).orderBy(
        "sale_day"
    )
    gap_end = F.coalesce(
        F.date_sub(F.lead("sale_day").over(store_window), 1), "sale_day"
    )
    daily_sales = (
        sales_summary(facts, ["store_key", sale_day()])
        .withColumn("_days", F.sequence("sale_day", gap_end))
        .selectExpr(
            "store_key", "facts", "net_revenue", "posexplode(_days) AS (_gap, sale_day)"
        )
        .select(
            "store_key",
            "sale_day",
            F.expr("IF(_gap = 0, facts, 0) AS facts"),
            zero_if_null(F.expr("IF(_gap = 0, net_revenue, NULL)")).alias(
                "net_revenue"
            ),
        )
    )
    windows = {
        "net_revenue_7d": store_window.rangeBetween(-6, 0),
        "net_revenue_28d": store_window.rangeBetween(-27, 0),
        "net_revenue_mtd": mtd_window,
    }
    return daily_sales.withColumns(
        {name: F.sum("net_revenue").over(w) for name, w in windows.items()}
    )


def sales_by_tier_held(sales: DataFrame, dim_customer: DataFrame) -> DataFrame:
    """Aggregate customer sales by month, loyalty tier at the time of sale and current tier."""
    customer_sales = sales.filter("customer_id IS NOT NULL").select(
        "customer_id", "transaction_date", "total_amount"
    )
    versioned_sales = join_version_as_of(
        customer_sales, "transaction_date", dim_customer, CUSTOMER, ["loyalty_tier"]
    )
    customer_totals = versioned_sales.groupBy(
        "customer_id",
        sale_month(),
        F.isnotnull("version").alias("has_version"),
        F.col("version.loyalty_tier").alias("tier_at_sale"),
    ).agg(F.count("*").alias("transactions"), *totals("total_amount"))
    current_tiers = current_members(dim_customer, CUSTOMER, "loyalty_tier")
    return (
        enrich(
            customer_totals,
            current_tiers.withColumnRenamed("loyalty_tier", "current_tier"),
            "customer_id",
        )
        .groupBy("sale_month", "has_version", "tier_at_sale", "current_tier")
        .agg(F.sum("transactions").alias("transactions"), *totals("total_amount"))
    )


def daily_buyer_sketches(
    facts: DataFrame, dim_store: DataFrame, dim_customer: DataFrame
) -> DataFrame:
    """Return known customers' fact count and a HyperLogLog sketch of their IDs per region and day."""
    fact_counts = (
        facts.join(dim_store.select("store_key", "region"), "store_key")
        .groupBy("region", sale_day(), "customer_key")
        .agg(F.count("*").alias("facts"))
    )
    matched = fact_counts.join(
        dim_customer.select("customer_key", "customer_id"), "customer_key"
    )
    return matched.groupBy("region", "sale_day").agg(
        F.sum("facts").alias("facts"),
        F.hll_sketch_agg(F.xxhash64("customer_id"), DISTINCT_SKETCH_BITS).alias(
            "buyers"
        ),
    )


def distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers by region and month, with subtotals for each and a grand total."""
    with_month = sketches.withColumn("sale_month", truncate_to_month("sale_day"))
    return with_month.cube("region", "sale_month").agg(
        F.sum("facts").alias("facts"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyers"),
    )
