"""Materialized summary tables, rebuilt in full or refreshed incrementally from new facts."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import truncate_to_month
from tillhouse.functions.money import totals
from tillhouse.operators import summaries
from tillhouse.operators.lookups import Dimensions, enrich
from tillhouse.session import create_control_df, materialize, run_concurrently
from tillhouse.sources.warehouse import Warehouse, get_partition_fingerprints
from tillhouse.specs import DATE, INT, LONG, STRING, TableSpec, required
from tillhouse.tables import DIM_PRODUCT, DIM_STORE, FACT_SALES

_monthly = partial(TableSpec, "summaries", partition_by="sale_month")

DAY_BY_STORE = _monthly("sales_by_day_and_store")
MONTH_BY_PRODUCT = _monthly("sales_by_month_and_product")
MONTH_BY_CATEGORY = _monthly("sales_by_month_and_category")
MONTH_BY_SEGMENT = _monthly("sales_by_month_and_segment")
RUNNING_PRODUCT_TOTALS = _monthly("running_product_totals")
BUYER_SKETCHES = TableSpec("summaries", "buyers_by_day_and_region")

SALES_SUMMARIES = (DAY_BY_STORE, MONTH_BY_PRODUCT, MONTH_BY_CATEGORY, MONTH_BY_SEGMENT)

# Tracks each fact partition's sale months and file fingerprint as of its last aggregation.
# Legacy facts may be stored under any date key, so the month cannot be derived from the key.
AGGREGATED_PARTITIONS = TableSpec(
    "summaries",
    "summed_partitions",
    (
        required("date_key", INT),
        required("sale_month", DATE),
        required("facts", LONG),
        required("files", STRING),
    ),
)


def write_summaries(
    warehouse: Warehouse,
    facts: DataFrame,
    dims: Dimensions,
    keep_other_months: bool = False,
) -> None:
    """Overwrite the store, product, category and segment summaries. Each reconciles to ``facts``.

    With ``keep_other_months``, only the months present in ``facts`` are overwritten, so it must
    contain all rows for those months.
    """

    def write_summary(spec: TableSpec, df: DataFrame) -> None:
        table = warehouse.table(spec)
        (table.replace_partitions if keep_other_months else table.replace)(df)

    def write_store_summary() -> None:
        daily_totals = summaries.with_store_attributes(
            summaries.daily_store_totals(facts), dims.store
        )
        write_summary(
            DAY_BY_STORE,
            daily_totals.withColumn("sale_month", truncate_to_month("sale_day")),
        )

    def write_product_summaries() -> None:
        product_totals = materialize(summaries.monthly_product_totals(facts))
        run_concurrently(
            warehouse.spark,
            lambda: write_summary(MONTH_BY_PRODUCT, product_totals),
            lambda: write_summary(
                MONTH_BY_CATEGORY,
                summaries.roll_up_by_category(product_totals, dims.product),
            ),
        )

    def write_segment_summary() -> None:
        write_summary(
            MONTH_BY_SEGMENT, summaries.monthly_segment_totals(facts, dims.customer)
        )

    run_concurrently(
        warehouse.spark,
        write_store_summary,
        write_product_summaries,
        write_segment_summary,
    )


def refresh_summaries(warehouse: Warehouse) -> int:
    """Recompute the months whose facts have changed and return the net change in fact count.

    Only the partitions containing those months are read. Other months are not rewritten unless a
    store's region or a product's category has changed.
    """
    facts = warehouse.read(FACT_SALES)
    dims = warehouse.dimensions()
    fingerprints = get_partition_fingerprints(facts)
    state_table = warehouse.table(AGGREGATED_PARTITIONS)
    previous = [row.asDict() for row in state_table.read().collect()]
    unchanged = [
        entry
        for entry in previous
        if entry["files"] == fingerprints.get(str(entry["date_key"]))
    ]
    stale = [
        entry
        for entry in previous
        if entry["files"] != fingerprints.get(str(entry["date_key"]))
    ]
    changed_facts = facts.filter(
        ~F.col("date_key").isin([entry["date_key"] for entry in unchanged])
    )
    counts = changed_facts.groupBy("date_key", summaries.sale_month()).agg(
        F.count("*").alias("facts")
    )
    refreshed = [
        {**row.asDict(), "files": fingerprints[str(row.date_key)]}
        for row in counts.collect()
    ]

    changed_months = {entry["sale_month"] for entry in stale + refreshed}
    unchanged_months = {entry["sale_month"] for entry in unchanged} - changed_months
    dims_version = sum(
        warehouse.table(spec).version or 0 for spec in (DIM_STORE, DIM_PRODUCT)
    )
    if changed_months or not unchanged_months:
        date_keys = {
            entry["date_key"]
            for entry in unchanged + refreshed
            if entry["sale_month"] in changed_months
        }
        predicate = F.col("date_key").isin(*date_keys) & truncate_to_month(
            "transaction_date"
        ).isin(*changed_months)
        write_summaries(
            warehouse,
            facts.filter(predicate),
            dims,
            keep_other_months=bool(unchanged_months),
        )
    if unchanged_months:
        removed_months = changed_months - {
            entry["sale_month"] for entry in unchanged + refreshed
        }
        for spec in SALES_SUMMARIES:
            warehouse.table(spec).empty_partitions(removed_months)
        if dims_version != state_table.bookmark:
            _refresh_dimension_attributes(warehouse, dims, unchanged_months)
    state_df = create_control_df(
        warehouse.spark, unchanged + refreshed, AGGREGATED_PARTITIONS.schema
    )
    state_table.replace(state_df, bookmark=dims_version)
    return sum(entry["facts"] for entry in refreshed) - sum(
        entry["facts"] for entry in stale
    )


def _refresh_dimension_attributes(
    warehouse: Warehouse, dims: Dimensions, months: Collection[date]
) -> None:
    """Rejoin stored aggregates to current regions and categories, and overwrite changed months."""

    def read_summary(spec: TableSpec) -> DataFrame:
        return warehouse.read(spec).filter(F.col("sale_month").isin(*months))

    def overwrite_stale_months(spec: TableSpec, df: DataFrame) -> None:
        month_rows = (
            df.exceptAll(read_summary(spec)).select("sale_month").distinct().collect()
        )
        if stale_months := [month for (month,) in month_rows]:
            updated_df = materialize(df.filter(F.col("sale_month").isin(stale_months)))
            warehouse.table(spec).replace_partitions(updated_df)

    daily_totals = summaries.with_store_attributes(
        read_summary(DAY_BY_STORE).drop("store_id", "region"), dims.store
    )
    category_totals = summaries.roll_up_by_category(
        read_summary(MONTH_BY_PRODUCT), dims.product
    )
    run_concurrently(
        warehouse.spark,
        lambda: overwrite_stale_months(DAY_BY_STORE, daily_totals),
        lambda: overwrite_stale_months(MONTH_BY_CATEGORY, category_totals),
    )


def add_to_product_totals(warehouse: Warehouse, facts: DataFrame) -> DataFrame:
    """Add complete fact batches, in load order, to the running totals per month and product.

    Historical facts are not read. Each stored row carries a load-time watermark, and facts at or
    before their month's watermark are skipped. Totals and watermark are written together, so the
    update is idempotent, even when retried after a partial failure. Only months with new facts are
    rewritten.
    """
    table = warehouse.table(RUNNING_PRODUCT_TOTALS)
    incoming_df = facts.select(
        summaries.sale_month(),
        "product_key",
        F.lit(1).cast("long").alias("facts"),
        "quantity",
        "net_revenue",
        "gross_profit",
        F.col("transaction_date").alias("last_sale"),
        F.col("load_date").alias("loaded_through"),
    )
    if not table.exists():
        return table.replace(_aggregate_product_totals(incoming_df)).read()

    existing_df = table.read()
    # Small enough to broadcast: one row per calendar month.
    watermarks = F.broadcast(
        existing_df.groupBy("sale_month").agg(F.expr("max(loaded_through) _covered"))
    )
    new_df = enrich(incoming_df, watermarks, "sale_month").filter(
        "_covered IS NULL OR loaded_through > _covered"
    )
    delta_df = materialize(_aggregate_product_totals(new_df))
    if months := [
        row.sale_month for row in delta_df.select("sale_month").distinct().collect()
    ]:
        affected_df = existing_df.filter(F.col("sale_month").isin(months))
        table.replace_partitions(
            _aggregate_product_totals(affected_df.unionByName(delta_df))
        )
    return table.read()


def _aggregate_product_totals(df: DataFrame) -> DataFrame:
    return df.groupBy("sale_month", "product_key").agg(
        F.sum("facts").alias("facts"),
        F.sum("quantity").alias("quantity"),
        *totals("net_revenue", "gross_profit"),
        F.max("last_sale").alias("last_sale"),
        F.max("loaded_through").alias("loaded_through"),
    )


def write_buyer_sketches(
    warehouse: Warehouse, facts: DataFrame, dims: Dimensions
) -> DataFrame:
    """Write one sketch per day and region for estimating distinct buyers over any period."""
    sketches = summaries.daily_buyer_sketches(facts, dims.store, dims.customer)
    return warehouse.table(BUYER_SKETCHES).replace(sketches).read()
