"""Incremental loading: watermarks, change feeds, backfills and summary refreshes."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_literal
from tillhouse.functions.money import totals
from tillhouse.operators.changes import get_versions_as_of
from tillhouse.operators.columns import union_branches
from tillhouse.operators.increments import high_water, late_arrivals, watermark_progress
from tillhouse.plans import feeds
from tillhouse.plans.backfill import Backfill
from tillhouse.plans.bookmarks import WATERMARK_COLUMNS, Watermarks
from tillhouse.plans.summaries import add_to_product_totals
from tillhouse.queries.common import RUN_TS, WATERMARK, create_empty_warehouse
from tillhouse.session import materialize
from tillhouse.sources.landing import scan_table, scan_tables

FEED_CUTOFF = datetime(2024, 1, 14)
FIRST_SUMMARY_BEFORE = datetime(2023, 8, 15)


def _get_watermarked_sources(
    spark: SparkSession, data_dir: str
) -> dict[str, DataFrame]:
    """Return the rows that advance each source's watermark. For sales, only POS rows count."""
    sources = {name: scan_table(spark, data_dir, name) for name in WATERMARK_COLUMNS}
    return {
        **sources,
        "pos_sales": sources["pos_sales"].filter("source_system = 'POS'"),
    }


def advance_watermarks(
    spark: SparkSession,
    data_dir: str,
    run_ts: datetime = RUN_TS,
    watermark: datetime = WATERMARK,
) -> DataFrame:
    """Advance each source's watermark to its latest timestamp, ignoring rows after ``run_ts``."""
    watermarks = Watermarks(create_empty_warehouse(spark))
    watermarks.seed(watermark, run_ts)
    progress_dfs = [
        watermark_progress(
            df, WATERMARK_COLUMNS[source], watermarks.get(source), run_ts
        ).withColumn("source_table", F.lit(source))
        for source, df in _get_watermarked_sources(spark, data_dir).items()
    ]
    progress = materialize(union_branches(*progress_dfs))
    watermarks.advance(
        {row.source_table: row.newest for row in progress.collect()}, run_ts
    )
    return (
        watermarks.read()
        .join(progress, "source_table")
        .select(
            "source_table",
            "watermark_column",
            "old_value",
            "watermark_value",
            "new_rows",
            "future_rows",
            "last_update_date",
        )
    )


def staged_high_water_marks(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Return each source's max timestamp, overall and up to ``run_ts``, for watermark recovery."""
    high_water_marks = [
        high_water(df, WATERMARK_COLUMNS[name], run_ts).selectExpr(
            f"'{name}' source_table", "*"
        )
        for name, df in _get_watermarked_sources(spark, data_dir).items()
    ]
    return union_branches(*high_water_marks)


def modified_customers_feed(
    spark: SparkSession, data_dir: str, watermark: datetime = WATERMARK
) -> DataFrame:
    """Publish customer records modified after the watermark, numbered oldest first."""
    customers = scan_table(spark, data_dir, "crm_customers")
    return feeds.publish_modified_customers(
        create_empty_warehouse(spark), customers, watermark
    )


def customer_change_feed(
    spark: SparkSession,
    data_dir: str,
    watermark: datetime = WATERMARK,
    cutoff: datetime = FEED_CUTOFF,
) -> DataFrame:
    """Publish net inserts, updates and deletes between the CDC versions as of two timestamps."""
    changes, customers = scan_tables(spark, data_dir, "crm_changes", "crm_customers")
    from_version, to_version = get_versions_as_of(changes, watermark, cutoff)
    return feeds.publish_customer_changes(
        create_empty_warehouse(spark), changes, customers, from_version, to_version
    )


def backfill_sales_slices(
    spark: SparkSession, data_dir: str, days: int = 28, origin: datetime = WATERMARK
) -> DataFrame:
    """Backfill all sales in time slices and return the staged totals for each slice.

    The backfill stops after the first slice, resumes, then reloads that slice, so the totals
    also verify that resuming and reloading neither drop nor duplicate rows.
    """
    sales = scan_table(spark, data_dir, "pos_sales")
    backfill = Backfill(
        create_empty_warehouse(spark),
        "backfilled_sales",
        sales,
        "transaction_date",
        days,
        origin.date(),
    )
    if initial_slices := backfill.run(stop_after=1):
        backfill.run()
        backfill.load(initial_slices)
    return (
        backfill.staged()
        .groupBy("slice_start", "slice_end")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("transaction_id").alias("transactions"),
            *totals("total_amount"),
        )
    )


def refresh_summary_incrementally(
    spark: SparkSession, data_dir: str, initial_cutoff: datetime = FIRST_SUMMARY_BEFORE
) -> DataFrame:
    """Build monthly product totals from loads before the cutoff, then merge in later loads.

    The update is applied twice to simulate a retry; it is idempotent, so the retry is a no-op.
    """
    warehouse = create_empty_warehouse(spark)
    facts = scan_table(spark, data_dir, "fact_sales")
    is_initial_load = F.col("load_date") < timestamp_literal(initial_cutoff)
    for load_filter in (is_initial_load, ~is_initial_load, ~is_initial_load):
        summary = add_to_product_totals(warehouse, facts.filter(load_filter))
    return summary.drop("loaded_through")


def late_sales_report(
    spark: SparkSession, data_dir: str, lookback_days: int = 3
) -> DataFrame:
    """Count late-arriving sales a watermark would miss per extract, with and without lookback."""
    return late_arrivals(
        scan_table(spark, data_dir, "pos_sales"), timedelta(days=lookback_days)
    )
