"""End-to-end warehouse runs: bootstrap, initial and incremental nightly loads, and validation."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_literal
from tillhouse.functions.money import totals
from tillhouse.operators.calendar import Calendar
from tillhouse.operators.columns import union_branches
from tillhouse.operators.keys import get_max_key
from tillhouse.operators.load_checks import LoadAuditInputs
from tillhouse.operators.summaries import with_store_attributes, sale_day, sales_summary
from tillhouse.plans.arrivals import PROCESSED_ITEMS
from tillhouse.plans.bookmarks import ARRIVAL_COLUMNS, WATERMARK_COLUMNS, Watermarks
from tillhouse.plans.bootstrap import LEGACY_TABLES, bootstrap
from tillhouse.plans.nightly import (
    SOURCE_NAMES,
    SOURCES_WITHOUT_CHANGE_FEED,
    Sources,
    run_nightly,
)
from tillhouse.plans.validation import audit_loads
from tillhouse.queries.common import (
    RUN_TS,
    WATERMARK,
    read_landed_dimensions,
    create_empty_warehouse,
    create_seeded_warehouse,
)
from tillhouse.sources.landing import scan_table, scan_tables
from tillhouse.tables import CORE_TABLES, DIM_PRODUCT, DIM_STORE, FACT_SALES

EARLIER_RUNS = (datetime(2023, 12, 21, 2), datetime(2023, 12, 22, 2))


class SimulatedFailure(Exception):
    """Failure injected into a nightly run to verify that it can be restarted."""


def bootstrap_warehouse(
    spark: SparkSession,
    data_dir: str,
    run_ts: datetime = RUN_TS,
    watermark: datetime = WATERMARK,
) -> DataFrame:
    """Bootstrap a warehouse from the legacy tables and return each core table's row count."""
    warehouse = create_empty_warehouse(spark)
    legacy_dfs = {
        spec: scan_table(spark, data_dir, spec.name) for spec in LEGACY_TABLES
    }
    bootstrap(warehouse, legacy_dfs, run_ts, watermark)
    return union_branches(
        *[
            warehouse.read(spec).selectExpr(
                f"'{spec.layer}' AS layer",
                f"'{spec.name}' AS table_name",
                "count(*) AS row_count",
            )
            for spec in CORE_TABLES
        ]
    )


def nightly_warehouse_refresh(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Run the nightly pipeline on a warehouse copy and aggregate sales facts by day and store."""
    root = create_seeded_warehouse(spark, data_dir, *LEGACY_TABLES).root
    warehouse = run_nightly(
        spark,
        Sources.landed(spark, data_dir, SOURCES_WITHOUT_CHANGE_FEED),
        root,
        run_ts,
    )
    facts = with_store_attributes(warehouse.read(FACT_SALES), warehouse.read(DIM_STORE))
    daily_summary = sales_summary(facts, [sale_day(), "store_id"])
    return daily_summary.select(
        "sale_day", "store_id", "facts", "quantity", "net_revenue"
    )


def nightly_restart_after_failure(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Test recovery by failing a nightly run after the fact load and restarting it.

    Counts facts, transactions and keys by load date and sale day to expose any duplicates.
    """
    root = create_seeded_warehouse(spark, data_dir, *LEGACY_TABLES).root
    sources = Sources.landed(spark, data_dir, only=("pos_sales", "crm_customers"))

    def fail_after_facts(phase: str) -> None:
        if phase == "facts":
            raise SimulatedFailure("stopped after writing the facts")

    with suppress(SimulatedFailure):
        run_nightly(spark, sources, root, run_ts, after_phase=fail_after_facts)
    facts = run_nightly(spark, sources, root, run_ts).read(FACT_SALES)
    # Aggregate separately to avoid shuffling partial sums with every distinct ID and key.
    grouped_facts = facts.groupBy("load_date", sale_day())
    partial_aggs = union_branches(
        grouped_facts.agg(F.count("*").alias("facts"), *totals("net_revenue")),
        grouped_facts.agg(F.count_distinct("transaction_id").alias("transactions")),
        grouped_facts.agg(F.count_distinct("sales_key").alias("sales_keys")),
    )
    counts = [
        F.sum(name).alias(name) for name in ("facts", "transactions", "sales_keys")
    ]
    return partial_aggs.groupBy("load_date", "sale_day").agg(
        *counts, *totals("net_revenue")
    )


def nightly_second_night(
    spark: SparkSession,
    data_dir: str,
    earlier_runs: Sequence[datetime] = EARLIER_RUNS,
    run_ts: datetime = RUN_TS,
) -> DataFrame:
    """Run consecutive nightly loads on the data available at each run and return the new facts.

    Each run resumes from persisted warehouse state, so ``load_date`` shows when a late-arriving
    sale, or one with a late-arriving store or product, was loaded. The final run reads all data.
    """
    warehouse = create_seeded_warehouse(spark, data_dir, *LEGACY_TABLES)
    max_legacy_key = get_max_key(scan_table(spark, data_dir, "fact_sales"), "sales_key")
    sources = Sources.landed(spark, data_dir)
    calendar = Calendar.for_run(run_ts)
    arrival_columns = WATERMARK_COLUMNS | ARRIVAL_COLUMNS
    for earlier_ts in earlier_runs:
        available_sources = {
            name: df.filter(
                F.col(arrival_columns[name]) <= timestamp_literal(earlier_ts)
            )
            for name, df in sources.given().items()
        }
        run_nightly(
            spark, Sources(**available_sources), warehouse.root, earlier_ts, calendar
        )
    run_nightly(spark, sources, warehouse.root, run_ts, calendar)

    new_facts = warehouse.read(FACT_SALES).filter(F.col("sales_key") > max_legacy_key)
    products = warehouse.read(DIM_PRODUCT).select("product_key", "product_id")
    enriched_facts = with_store_attributes(new_facts, warehouse.read(DIM_STORE)).join(
        products, "product_key"
    )
    sale_columns = [
        "store_id",
        "product_id",
        "transaction_date",
        "quantity",
        "net_revenue",
    ]
    return enriched_facts.select("transaction_id", "load_date", *sale_columns)


def nightly_changes_only(
    spark: SparkSession,
    data_dir: str,
    run_ts: datetime = RUN_TS,
    watermark: datetime = WATERMARK,
) -> DataFrame:
    """Run a nightly load on data that arrived after the watermark and list the processed items."""
    warehouse = create_seeded_warehouse(spark, data_dir, *LEGACY_TABLES)
    Watermarks(warehouse).seed(watermark, watermark, SOURCE_NAMES)
    run_nightly(
        spark, Sources.landed(spark, data_dir, SOURCE_NAMES), warehouse.root, run_ts
    )
    return warehouse.read(PROCESSED_ITEMS).drop("batch")


def validate_nightly_loads(
    spark: SparkSession, data_dir: str, run_ts: datetime = RUN_TS
) -> DataFrame:
    """Audit each past load for missing or duplicate sales, orphans and invalid SCD2 versions."""
    staged_sales, facts = scan_tables(spark, data_dir, "pos_sales", "fact_sales")
    dims = read_landed_dimensions(spark, data_dir, run_ts)
    audit_inputs = LoadAuditInputs(
        staged_sales, facts, other_facts=facts.limit(0), versions=dims.customer
    )
    return audit_loads(create_empty_warehouse(spark), audit_inputs, dims, run_ts)
