"""Tests for fact table loads, table statistics and downstream summary tables."""

from dataclasses import replace
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    NEXT_RUN_TS,
    RUN_TS,
    get_file_mtimes,
    dimensions,
    table,
    values_as_strings,
    values,
)
from tillhouse.errors import DataError
from tillhouse.operators.statistics import table_statistics
from tillhouse.plans import sales_facts, summaries
from tillhouse.plans.cleansing import audit_foreign_keys
from tillhouse.plans.inventory_facts import snapshots_updated_since, load_inventory
from tillhouse.plans.maintenance import compact, read_statistics, refresh_statistics
from tillhouse.sources.flat_files import read_rejects
from tillhouse.tables import DIM_PRODUCT, DIM_STORE, FACT_INVENTORY, FACT_SALES

MEASURES = ("revenue", "discount_amount", "cost", "gross_profit", "net_revenue")


@pytest.fixture
def dims(spark):
    return dimensions(spark)


@pytest.fixture
def stocked(spark, warehouse):
    """Return a warehouse seeded with one sales fact: transaction T0 on 1 June 2023."""
    warehouse.table(FACT_SALES).replace(table(spark, "fact_sales", {}))
    return warehouse


def sales(spark, **rows_by_id):
    return table(
        spark,
        "pos_sales",
        *[{"transaction_id": txn_id, **row} for txn_id, row in rows_by_id.items()],
    )


def test_merge_and_recent_sales_loads_differ_in_net_revenue_and_cost(
    spark, warehouse, dims
):
    staged_df = sales(
        spark,
        a={},
        b={"quantity": 1, "unit_price": "10.05", "total_amount": "9.05"},
        c={
            "quantity": 2,
            "unit_price": "5.00",
            "discount": None,
            "total_amount": "9.99",
        },
    )
    assert values_as_strings(
        sales_facts.merge_sales(warehouse, staged_df, dims, RUN_TS), *MEASURES
    ) == [
        ("10.00", None, "24.00", "-14.00", "9.99"),
        ("10.05", "1.01", "12.00", "-1.95", "9.05"),
        ("60.00", "6.00", "36.00", "24.00", "54.00"),
    ]
    assert values_as_strings(
        sales_facts.load_recent_sales(warehouse, staged_df, dims, RUN_TS), *MEASURES
    ) == [
        ("10.00", None, None, None, "10.00"),
        ("10.05", "1.01", None, None, "9.04"),
        ("60.00", "6.00", None, None, "54.00"),
    ]
    assert values(warehouse.read(FACT_SALES), "sales_key") == [1, 2, 3, 4, 5, 6]


def test_each_staged_row_is_loaded_or_quarantined_exactly_once(spark, stocked, dims):
    rejects_by_reason = {
        "not_positive": {"quantity": None},
        "unknown_date": {"transaction_date": "2031-01-01"},
        "unknown_store": {"store_id": "s1"},
        "unknown_product": {"product_id": "P1 "},
        "amount_out_of_range": {
            "quantity": 2**31 - 1,
            "unit_price": "9999999999999999.99",
        },
        "missing_net_revenue": {"total_amount": None},
    }
    staged_df = sales(
        spark, T0={}, guest={"customer_id": None}, T1={}, **rejects_by_reason
    )
    staged_df = staged_df.union(sales(spark, T1={}))
    mtimes_before = get_file_mtimes(stocked.table(FACT_SALES).path)

    sales_facts.merge_sales(stocked, staged_df, dims, RUN_TS)
    assert dict(
        values(stocked.quarantine("fact_sales").read(), "transaction_id", "reason")
    ) == {
        **{reason: reason for reason in rejects_by_reason},
        "T0": "already_loaded",
        "T1": "duplicate",
    }
    assert sales_facts.merge_sales(stocked, staged_df, dims, NEXT_RUN_TS).count() == 0
    loaded_rows = values(
        stocked.read(FACT_SALES), "sales_key", "transaction_id", "customer_key"
    )
    assert loaded_rows == [(7, "T0", 100), (8, "T1", 100), (9, "guest", -1)]
    assert (
        mtimes_before.items() <= get_file_mtimes(stocked.table(FACT_SALES).path).items()
    )


def test_statistics_stay_current_for_each_load_mode(spark, stocked, dims):
    def assert_statistics_current():
        expected_df = table_statistics(stocked.read(FACT_SALES))
        assert values(read_statistics(stocked, FACT_SALES)) == values(expected_df)

    sales_facts.merge_sales(stocked, sales(spark, a={}), dims, RUN_TS)
    sales_facts.append_new_sales(stocked, sales(spark, b={"quantity": 9}), dims, RUN_TS)
    refresh_statistics(stocked, FACT_SALES)
    assert_statistics_current()
    sales_facts.restate_sales_days(
        stocked, sales(spark, c={"quantity": 2}), dims, RUN_TS
    )
    refresh_statistics(stocked, FACT_SALES)
    assert_statistics_current()
    sales_facts.reload_sales(stocked, sales(spark, d={}), dims, RUN_TS)
    assert_statistics_current()
    assert values(stocked.read(FACT_SALES), "transaction_id") == ["d"]


def test_failed_reload_preserves_existing_facts(spark, stocked, dims):
    failing_dim_df = dims.customer.withColumn(
        "is_current", F.raise_error("email").cast("boolean")
    )
    with pytest.raises(Exception, match="USER_RAISED_EXCEPTION"):
        sales_facts.reload_sales(
            stocked, sales(spark, a={}), replace(dims, customer=failing_dim_df), RUN_TS
        )
    assert values(stocked.read(FACT_SALES), "transaction_id") == ["T0"]


def test_restating_a_day_does_not_rewrite_other_partitions(spark, stocked, dims):
    mtimes_before = get_file_mtimes(stocked.table(FACT_SALES).path)
    for staged_df in (
        sales(spark, a={}, b={}),
        sales(spark, b={}, c={}),
        sales(spark, b={}, c={}),
    ):
        sales_facts.restate_sales_days(stocked, staged_df, dims, RUN_TS)
    assert values(stocked.read(FACT_SALES), "transaction_id") == ["T0", "b", "c"]
    assert (
        mtimes_before.items() <= get_file_mtimes(stocked.table(FACT_SALES).path).items()
    )


def test_load_recent_sales_writes_rejects_and_can_fail_on_lookup_miss(
    spark, warehouse, dims
):
    staged_df = sales(spark, good={}, void={"unit_price": 0}, stray={"store_id": "S9"})
    with pytest.raises(DataError, match="stray: unknown_store"):
        sales_facts.load_recent_sales(
            warehouse, staged_df, dims, RUN_TS, fail_on_miss=True
        )
    assert not warehouse.table(FACT_SALES).exists()

    sales_facts.load_recent_sales(warehouse, staged_df, dims, RUN_TS)
    schema = staged_df.withColumn("reason", F.lit("")).schema
    rejects_df = read_rejects(
        spark, warehouse.error_folder("invalid_sales"), RUN_TS.date(), schema
    )
    assert values(rejects_df, "transaction_id", "reason") == [("void", "not_positive")]
    assert values(warehouse.quarantine("fact_sales").read(), "transaction_id") == [
        "stray",
        "void",
    ]
    assert values(warehouse.read(FACT_SALES), "transaction_id") == ["good"]


def test_compaction_writes_balanced_range_partitioned_files(spark, warehouse):
    rows = [
        {"sales_key": n, "store_key": max(n * 7 % 30, 10), "product_key": n % 3}
        for n in range(400)
    ]
    fact_table = warehouse.table(FACT_SALES).replace(
        table(spark, "fact_sales", *rows).repartition(20)
    )
    original_df = fact_table.read()
    assert values(compact(fact_table, rows_per_file=100)) == values(original_df)

    files = [
        pq.read_table(path).to_pylist()
        for path in sorted(get_file_mtimes(fact_table.path))
    ]
    sort_keys = [
        (row["store_key"], row["product_key"]) for file in files for row in file
    ]
    assert sort_keys == sorted(sort_keys)
    assert len(files) == 4 and all(80 <= len(file) <= 120 for file in files)


@pytest.mark.parametrize(("on_hand", "days"), [(30, 15), (1, 0), (-1, -1)])
def test_days_of_supply_uses_trailing_four_weeks_of_sales(
    spark, warehouse, dims, on_hand, days
):
    stock_rows = [
        {"quantity_on_hand": on_hand, "snapshot_date": d}
        for d in ("2023-06-01", "2024-01-15")
    ]
    sales_df = sales(
        spark,
        before={"transaction_date": "2023-12-18 23:59", "quantity": 500},
        first={"transaction_date": "2023-12-19 00:00", "quantity": 50},
        last={"transaction_date": "2024-01-15 23:59", "quantity": 6},
        elsewhere={"store_id": "S2", "quantity": 500},
    )
    facts_df = load_inventory(
        warehouse, table(spark, "stock_levels", *stock_rows), dims, RUN_TS, sales_df
    )
    assert values(facts_df, "date_key", "days_of_supply", "inventory_value") == [
        (20230601, None, on_hand * 12),
        (20240115, days, on_hand * 12),
    ]


def test_recount_overwrites_partition_even_if_all_rows_are_rejected(
    spark, warehouse, dims
):
    initial_rows = [
        {"snapshot_date": f"2024-01-0{d}", "extract_date": "2024-01-03"}
        for d in (1, 2, 3)
    ]
    recount_rows = [
        {"snapshot_date": "2024-01-02", "quantity_on_hand": 4},
        {"snapshot_date": "2024-01-03", "quantity_on_hand": "9999999999"},
    ]
    load_inventory(warehouse, table(spark, "stock_levels", *initial_rows), dims, RUN_TS)
    first_partition_path = (
        f"{warehouse.table(FACT_INVENTORY).path}/snapshot_date=2024-01-01"
    )
    mtimes_before = get_file_mtimes(first_partition_path)

    updated_df = snapshots_updated_since(
        table(spark, "stock_levels", *initial_rows, *recount_rows), datetime(2024, 1, 9)
    )
    for _ in range(2):
        load_inventory(warehouse, updated_df, dims, NEXT_RUN_TS)
    facts_df = warehouse.read(FACT_INVENTORY)
    assert values(facts_df, "day(snapshot_date)", "quantity_on_hand") == [
        (1, 30),
        (2, 4),
    ]
    assert len(set(values(facts_df, "inventory_key"))) == 2
    assert mtimes_before and get_file_mtimes(first_partition_path) == mtimes_before
    assert values_as_strings(
        warehouse.quarantine("fact_inventory").read(), "quantity_on_hand", "reason"
    ) == [("9999999999.000", "unconvertible_quantity_on_hand")]


def test_incremental_summary_refresh_matches_full_rebuild_and_fact_totals(
    spark, stocked
):
    specs = (
        summaries.DAY_BY_STORE,
        summaries.MONTH_BY_CATEGORY,
        summaries.MONTH_BY_SEGMENT,
    )
    assert summaries.refresh_summaries(stocked) == 1

    stocked.table(DIM_STORE).replace(table(spark, "dim_store", {}))
    stocked.table(DIM_PRODUCT).replace(table(spark, "dim_product", {}))
    new_fact = {
        "sales_key": 8,
        "transaction_date": "2023-07-09",
        "store_key": 99,
        "product_key": 99,
    }
    stocked.table(FACT_SALES).append(table(spark, "fact_sales", new_fact))
    assert [summaries.refresh_summaries(stocked) for _ in range(2)] == [1, 0]
    refreshed_rows = [values(stocked.read(spec)) for spec in specs]

    summaries.write_summaries(stocked, stocked.read(FACT_SALES), stocked.dimensions())
    assert refreshed_rows == [values(stocked.read(spec)) for spec in specs]
    for spec in specs:
        assert values(stocked.read(spec), "sum(facts)", "sum(net_revenue)") == [(2, 40)]


def test_summaries_reflect_dimension_changes_and_emptied_partitions(spark, stocked):
    july_fact = {"sales_key": 8, "date_key": 20230709, "transaction_date": "2023-07-09"}
    fact_table = stocked.table(FACT_SALES).append(table(spark, "fact_sales", july_fact))
    summaries.refresh_summaries(stocked)
    stocked.table(DIM_STORE).replace(table(spark, "dim_store", {"region": "Hills"}))
    stocked.table(DIM_PRODUCT).replace(
        table(spark, "dim_product", {"category": "Toys"})
    )
    fact_table.empty_partitions([20230709])
    assert summaries.refresh_summaries(stocked) == -1
    assert values(stocked.read(summaries.DAY_BY_STORE), "region", "facts") == [
        ("Hills", 1)
    ]
    assert values(stocked.read(summaries.MONTH_BY_CATEGORY), "category", "facts") == [
        ("Toys", 1)
    ]


def test_foreign_key_audit_detects_orphaned_inventory_facts(spark, warehouse, dims):
    valid_df = load_inventory(warehouse, table(spark, "stock_levels", {}), dims, RUN_TS)
    invalid_df = valid_df.withColumns(
        {"date_key": F.lit(19000101), "store_key": F.lit(-1)}
    )
    facts_df = valid_df.union(invalid_df)
    report_df = audit_foreign_keys(
        warehouse, "fact_inventory", facts_df, dims, "inventory_value", RUN_TS
    )
    assert values(report_df) == [
        ("date_key", 2, 1, 1, 360),
        ("product_key", 2, 0, 0, 0),
        ("store_key", 2, 1, 1, 360),
    ]
    orphans_df = warehouse.quarantine("fact_inventory_orphans").read()
    assert values(orphans_df, "broken_keys") == ["date_key,store_key"]


def test_running_totals_rewrite_only_affected_months_and_are_idempotent(
    spark, warehouse
):
    may_fact = {"transaction_date": "2023-05-01"}
    summaries.add_to_product_totals(
        warehouse, table(spark, "fact_sales", may_fact, {}, {"product_key": 11})
    )
    may_partition_path = f"{warehouse.table(summaries.RUNNING_PRODUCT_TOTALS).path}/sale_month=2023-05-01"
    mtimes_before = get_file_mtimes(may_partition_path)

    for _ in range(2):
        totals_df = summaries.add_to_product_totals(
            warehouse, table(spark, "fact_sales", {"load_date": RUN_TS})
        )
    monthly_totals = values(
        totals_df, "month(sale_month)", "product_key", "facts", "gross_profit"
    )
    assert monthly_totals == [(5, 10, 1, None), (6, 10, 2, None), (6, 11, 1, None)]
    assert mtimes_before and get_file_mtimes(may_partition_path) == mtimes_before
