"""Tests for the physical plan properties that determine whether a job scales."""

import re
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tests.support import get_executed_plan, settings, table, values
from tillhouse.operators.lookups import lookup_customer_key
from tillhouse.operators.routing import after_watermark
from tillhouse.plans.summaries import refresh_summaries
from tillhouse.queries import (
    customer_history,
    inventory,
    pricing,
    reconciliation,
    reports,
)
from tillhouse.queries.common import (
    read_landed_orders,
    read_landed_prices,
    read_landed_sales,
)
from tillhouse.queries.sales_loads import assign_sales_keys
from tillhouse.session import MAX_BROADCAST_ROWS_SETTING
from tillhouse.sources.landing import scan_table
from tillhouse.tables import FACT_SALES

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def data_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture
def stored_plans(spark, monkeypatch):
    """Capture the plans of checkpointed DataFrames, since checkpointing truncates lineage."""
    plans, dataframe_cls = [], type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_spy(df):
        plans.append(get_executed_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    return plans


def test_watermark_filter_is_pushed_down_to_parquet_scan(spark, data_dir):
    sales = scan_table(spark, data_dir, "pos_sales")
    new_sales = after_watermark(sales, "transaction_date", datetime(2024, 1, 1)).select(
        "quantity"
    )
    plan = get_executed_plan(new_sales)
    assert "GreaterThan(transaction_date,2024-01-01T00:00)" in plan
    assert "ReadSchema: struct<transaction_date:timestamp_ntz,quantity:int>" in plan


def test_report_prunes_unused_columns(spark, data_dir):
    plan = get_executed_plan(reports.sales_by_fiscal_period(spark, data_dir))
    assert "ReadSchema: struct<date_key:int,net_revenue:decimal(18,2)>" in plan


def test_transactions_are_partially_deduplicated_before_single_shuffle(spark, data_dir):
    plan = get_executed_plan(read_landed_sales(spark, data_dir))
    assert plan.count("Exchange") == 1
    assert re.search(r"Exchange.*WindowGroupLimit[^\n]*Partial", plan, re.DOTALL)


def test_order_json_and_price_csv_are_parsed_once(spark, data_dir):
    assert (
        get_executed_plan(
            read_landed_orders(spark, data_dir).where("total_amount > 0")
        ).count("from_json")
        == 1
    )
    assert get_executed_plan(read_landed_prices(spark, data_dir)).count("from_csv") == 1


def test_shuffled_lookup_uses_skew_join_for_hot_key_mixed_with_nulls(spark):
    id_sql = "CASE pmod(id, 3) WHEN 0 THEN NULL WHEN 1 THEN '7' ELSE string(id) END AS customer_id"
    sales = spark.range(60_000, numPartitions=8).selectExpr(
        id_sql, "md5(string(id)) AS payload"
    )
    dim = spark.range(1000).selectExpr(
        "id AS customer_key", "string(id) AS customer_id", "true AS is_current"
    )
    skew_join_conf = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, {**NO_BROADCAST_CONF, **skew_join_conf}):
        assert "skew=true" in get_executed_plan(lookup_customer_key(sales, dim))


def test_null_customer_ids_are_evenly_partitioned_without_aqe(spark):
    id_sql = "IF(id < 9, '7', NULL) AS customer_id"
    sales = spark.range(40_000, numPartitions=1).selectExpr("id", id_sql)
    dim = spark.range(9).selectExpr(
        "id customer_key", "string(id) customer_id", "true is_current"
    )
    with settings(spark, {**NO_BROADCAST_CONF, "spark.sql.adaptive.enabled": "false"}):
        keyed = lookup_customer_key(sales, dim)
        assert (
            max(values(keyed.groupBy(F.spark_partition_id()).count(), "count")) < 6_000
        )
        assert values(keyed.groupBy("customer_key").count()) == [(-1, 39_991), (7, 9)]


def test_summary_refresh_prunes_partitions_to_changed_month(
    spark, warehouse, stored_plans
):
    july_sale = {"date_key": 20230709, "transaction_date": "2023-07-09"}
    mismatched_date_sale = {"date_key": 19000101, "transaction_date": "2023-07-01"}
    facts = warehouse.table(FACT_SALES).replace(
        table(spark, "fact_sales", {}, mismatched_date_sale)
    )
    refresh_summaries(warehouse)
    facts.append(table(spark, "fact_sales", july_sale))
    stored_plans.clear()
    refresh_summaries(warehouse)
    (days,) = re.findall(
        r"PartitionFilters: \[date_key#\d+ IN \((.*?)\)\]", "".join(stored_plans)
    )
    assert sorted(days.split(",")) == ["19000101", "20230709"]


@pytest.mark.parametrize(
    "query",
    [
        reports.sales_by_year_region_category,
        reports.monthly_category_sales,
        reports.sales_by_tier_at_sale_time,
        reports.customer_value_across_channels,
        reports.top_products_by_region,
        pricing.margin_at_supplier_cost,
        inventory.reorder_report,
        reconciliation.diff_rebuilt_facts,
        customer_history.classify_customer_changes,
        assign_sales_keys,
    ],
)
def test_plan_avoids_unscalable_operators_and_python_udfs(
    spark, data_dir, query, stored_plans
):
    with settings(spark, {**NO_BROADCAST_CONF, MAX_BROADCAST_ROWS_SETTING: "0"}):
        plan = "\n".join([get_executed_plan(query(spark, data_dir)), *stored_plans])
    assert not re.search("Broadcast|CartesianProduct|Python|InPandas|InArrow", plan)
    assert not re.search(
        r"Window [^\n]*\n(?:[^\n]*\n){1,2}[^\n]*Exchange SinglePartition", plan
    )
