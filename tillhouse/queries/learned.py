"""Machine learning jobs, validated by accuracy metrics rather than reference SQL."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import truncate_to_day
from tillhouse.models.demand import forecast_units
from tillhouse.models.load_anomalies import build_nightly_series, score_anomalies
from tillhouse.models.matching import match_customers
from tillhouse.models.segments import predict_segments
from tillhouse.models.value_groups import assign_value_groups, build_rfm_profiles
from tillhouse.operators.customers import dedupe_customers
from tillhouse.operators.sales import daily_units
from tillhouse.plans.cleansing import merge_customers
from tillhouse.queries.common import read_landed_sales, create_empty_warehouse
from tillhouse.session import materialize
from tillhouse.sources.landing import scan_table, scan_tables
from tillhouse.specs import TableSpec

HISTORY_START = date(2023, 9, 1)
HISTORY_END = date(2023, 12, 31)
TRAIN_ON_CREATED_BEFORE = date(2023, 1, 1)

MATCH_WEIGHTS = TableSpec("models", "customer_match_weights")


def _read_latest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe_customers(scan_table(spark, data_dir, "crm_customers"))


def forecast_store_demand(
    spark: SparkSession,
    data_dir: str,
    first_day: date = HISTORY_START,
    last_day: date = HISTORY_END,
    horizon_days: int = 14,
) -> DataFrame:
    """Return daily forecast and actual units for each active store after ``last_day``."""
    daily_sales = materialize(
        daily_units(read_landed_sales(spark, data_dir), "store_id")
    )
    stores = scan_table(spark, data_dir, "dim_store").filter("is_active")
    forecast = forecast_units(daily_sales, stores, first_day, last_day, horizon_days)
    actual = daily_sales.withColumnRenamed("sale_day", "forecast_day")
    return forecast.join(actual, ["store_id", "forecast_day"], "left").selectExpr(
        "store_id",
        "forecast_day",
        "coalesce(units, 0) AS actual_units",
        "forecast_units",
    )


def predict_customer_segment(
    spark: SparkSession, data_dir: str, created_before: date = TRAIN_ON_CREATED_BEFORE
) -> DataFrame:
    """Predict each customer's segment, training on labeled customers created before the cutoff."""
    is_training = F.isnotnull("segment") & (
        truncate_to_day("created_date") < F.lit(created_before)
    )
    customers = _read_latest_customers(spark, data_dir).select(
        "customer_id",
        "segment",
        is_training.alias("is_training"),
        "loyalty_tier",
        "loyalty_points",
    )
    predictions = predict_segments(materialize(customers), "is_training")
    return predictions.drop("loyalty_tier", "loyalty_points")


def cluster_customers_by_spend(
    spark: SparkSession, data_dir: str, num_clusters: int = 4
) -> DataFrame:
    """Cluster buyers into value groups by recency, frequency and monetary value (RFM)."""
    facts, customers = scan_tables(spark, data_dir, "fact_sales", "dim_customer")
    return assign_value_groups(
        materialize(build_rfm_profiles(facts, customers)), num_clusters
    )


def learned_customer_matching(
    spark: SparkSession, data_dir: str, threshold: float = 0.9
) -> DataFrame:
    """Map each customer ID to the same person's lowest ID using probabilistic record linkage."""
    warehouse = create_empty_warehouse(spark)
    customers = materialize(_read_latest_customers(spark, data_dir))
    model, matches = match_customers(customers, threshold)
    warehouse.table(MATCH_WEIGHTS).replace(model.weights(spark))
    return merge_customers(
        warehouse, customers.join(matches, "customer_id"), "match_probability"
    )


def detect_unusual_loads(
    spark: SparkSession, data_dir: str, threshold: float = 4.0
) -> DataFrame:
    """Score nightly row counts and durations against the baseline per load step and source."""
    events, sales = scan_tables(spark, data_dir, "package_events", "pos_sales")
    return score_anomalies(build_nightly_series(events, sales), threshold)
