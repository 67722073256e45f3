"""Incremental load helpers: high-water marks, tumbling windows and late-arriving data."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import as_timestamp, truncate_to_day, timestamp_literal
from tillhouse.operators.columns import union_branches
from tillhouse.operators.dedupe import keep_first
from tillhouse.operators.lookups import enrich
from tillhouse.operators.ordered import OrderedGroups
from tillhouse.operators.routing import after_watermark
from tillhouse.session import broadcast_if_small, materialize

# Default high-water mark for an empty table.
BEGINNING_OF_TIME = datetime(1900, 1, 1)


def high_water(
    df: DataFrame, column: str, run_ts: datetime = datetime.max
) -> DataFrame:
    """Return one row with the maximum of a date or timestamp column as ``high_water``.

    ``safe_watermark`` is the maximum at or before ``run_ts``. Clock skew can push ``high_water``
    far into the future, so only ``safe_watermark`` should be used to restore a watermark.
    """
    event_ts = as_timestamp(column)
    default_ts = timestamp_literal(BEGINNING_OF_TIME)
    return df.agg(
        F.coalesce(F.max(event_ts), default_ts).alias("high_water"),
        F.coalesce(
            F.max(F.when(event_ts <= timestamp_literal(run_ts), event_ts)), default_ts
        ).alias("safe_watermark"),
    )


def watermark_progress(
    df: DataFrame, column: str, watermark: datetime | None, run_ts: datetime
) -> DataFrame:
    """Summarize data after a watermark in one row: ``new_rows``, ``future_rows`` and ``newest``.

    Rows dated after ``run_ts`` indicate clock skew. They are counted separately and excluded from
    ``newest``, because advancing the watermark to them would skip sales that have yet to occur.
    """
    event_ts = as_timestamp(column)
    is_valid_ts = event_ts <= timestamp_literal(run_ts)
    return after_watermark(df, column, watermark).agg(
        F.count_if(is_valid_ts).alias("new_rows"),
        F.count_if(~is_valid_ts).alias("future_rows"),
        F.max(F.when(is_valid_ts, event_ts)).alias("newest"),
    )


def tumbling_slices(
    df: DataFrame, column: str, window_days: int, origin: date
) -> DataFrame:
    """Add ``slice_day``, the start date of the tumbling window that contains ``column``."""
    day = truncate_to_day(column)
    offset_days = F.pmod(F.datediff(day, F.lit(origin)), F.lit(window_days))
    return df.withColumn("slice_day", F.date_sub(day, offset_days))


def extract_history(sales: DataFrame, stock: DataFrame) -> DataFrame:
    """Derive the extract log from staged rows, with a row count and high-water mark per extract."""
    staged_df = union_branches(
        sales.selectExpr(
            "'pos_sales' AS source_table",
            "source_system",
            "extract_date",
            "transaction_date AS at",
        ),
        stock.selectExpr(
            "'stock_levels' AS source_table",
            "'INVENTORY' AS source_system",
            "extract_date",
            "CAST(snapshot_date AS TIMESTAMP_NTZ) AS at",
        ),
    )
    return staged_df.groupBy("source_table", "source_system", "extract_date").agg(
        F.count("*").alias("row_count"),
        F.max("at").alias("high_water"),
        F.lit("Success").alias("extract_status"),
    )


def extract_trend(extract_log: DataFrame) -> DataFrame:
    """Add the previous extract's row count and flag the latest extract for each source."""
    source_cols = ["source_table", "source_system"]
    annotated_df = OrderedGroups(extract_log, source_cols, ["extract_date"]).annotate(
        extract_log,
        previous={"previous_row_count": F.col("row_count")},
        following={"_next": F.col("extract_date")},
    )
    return annotated_df.selectExpr(
        *source_cols,
        "extract_date",
        "row_count",
        "high_water",
        "previous_row_count",
        "_next IS NULL AS is_latest",
        "extract_status",
    )


def last_extract_times(extract_log: DataFrame, run_ts: datetime) -> DataFrame:
    """Return each source's last successful extract, its age in days and total missed nights."""
    run_date = F.lit(run_ts.date())
    first_day = truncate_to_day(F.min("extract_date"))
    extract_day_count = F.count_distinct(truncate_to_day("extract_date"))
    return (
        extract_log.filter(
            F.expr("extract_status = 'Success'")
            & (F.col("extract_date") <= timestamp_literal(run_ts))
        )
        .groupBy("source_table", "source_system")
        .agg(
            F.max("extract_date").alias("last_extract"),
            F.datediff(run_date, truncate_to_day(F.max("extract_date"))).alias(
                "days_since"
            ),
            F.sum("row_count").alias("rows_extracted"),
            (F.datediff(run_date, first_day) + 1 - extract_day_count).alias(
                "missed_nights"
            ),
        )
    )


def late_arrivals(staged_df: DataFrame, lookback: timedelta) -> DataFrame:
    """Count late sales per extract that a watermark would miss, with and without a lookback."""
    time_cols = ["extract_date", "transaction_date"]
    dates_df = staged_df.select("extract_date").distinct()
    lag_exprs = {"previous_extract": F.col("extract_date")}
    extracts_df = materialize(
        OrderedGroups(dates_df, [], ["extract_date"]).annotate(dates_df, lag_exprs)
    )
    arrivals_df = keep_first(
        staged_df.select("transaction_id", *time_cols), ["transaction_id"], time_cols
    )
    sale_ts = F.col("transaction_date")
    previous_extract = F.col("previous_extract")
    joined_df = enrich(
        arrivals_df.select(*time_cols), broadcast_if_small(extracts_df), "extract_date"
    )
    return (
        union_branches(joined_df, extracts_df)
        .groupBy("extract_date", "previous_extract")
        .agg(
            F.count(sale_ts).alias("arrivals"),
            F.count_if(sale_ts <= previous_extract).alias("late_arrivals"),
            F.count_if(sale_ts <= previous_extract - F.lit(lookback)).alias(
                "beyond_lookback"
            ),
            F.min(F.when(sale_ts <= previous_extract, sale_ts)).alias(
                "oldest_late_sale"
            ),
        )
    )
