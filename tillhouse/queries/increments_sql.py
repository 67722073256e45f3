"""Reference SQL for the incremental load queries."""

from tillhouse.queries.common_sql import (
    RUN_TS,
    SALE_MONTH,
    SHARED_CTES,
    WATERMARK,
    totals,
)

_WATERMARKED_SOURCES = (
    ("pos_sales", "transaction_date", "source_system = 'POS'"),
    ("stock_levels", "snapshot_date", "true"),
    ("crm_customers", "last_modified_date", "true"),
)

ADVANCE_WATERMARKS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS source_table, '{column}' AS watermark_column, {WATERMARK} AS old_value,
        coalesce(max({column}::TIMESTAMP) FILTER ({column} <= {RUN_TS}), {WATERMARK})
            AS watermark_value,
        count(*) FILTER ({column} <= {RUN_TS}) AS new_rows,
        count(*) FILTER ({column} > {RUN_TS}) AS future_rows, {RUN_TS} AS last_update_date
    FROM {table} WHERE {condition} AND {column} > {WATERMARK}"""
    for table, column, condition in _WATERMARKED_SOURCES
)

STAGED_HIGH_WATER_MARKS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS source_table,
        coalesce(max({column})::TIMESTAMP, TIMESTAMP '1900-01-01') AS high_water,
        coalesce(max({column}::TIMESTAMP) FILTER ({column} <= {RUN_TS}), TIMESTAMP '1900-01-01')
            AS safe_watermark
    FROM {table} WHERE {condition}"""
    for table, column, condition in _WATERMARKED_SOURCES
)

MODIFIED_CUSTOMERS_FEED = f"""
SELECT row_number() OVER (
        ORDER BY last_modified_date, customer_id, first_name NULLS FIRST, last_name NULLS FIRST,
            email NULLS FIRST, phone NULLS FIRST) AS feed_position,
    customer_id, first_name, last_name, email, phone, last_modified_date
FROM crm_customers WHERE last_modified_date > {WATERMARK}
"""

CUSTOMER_CHANGE_FEED = f"""{SHARED_CTES},
net AS (
    SELECT customer_id, max(change_version) AS last_version,
        arg_max(change_type, change_version) AS last_type, count(DISTINCT change_version) AS changes
    FROM crm_changes
    WHERE coalesce(change_version > (
            SELECT max(change_version) FROM crm_changes WHERE committed_at <= {WATERMARK}), true)
      AND change_version <= (
            SELECT max(change_version) FROM crm_changes WHERE committed_at <= DATE '2024-01-14')
    GROUP BY ALL)
SELECT net.customer_id, last_version AS change_version, last_type AS change_type, changes,
    first_name, last_name, email, last_modified_date
FROM net LEFT JOIN latest_records r ON r.customer_id = net.customer_id AND last_type <> 'D'
"""

BACKFILL_SALES_SLICES = f"""
WITH sliced AS (
    SELECT *, time_bucket(INTERVAL 28 DAYS, transaction_date, {WATERMARK}) AS slice_start
    FROM pos_sales)
SELECT slice_start, slice_start + INTERVAL 28 DAYS AS slice_end, count(*) AS row_count,
    count(DISTINCT transaction_id) AS transactions, {totals("total_amount")}
FROM sliced GROUP BY ALL
"""

REFRESH_SUMMARY_INCREMENTALLY = f"""
SELECT {SALE_MONTH}, product_key, count(*) AS facts, sum(quantity)::BIGINT AS quantity,
    {totals("net_revenue, gross_profit")}, max(transaction_date) AS last_sale
FROM fact_sales GROUP BY ALL
"""

LATE_SALES_REPORT = """
WITH extracts AS (
    SELECT extract_date, lag(extract_date) OVER (ORDER BY extract_date) AS previous_extract
    FROM (SELECT DISTINCT extract_date FROM pos_sales)),
firsts AS (
    SELECT min(extract_date) AS arrived,
        first(transaction_date ORDER BY extract_date, transaction_date) AS sold
    FROM pos_sales GROUP BY transaction_id)
SELECT extract_date, previous_extract, count(sold) AS arrivals,
    count(*) FILTER (sold <= previous_extract) AS late_arrivals,
    count(*) FILTER (sold <= previous_extract - INTERVAL 3 DAYS) AS beyond_lookback,
    min(sold) FILTER (sold <= previous_extract) AS oldest_late_sale
FROM extracts LEFT JOIN firsts ON arrived = extract_date GROUP BY ALL
"""
