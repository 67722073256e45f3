"""Reference batch SQL for each streaming job's output after all input is processed."""

from tillhouse.queries.common_sql import (
    CUSTOMER_TRACKED_COLUMNS,
    LATEST_RECORD_ORDER,
    SALE_TIEBREAK_ORDER,
    SHARED_CTES,
    POS_COLUMNS,
    descending,
    totals,
    cast_counts_to_integers,
)

STREAM_SUPPLIER_FILES = f"""{SHARED_CTES}
SELECT file_name, supplier_id, count(*) AS prices, count(DISTINCT product_id) AS products,
    sum(unit_cost)::DECIMAL(38,2) AS total_cost, min(effective_date) AS first_effective,
    max(effective_date) AS last_effective
FROM prices GROUP BY ALL
"""

STREAM_SALES_FACTS = f"""{SHARED_CTES}
SELECT transaction_id, date_key, store_key, product_key, customer_key, quantity, revenue, cost,
    net_revenue, transaction_date
FROM loadable ANTI JOIN fact_sales USING (transaction_id)
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY extract_date, {SALE_TIEBREAK_ORDER}) = 1
"""

STREAM_CUSTOMER_HISTORY = f"""{SHARED_CTES},
updates AS (
    SELECT customer_id, last_modified_date AS start_date, struct_pack({CUSTOMER_TRACKED_COLUMNS}) AS tracked
    FROM named_records
    QUALIFY row_number() OVER (
        PARTITION BY customer_id, last_modified_date ORDER BY {LATEST_RECORD_ORDER}) = 1),
versions AS (
    SELECT * FROM updates
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (
        PARTITION BY customer_id ORDER BY start_date))
SELECT customer_id, start_date, lead(start_date) OVER w AS end_date,
    lead(start_date) OVER w IS NULL AS is_current, unnest(tracked)
FROM versions WINDOW w AS (PARTITION BY customer_id ORDER BY start_date)
"""

STREAM_CUSTOMER_CHANGES = """
SELECT DISTINCT customer_id, change_version, change_type, committed_at,
    change_type = 'D' AS is_deleted, min(change_version) OVER w AS first_version
FROM crm_changes WINDOW w AS (PARTITION BY customer_id)
QUALIFY change_version = max(change_version) OVER w
"""

STREAM_DEDUPE_SALES = f"""
SELECT DISTINCT {POS_COLUMNS} FROM pos_sales
WHERE transaction_date <= extract_date AND transaction_date > extract_date - INTERVAL 7 DAYS
"""

STREAM_HOURLY_STORE_SALES = f"""
SELECT store_id, date_trunc('hour', transaction_date) AS window_start,
    date_trunc('hour', transaction_date) + INTERVAL 1 HOUR AS window_end, count(*) AS row_count,
    sum(s.quantity)::BIGINT AS quantity, {totals("total_amount")}
FROM pos_sales s WHERE s.quantity > 0 AND unit_price > 0 GROUP BY ALL
"""

STREAM_ORDER_STATUS = f"""{SHARED_CTES}
SELECT order_id, page_id, customer_id, order_date, ship_date, order_status, total_amount, copies
FROM last_copies
"""

_STOCK_SNAPSHOT_COLUMNS = (
    "snapshot_date, extract_date, quantity_on_hand, quantity_on_order, reorder_point"
)

STREAM_CURRENT_STOCK = f"""
SELECT store_id, product_id, {_STOCK_SNAPSHOT_COLUMNS},
    coalesce(quantity_on_hand <= reorder_point, false) AS needs_reorder
FROM ({cast_counts_to_integers("stock_levels")})
QUALIFY row_number() OVER (PARTITION BY store_id, product_id ORDER BY {descending(_STOCK_SNAPSHOT_COLUMNS)}) = 1
"""
