"""Reference SQL for the end-to-end warehouse runs."""

from tillhouse.queries.common_sql import (
    RUN_TS,
    SALE_TIEBREAK_ORDER,
    SHARED_CTES,
    WATERMARK,
    totals,
)

BOOTSTRAP_WAREHOUSE = """
SELECT layer, table_name, row_count::BIGINT AS row_count FROM (VALUES
    ('staging', 'pos_sales', 0), ('staging', 'inventory_levels', 0),
    ('staging', 'crm_customers', 0), ('staging', 'ecommerce_orders', 0),
    ('staging', 'supplier_pricing', 0),
    ('dw', 'dim_date', DATE '2025-01-01' - DATE '2023-01-01'),
    ('dw', 'dim_store', (SELECT count(*) FROM dim_store)),
    ('dw', 'dim_product', (SELECT count(*) FROM dim_product)),
    ('dw', 'dim_customer', (SELECT count(*) + 1 FROM dim_customer WHERE customer_key <> -1)),
    ('dw', 'fact_sales', (SELECT count(*) FROM fact_sales)),
    ('dw', 'fact_inventory', 0),
    ('audit', 'package_execution', 0), ('audit', 'extract_log', 0),
    ('audit', 'data_quality_issues', 0), ('audit', 'watermarks', 3)
) counted(layer, table_name, row_count)
"""

NIGHTLY_WAREHOUSE_REFRESH = f"""{SHARED_CTES},
all_facts AS (
    SELECT transaction_date, store_id, quantity, net_revenue
    FROM fact_sales LEFT JOIN dim_store USING (store_key)
    UNION ALL
    SELECT transaction_date, store_id, quantity, total_amount
    FROM sales ANTI JOIN fact_sales USING (transaction_id)
    WHERE year(transaction_date) IN (2023, 2024)
      AND store_id IN (SELECT store_id FROM dim_store UNION SELECT store_id FROM store_records)
      AND product_id IN (
          SELECT product_id FROM products UNION SELECT product_id FROM product_records))
SELECT transaction_date::DATE AS sale_day, store_id, count(*) AS facts,
    sum(quantity)::BIGINT AS quantity, {totals("net_revenue")}
FROM all_facts GROUP BY ALL
"""

NIGHTLY_RESTART_AFTER_FAILURE = f"""{SHARED_CTES},
all_facts AS (
    SELECT load_date, transaction_date, transaction_id, net_revenue FROM fact_sales
    UNION ALL
    SELECT {RUN_TS}, transaction_date, transaction_id, net_revenue FROM new_facts)
SELECT load_date, transaction_date::DATE AS sale_day, count(*) AS facts,
    count(DISTINCT transaction_id) AS transactions, count(*) AS sales_keys, {totals("net_revenue")}
FROM all_facts GROUP BY ALL
"""

NIGHTLY_SECOND_NIGHT = f"""{SHARED_CTES},
runs(load_date, horizon) AS (VALUES
    (TIMESTAMP '2023-12-21 02:00:00', TIMESTAMP '2023-12-21 02:00:00'),
    (TIMESTAMP '2023-12-22 02:00:00', TIMESTAMP '2023-12-22 02:00:00'),
    ({RUN_TS}, TIMESTAMP 'infinity')),
as_each_run_sees_them AS (
    SELECT * FROM pos_sales JOIN runs ON extract_date <= horizon
    QUALIFY row_number() OVER (
        PARTITION BY load_date, transaction_id ORDER BY extract_date DESC, {SALE_TIEBREAK_ORDER}) = 1)
SELECT transaction_id, load_date, store_id, product_id, transaction_date, quantity,
    total_amount AS net_revenue
FROM as_each_run_sees_them ANTI JOIN fact_sales USING (transaction_id)
WHERE quantity > 0 AND unit_price > 0 AND year(transaction_date) IN (2023, 2024)
  AND (store_id IN (SELECT store_id FROM dim_store)
       OR store_id IN (SELECT store_id FROM store_records WHERE received_at <= horizon))
  AND (product_id IN (SELECT product_id FROM products)
       OR product_id IN (SELECT product_id FROM product_records WHERE received_at <= horizon))
QUALIFY load_date = min(load_date) OVER (PARTITION BY transaction_id)
"""

NIGHTLY_CHANGES_ONLY = f"""
SELECT kind, item_id, count(*) AS new_rows FROM (
    SELECT 'sale', transaction_id, extract_date FROM pos_sales
    UNION ALL SELECT 'stock_day', snapshot_date::VARCHAR, extract_date FROM stock_levels
    UNION ALL SELECT 'page', page_url, fetched_at FROM order_pages
    UNION ALL SELECT 'price_file', file_name, modified_at FROM supplier_files
        WHERE file_name GLOB 'pricing_*.csv'
    UNION ALL SELECT 'product', product_row.product_id, received_at FROM master_updates
    UNION ALL SELECT 'store', store_row.store_id, received_at FROM master_updates
    UNION ALL SELECT
        CASE arg_max(change_type, change_version) OVER (PARTITION BY customer_id)
            WHEN 'D' THEN 'deleted_customer' ELSE 'customer' END,
        customer_id, committed_at FROM crm_changes WHERE committed_at > {WATERMARK}
) items(kind, item_id, arrival)
WHERE arrival > {WATERMARK} AND item_id IS NOT NULL GROUP BY ALL
"""

VALIDATE_NIGHTLY_LOADS = f"""{SHARED_CTES},
findings(night, finding) AS (
    SELECT extract_date::DATE, 'staged' FROM pos_sales
    UNION ALL SELECT load_date::DATE, 'fact' FROM fact_sales
    UNION ALL SELECT night, 'missing' FROM (
        SELECT DISTINCT extract_date::DATE AS night, transaction_id FROM loadable) due
        WHERE NOT EXISTS (
            FROM fact_sales f
            WHERE f.transaction_id = due.transaction_id AND f.load_date::DATE <= due.night)
    UNION ALL SELECT load_date::DATE, 'repeated' FROM fact_sales
        QUALIFY sales_key > min(sales_key) OVER (PARTITION BY transaction_id)
    UNION ALL SELECT load_date::DATE, 'orphan' FROM fact_sales
        WHERE date_key NOT IN (SELECT date_key FROM calendar)
           OR store_key NOT IN (SELECT store_key FROM dim_store)
           OR product_key NOT IN (SELECT product_key FROM dim_product)
           OR customer_key NOT IN (SELECT customer_key FROM dim_customer UNION SELECT -1)
    UNION ALL SELECT record_created_date::DATE,
        CASE WHEN is_current <> (end_date IS NULL)
            OR start_date < max(coalesce(end_date, 'infinity')) OVER (
                PARTITION BY customer_id ORDER BY start_date, customer_key
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) THEN 'broken' END
        FROM dim_customer)
SELECT night,
    count(*) FILTER (finding = 'staged') AS staged_rows,
    count(*) FILTER (finding = 'fact') AS facts,
    count(*) FILTER (finding = 'missing') AS missing_sales,
    count(*) FILTER (finding = 'repeated') AS repeated_facts,
    count(*) FILTER (finding = 'orphan') AS orphan_facts,
    count(*) FILTER (finding = 'broken') AS broken_versions,
    missing_sales + repeated_facts + orphan_facts + broken_versions = 0 AS passed
FROM findings GROUP BY night
"""
