"""Reference SQL for the sales fact loads."""

from tillhouse.queries.common_sql import RUN_TS, SHARED_CTES, POS_COLUMNS, totals

_MAX_SALES_KEY = "(SELECT coalesce(max(sales_key), 0) FROM fact_sales)"

TRANSFORM_SALES_FACTS = f"""{SHARED_CTES}
SELECT transaction_id, date_key, store_key, product_key, customer_key, quantity, unit_price,
    discount_percent, discount_amount, revenue,
    (revenue - coalesce(discount_amount, 0))::DECIMAL(18,2) AS net_revenue, transaction_date
FROM loadable WHERE transaction_date >= {RUN_TS} - INTERVAL 1 DAY
"""

MERGE_SALES_FACTS = f"""{SHARED_CTES}
SELECT transaction_id, {_MAX_SALES_KEY} + row_number() OVER (
        ORDER BY date_key, store_key, product_key, transaction_id) AS sales_key,
    date_key, store_key, product_key, customer_key, quantity, unit_price, discount_percent,
    discount_amount, revenue, cost, gross_profit, net_revenue, transaction_date, {RUN_TS} AS load_date
FROM new_facts
"""

SALES_LOAD_REJECTS = f"""{SHARED_CTES},
marked AS (
    SELECT {POS_COLUMNS}, extract_date, CASE
        WHEN place > 1 THEN 'duplicate'
        WHEN transaction_id IN (SELECT transaction_id FROM fact_sales) THEN 'already_loaded'
        WHEN quantity <= 0 OR unit_price <= 0 THEN 'not_positive'
        WHEN year(transaction_date) NOT IN (2023, 2024) THEN 'unknown_date'
        WHEN store_id NOT IN (SELECT store_id FROM dim_store) THEN 'unknown_store'
        WHEN product_id NOT IN (SELECT product_id FROM products) THEN 'unknown_product'
        END AS reason
    FROM ranked_sales)
SELECT * FROM marked WHERE reason IS NOT NULL
"""

RELOAD_SALES_FACTS = f"""{SHARED_CTES}
SELECT date_key, store_key, count(*) AS facts,
    count(*) FILTER (customer_key = -1) AS unknown_customer_facts,
    sum(quantity)::BIGINT AS quantity, {totals("revenue, cost, net_revenue")}
FROM loadable WHERE place = 1 GROUP BY ALL
"""

REPLACE_SALES_PARTITIONS = f"""{SHARED_CTES},
batch AS (SELECT date_key, true AS restated, quantity, net_revenue FROM loadable WHERE place = 1),
afterwards AS (
    SELECT * FROM batch
    UNION ALL
    SELECT date_key, false, quantity, net_revenue FROM fact_sales ANTI JOIN batch USING (date_key)),
earlier AS (SELECT date_key, count(*) AS held FROM fact_sales GROUP BY ALL)
SELECT date_key, restated, coalesce(held, 0) AS old_facts, count(*) AS facts,
    sum(quantity)::BIGINT AS quantity, {totals("net_revenue")}
FROM afterwards LEFT JOIN earlier USING (date_key) GROUP BY ALL
"""

CLUSTER_SALES_FACTS = f"""
SELECT date_key, store_key, count(*) AS facts, count(DISTINCT product_key) AS products,
    min(sales_key) AS min_sales_key, max(sales_key) AS max_sales_key, {totals("net_revenue")}
FROM fact_sales GROUP BY ALL
"""

ASSIGN_SALES_KEYS = f"""
SELECT *,
    {_MAX_SALES_KEY} + row_number() OVER (ORDER BY transaction_date, transaction_id) AS sales_key
FROM (
    SELECT transaction_id, min(transaction_date) AS transaction_date
    FROM pos_sales ANTI JOIN fact_sales USING (transaction_id) GROUP BY ALL)
"""

REPAIR_SALES_FACTS = f"""{SHARED_CTES},
marked AS (
    SELECT sales_key, transaction_id, CASE
            WHEN row_number() OVER (
                PARTITION BY transaction_id ORDER BY load_date DESC, sales_key DESC) > 1
            THEN 'loaded_twice'
            ELSE concat_ws(',',
                CASE WHEN c.date_key <> f.date_key THEN 'date_key' END,
                CASE WHEN f.cost IS NULL AND unit_cost IS NOT NULL THEN 'cost' END) END AS faults,
        coalesce(c.date_key, f.date_key) AS date_key,
        coalesce(f.cost, quantity * unit_cost)::DECIMAL(18,2) AS cost,
        coalesce(f.gross_profit, revenue - f.cost, revenue - quantity * unit_cost)::DECIMAL(18,2)
            AS gross_profit
    FROM fact_sales f
    LEFT JOIN dim_product USING (product_key)
    LEFT JOIN calendar c ON day = transaction_date::DATE)
SELECT * FROM marked WHERE faults <> ''
"""
