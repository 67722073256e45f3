"""Reference SQL for the model-independent parts of the machine learning jobs' results."""

from tillhouse.queries.common_sql import SHARED_CTES, totals

DAILY_STORE_UNITS = f"""{SHARED_CTES}
SELECT store_id, transaction_date::DATE AS sale_day, sum(quantity) AS units FROM sales GROUP BY ALL
"""

TRAINING_CUSTOMERS = f"""{SHARED_CTES}
SELECT customer_id, segment, segment IS NOT NULL AND created_date < DATE '2023-01-01' AS is_training
FROM latest_records
"""

PURCHASE_PROFILES = f"""
SELECT customer_id,
    (SELECT max(transaction_date)::DATE FROM fact_sales) - max(transaction_date)::DATE
        AS recency_days,
    count(*) AS facts, {totals("net_revenue")}
FROM fact_sales JOIN dim_customer USING (customer_key) GROUP BY customer_id
"""
