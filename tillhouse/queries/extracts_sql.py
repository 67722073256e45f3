"""Reference SQL for the extract queries."""

from tillhouse.queries.common_sql import (
    RUN_TS,
    SHARED_CTES,
    POS_COLUMNS,
    WATERMARK,
    cast_counts_to_integers,
)

EXTRACT_POS_SALES = f"""
SELECT {POS_COLUMNS}, {RUN_TS} AS extract_date, 'POS' AS source_system
FROM pos_sales
WHERE transaction_date > {WATERMARK} AND length(store_id) <= 20
  AND greatest(length(transaction_id), length(product_id), length(customer_id)) <= 50
"""

EXTRACT_INVENTORY_SNAPSHOT = f"""
SELECT * REPLACE ({RUN_TS} AS extract_date) FROM ({cast_counts_to_integers("stock_levels")})
WHERE snapshot_date = {RUN_TS}::DATE AND length(store_id) <= 20 AND length(product_id) <= 50
"""

EXTRACT_CRM_CUSTOMERS = f"""{SHARED_CTES}
SELECT customer_id, first_name, last_name, full_name,
    * EXCLUDE (customer_id, first_name, last_name, full_name), {RUN_TS} AS extract_timestamp
FROM named_records
WHERE coalesce(length(zip_code), 0) <= 20
  AND greatest(length(customer_id), length(phone), length(state), length(country),
               length(loyalty_tier), length(segment)) <= 50
  AND greatest(length(first_name), length(last_name), length(city)) <= 100
  AND length(full_name) <= 200
  AND greatest(0, length(email), length(address)) <= 255
"""

EXTRACT_ECOMMERCE_ORDERS = f"""{SHARED_CTES}
SELECT *, {RUN_TS} AS extract_date FROM web_orders
"""

EXTRACT_SUPPLIER_PRICING = f"""{SHARED_CTES}
SELECT * EXCLUDE (modified_at), {RUN_TS} AS extract_date FROM prices
"""
