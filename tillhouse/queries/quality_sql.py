"""Reference SQL for the data quality jobs."""

from tillhouse.queries.common_sql import EMAIL_PATTERN, RUN_TS, SHARED_CTES, totals


def _trim_to_null(column: str) -> str:
    return f"nullif(trim({column}, ' '), '')"


def _normalize_location(column: str) -> str:
    single_spaced = rf"regexp_replace({column}, '[ \t]+', ' ', 'g')"
    return f"upper({_trim_to_null(single_spaced)})"


def _build_duplicate_keys_sql(table: str, key: str, condition: str = "true") -> str:
    return f"""
        SELECT '{table}' AS table_name, {key} AS key_value, count(*) AS row_count,
            count(DISTINCT checked) AS distinct_rows
        FROM {table} checked WHERE {condition} GROUP BY 2 HAVING count(*) > 1"""


def _orphans(foreign_key: str, parent_keys_sql: str) -> str:
    return f"""
        SELECT '{foreign_key}' AS key_column, (SELECT count(*) FROM fact_sales) AS checked_rows,
            count(*) AS orphan_rows, count(DISTINCT {foreign_key}) AS orphan_keys,
            coalesce(sum(net_revenue), 0)::DECIMAL(38,2) AS orphan_net_revenue
        FROM fact_sales WHERE {foreign_key} NOT IN ({parent_keys_sql})"""


_STOCK_ROW_ID = "concat_ws('|', store_id, product_id, snapshot_date)"
_UNKNOWN_STORE = "store_id NOT IN (SELECT store_id FROM dim_store)"
_UNKNOWN_PRODUCT = "product_id NOT IN (SELECT product_id FROM products)"
_UNKNOWN_CUSTOMER = (
    "customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM {})"
)

CLEANSE_CUSTOMERS = f"""{SHARED_CTES},
prepared AS (
    SELECT *, lower({_trim_to_null("email")}) AS mail, string_split({_normalize_location("address")}, ' ') AS words,
        regexp_replace(phone, '[^0-9]', '', 'g') AS dialed,
        CASE WHEN length(dialed) = 11 AND dialed[1] = '1' THEN dialed[2:] ELSE dialed END AS digits
    FROM incoming)
SELECT customer_id, trim(first_name, ' ') || ' ' || trim(last_name, ' ') AS full_name,
    mail AS email, regexp_full_match(mail, {EMAIL_PATTERN}) AS email_valid,
    CASE length(digits)
        WHEN 10 THEN digits[1:3] || '-' || digits[4:6] || '-' || digits[7:]
        WHEN 7 THEN digits[1:3] || '-' || digits[4:] END AS phone,
    CASE WHEN words IS NOT NULL THEN array_to_string(list_append(words[:-2], CASE words[-1]
        WHEN 'STREET' THEN 'ST' WHEN 'AVENUE' THEN 'AVE' WHEN 'ROAD' THEN 'RD'
        ELSE words[-1] END), ' ') END AS address,
    {_normalize_location("city")} AS city, {_normalize_location("state")} AS state, {_trim_to_null("zip_code")} AS zip_code,
    {_trim_to_null("country")} AS country, {_trim_to_null("loyalty_tier")} AS loyalty_tier,
    {_trim_to_null("segment")} AS segment, last_modified_date >= created_date AS dates_valid
FROM prepared
"""

FILL_CUSTOMER_DEFAULTS = f"""
WITH emptied AS (
    SELECT *, {_trim_to_null("country")} AS c, {_trim_to_null("loyalty_tier")} AS t,
        {_trim_to_null("segment")} AS s, loyalty_points AS p
    FROM crm_customers)
SELECT customer_id, last_modified_date, {_trim_to_null("email")} AS email, {_trim_to_null("phone")} AS phone,
    coalesce(c, 'Unknown') AS country, coalesce(t, 'Unknown') AS loyalty_tier,
    coalesce(s, 'Unknown') AS segment, coalesce(p, 0) AS loyalty_points,
    (c IS NULL)::INT + (t IS NULL)::INT + (s IS NULL)::INT + (p IS NULL)::INT AS defaults_used,
    {RUN_TS} AS extract_timestamp
FROM emptied
"""

VALIDATE_ECOMMERCE_ORDERS = f"""{SHARED_CTES}
SELECT page_id, order_position, order_id, CASE
    WHEN order_id IS NULL OR customer_id IS NULL OR order_date IS NULL OR order_status IS NULL
        OR total_amount IS NULL THEN 'missing_field'
    WHEN row_number() OVER (PARTITION BY order_id ORDER BY page_id DESC, order_position DESC) > 1
        THEN 'superseded'
    WHEN length(shipping_address) > 500 OR greatest(length(order_id), length(customer_id),
        length(order_status), length(payment_method)) > 50 THEN 'too_long'
    WHEN total_amount < 0 THEN 'negative_total'
    WHEN ship_date < order_date THEN 'shipped_before_ordered'
    WHEN {_UNKNOWN_CUSTOMER.format("crm_customers")} THEN 'unknown_customer'
    ELSE 'valid' END AS verdict
FROM web_orders
"""

MARK_INVALID_SALES = f"""{SHARED_CTES},
marked AS (
    SELECT transaction_id, extract_date, total_amount, concat_ws(',',
        CASE WHEN quantity <= 0 OR unit_price <= 0 THEN 'not_positive' END,
        CASE WHEN abs(total_amount - quantity * unit_price::DECIMAL(24,2)
            * (100 - coalesce(discount, 0)) * 0.01) > 0.01 THEN 'total_mismatch' END,
        CASE WHEN transaction_date > extract_date THEN 'future_date' END,
        CASE WHEN {_UNKNOWN_STORE} THEN 'unknown_store' END,
        CASE WHEN {_UNKNOWN_PRODUCT} THEN 'unknown_product' END,
        CASE WHEN {_UNKNOWN_CUSTOMER.format("customers")} THEN 'unknown_customer' END) AS issues
    FROM pos_sales)
SELECT *, issues = '' AS is_valid FROM marked
"""

_QUALITY_RULES = (
    ("pos_sales", "unknown_store", _UNKNOWN_STORE),
    ("pos_sales", "unknown_product", _UNKNOWN_PRODUCT),
    ("pos_sales", "not_positive", "quantity <= 0 OR unit_price <= 0"),
    ("pos_sales", "unknown_customer", _UNKNOWN_CUSTOMER.format("crm_customers")),
    ("stock_levels", "unknown_store", _UNKNOWN_STORE),
    ("stock_levels", "unknown_product", _UNKNOWN_PRODUCT),
    (
        "stock_levels",
        "missing_quantity",
        "quantity_on_hand IS NULL OR quantity_on_order IS NULL",
    ),
    ("stock_levels", "negative_stock", "quantity_on_hand < 0"),
    (
        "stock_levels",
        "restock_after_snapshot",
        "last_restock_date::DATE > snapshot_date",
    ),
    ("crm_customers", "missing_name", "first_name IS NULL OR last_name IS NULL"),
    (
        "crm_customers",
        "bad_email",
        f"NOT regexp_full_match(lower({_trim_to_null('email')}), {EMAIL_PATTERN})",
    ),
    ("crm_customers", "modified_before_created", "last_modified_date < created_date"),
)

LOG_QUALITY_ISSUES = SHARED_CTES + " UNION ALL ".join(f"""
    SELECT '{table}' AS source_table, '{issue}' AS issue_type, count(*) AS affected_rows,
        {RUN_TS} AS identified_date
    FROM {table} WHERE {condition}""" for table, issue, condition in _QUALITY_RULES)

# Omit the error rows' JSON payload, since its formatting is not specified in SQL.
ERROR_ROW_IDS = f"""{SHARED_CTES}
SELECT {RUN_TS}::DATE AS run_date, * FROM (
    SELECT 'pos_sales' AS source_table, 'not_positive' AS reason, transaction_id AS row_id
    FROM pos_sales WHERE quantity <= 0 OR unit_price <= 0
    UNION ALL
    SELECT 'stock_levels', 'missing_quantity', {_STOCK_ROW_ID}
    FROM stock_levels WHERE quantity_on_hand IS NULL OR quantity_on_order IS NULL
    UNION ALL
    SELECT 'crm_customers', 'missing_name', customer_id
    FROM crm_customers WHERE first_name IS NULL OR last_name IS NULL
    UNION ALL
    SELECT 'order_pages', 'corrupt_page', page_url
    FROM order_pages ANTI JOIN good_pages USING (page_id))
"""

SALES_LOOKUP_MISSES = f"""{SHARED_CTES},
misses AS (
    SELECT 'date' AS lookup_name, transaction_date::DATE::VARCHAR AS missing_value, *
    FROM pos_sales WHERE year(transaction_date) NOT IN (2023, 2024)
    UNION ALL SELECT 'store', store_id, * FROM pos_sales WHERE {_UNKNOWN_STORE}
    UNION ALL SELECT 'product', product_id, * FROM pos_sales WHERE {_UNKNOWN_PRODUCT}
    UNION ALL SELECT 'customer', customer_id, *
    FROM pos_sales WHERE {_UNKNOWN_CUSTOMER.format("customers")})
SELECT lookup_name, missing_value, count(*) AS missed_rows, {totals("total_amount")},
    min(extract_date) AS first_seen, max(extract_date) AS last_seen
FROM misses GROUP BY ALL
"""

_COLUMNS_BY_MAX_WIDTH = {
    20: "zip_code",
    50: "customer_id phone state country loyalty_tier segment",
    100: "first_name last_name city",
    200: "full_name",
    255: "email address",
}
_REQUIRED_COLUMNS = ("customer_id", "first_name", "last_name", "full_name")

CHECK_COLUMN_CONSTRAINTS = " UNION ALL ".join(
    f"""
    SELECT '{column}' AS column_name, {max_width} AS max_width, {column in _REQUIRED_COLUMNS} AS is_required,
        count(*) FILTER ({column in _REQUIRED_COLUMNS} AND {column} IS NULL) AS null_violations,
        count(*) FILTER (length({column}) > {max_width}) AS width_violations,
        max(length({column}))::INT AS longest
    FROM (SELECT *, first_name || ' ' || last_name AS full_name FROM crm_customers)"""
    for max_width, columns in _COLUMNS_BY_MAX_WIDTH.items()
    for column in columns.split()
)

CHECK_DUPLICATE_KEYS = " UNION ALL ".join(
    [
        _build_duplicate_keys_sql("pos_sales", "transaction_id"),
        _build_duplicate_keys_sql("fact_sales", "transaction_id"),
        _build_duplicate_keys_sql("crm_customers", "customer_id"),
        _build_duplicate_keys_sql("stock_levels", _STOCK_ROW_ID),
        _build_duplicate_keys_sql("dim_store", "store_id"),
        _build_duplicate_keys_sql("dim_product", "product_id", "is_current"),
        _build_duplicate_keys_sql("dim_customer", "customer_id", "is_current"),
    ]
)

CHECK_FOREIGN_KEYS = SHARED_CTES + " UNION ALL ".join(
    [
        _orphans("date_key", "SELECT date_key FROM calendar"),
        _orphans("store_key", "SELECT store_key FROM dim_store"),
        _orphans("product_key", "SELECT product_key FROM dim_product"),
        _orphans(
            "customer_key", "SELECT customer_key FROM dim_customer UNION SELECT -1"
        ),
    ]
)

CHECK_SOURCE_LINKS = f"""{SHARED_CTES}
SELECT *, count(*) AS orphan_rows FROM (
    SELECT 'stock_levels' AS source_table, 'store_id' AS column_name, store_id AS missing_value
    FROM stock_levels WHERE {_UNKNOWN_STORE}
    UNION ALL
    SELECT 'stock_levels', 'product_id', product_id FROM stock_levels WHERE {_UNKNOWN_PRODUCT}
    UNION ALL
    SELECT 'supplier_files', 'product_id', product_id FROM prices WHERE {_UNKNOWN_PRODUCT}
    UNION ALL
    SELECT 'order_pages', 'customer_id', customer_id
    FROM web_orders WHERE {_UNKNOWN_CUSTOMER.format("crm_customers")})
GROUP BY ALL
"""
