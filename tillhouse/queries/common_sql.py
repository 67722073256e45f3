"""CTEs and helpers shared by the reference SQL. DuckDB evaluates only the CTEs a query uses."""

RUN_TS = "TIMESTAMP '2024-01-15 02:00:00'"
WATERMARK = "TIMESTAMP '2024-01-01 00:00:00'"
EMAIL_PATTERN = r"'[a-z0-9._%+-]+@[a-z0-9.-]+\.[a-z]{2,}'"

POS_COLUMNS = """transaction_id, store_id, product_id, customer_id, transaction_date, quantity,
    unit_price, discount, total_amount"""
CUSTOMER_TRACKED_COLUMNS = (
    "full_name, email, phone, address, city, state, loyalty_tier, segment"
)


def _split_column_names(columns: str) -> list[str]:
    return [name.strip() for name in columns.split(",")]


def descending(columns: str) -> str:
    """Build an ORDER BY list that sorts each column descending, with nulls last."""
    return ", ".join(f"{name} DESC NULLS LAST" for name in _split_column_names(columns))


def totals(columns: str) -> str:
    """Build an exact decimal sum of each column, aliased to the column's name."""
    return ", ".join(
        f"sum({name})::DECIMAL(38,2) AS {name}" for name in _split_column_names(columns)
    )


def differs(
    left: str, right: str, columns: str, operator: str = "IS DISTINCT FROM"
) -> str:
    """Build a predicate that is true if two rows differ in any given column. Null-safe by default."""
    predicates = (
        f"{left}.{name} {operator} {right}.{name}"
        for name in _split_column_names(columns)
    )
    return f"({' OR '.join(predicates)})"


SALE_TIEBREAK_ORDER = descending(f"{POS_COLUMNS}, source_system")
LATEST_RECORD_ORDER = descending(
    """last_modified_date, first_name, last_name, email, phone, address, city, state, zip_code,
    country, loyalty_tier, loyalty_points, segment, created_date, is_active"""
)
_LATEST_COUNT_ORDER = descending(
    "extract_date, quantity_on_hand, quantity_on_order, last_restock_date, reorder_point"
)
_WINDOWS_1252 = [
    ord(char) for char in bytes(range(0x80, 0xA0)).decode("cp1252", "replace")
]
_CSV_FIELD_PATTERN = '("(?:[^"]|"")*"|[^,"][^,]*|)'
_ISO_TIMESTAMP_PATTERN = r"'\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d'"


def _extract_order_field(field: str) -> str:
    is_scalar = f"json_type(item->'{field}') NOT IN ('OBJECT', 'ARRAY')"
    return f"CASE WHEN {is_scalar} THEN item->>'{field}' END AS {field}"


def cast_counts_to_integers(table_name: str) -> str:
    """Build a query that casts stock counts to integers and drops rows that cannot be cast."""
    return f"""
        SELECT * REPLACE (
            trunc(quantity_on_hand)::INT AS quantity_on_hand,
            trunc(quantity_on_order)::INT AS quantity_on_order,
            trunc(reorder_point)::INT AS reorder_point)
        FROM {table_name} AS raw
        WHERE try_cast(trunc(raw.quantity_on_hand) AS INT) IS NOT NULL
          AND try_cast(trunc(raw.quantity_on_order) AS INT) IS NOT NULL
          AND try_cast(trunc(coalesce(raw.reorder_point, 0)) AS INT) IS NOT NULL"""


SHARED_CTES = rf"""
WITH RECURSIVE
ranked_sales AS (
    SELECT *, row_number() OVER (
        PARTITION BY transaction_id ORDER BY extract_date DESC, {SALE_TIEBREAK_ORDER}) AS place
    FROM pos_sales),
sales AS (
    SELECT * EXCLUDE (place) FROM ranked_sales WHERE place = 1 AND quantity > 0 AND unit_price > 0),
products AS (
    SELECT * FROM dim_product WHERE is_current
    QUALIFY product_key = max(product_key) OVER (PARTITION BY product_id)),
customers AS (
    SELECT * FROM dim_customer WHERE is_current
    QUALIFY customer_key = max(customer_key) OVER (PARTITION BY customer_id)),
loadable AS (
    SELECT s.*, strftime(transaction_date, '%Y%m%d')::INT AS date_key,
        store_key, region, product_key, category, coalesce(customer_key, -1) AS customer_key,
        discount AS discount_percent,
        round(quantity * s.unit_price::DECIMAL(24,2) * discount * 0.01, 2)::DECIMAL(18,2)
            AS discount_amount,
        (quantity * s.unit_price)::DECIMAL(18,2) AS revenue,
        (quantity * unit_cost)::DECIMAL(18,2) AS cost,
        (quantity * (s.unit_price - unit_cost))::DECIMAL(18,2) AS gross_profit,
        total_amount AS net_revenue
    FROM ranked_sales s
    JOIN dim_store USING (store_id)
    JOIN products USING (product_id)
    LEFT JOIN customers USING (customer_id)
    WHERE quantity > 0 AND s.unit_price > 0 AND year(transaction_date) IN (2023, 2024)),
new_facts AS (
    SELECT * FROM loadable ANTI JOIN fact_sales USING (transaction_id) WHERE place = 1),
latest_records AS (
    SELECT * FROM crm_customers
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY {LATEST_RECORD_ORDER}) = 1),
named_records AS (
    SELECT *, first_name || ' ' || last_name AS full_name FROM crm_customers
    WHERE is_active AND first_name IS NOT NULL AND last_name IS NOT NULL),
incoming AS (
    SELECT * FROM named_records
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY {LATEST_RECORD_ORDER}) = 1),
latest_counts AS (
    SELECT * FROM stock_levels
    QUALIFY row_number() OVER (
        PARTITION BY store_id, product_id, snapshot_date ORDER BY {_LATEST_COUNT_ORDER}) = 1),
stock AS ({cast_counts_to_integers("latest_counts")}),
product_records AS (
    SELECT * FROM (SELECT update_id, received_at, unnest(product_row) FROM master_updates)
    WHERE product_id IS NOT NULL AND product_name IS NOT NULL AND category IS NOT NULL
      AND unit_price IS NOT NULL AND is_active IS NOT NULL),
store_records AS (
    SELECT * FROM (SELECT update_id, received_at, unnest(store_row) FROM master_updates)
    WHERE store_id || store_name || city || state || country || region IS NOT NULL
      AND is_active IS NOT NULL),
good_pages AS MATERIALIZED (
    SELECT * FROM order_pages
    WHERE CASE WHEN json_valid(payload) THEN json_type(payload) = 'ARRAY' END),
page_items AS (
    SELECT page_id, generate_subscripts(items, 1)::INT AS order_position, unnest(items) AS item
    FROM (SELECT page_id, json_extract(payload, '$[*]') AS items FROM good_pages)),
web_orders AS (
    SELECT page_id, order_position, {_extract_order_field("order_id")},
        {_extract_order_field("customer_id")},
        CASE WHEN regexp_full_match(item->>'order_date', {_ISO_TIMESTAMP_PATTERN})
            THEN try_cast(item->>'order_date' AS TIMESTAMP) END AS order_date,
        CASE WHEN regexp_full_match(item->>'ship_date', {_ISO_TIMESTAMP_PATTERN})
            THEN try_cast(item->>'ship_date' AS TIMESTAMP) END AS ship_date,
        {_extract_order_field("order_status")},
        try_cast(item->>'total_amount' AS DECIMAL(18,2)) AS total_amount,
        {_extract_order_field("shipping_address")}, {_extract_order_field("payment_method")}
    FROM page_items WHERE json_type(item) = 'OBJECT'),
last_copies AS (
    SELECT *, count(*) OVER (PARTITION BY order_id) AS copies
    FROM web_orders WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_id ORDER BY page_id DESC, order_position DESC) = 1),
price_texts AS (
    SELECT file_name, modified_at, array_to_string([
        chr(CASE WHEN code BETWEEN 128 AND 159 THEN {_WINDOWS_1252}[code - 127] ELSE code END)
        FOR code IN [('0x' || pair)::INT FOR pair IN regexp_extract_all(hex(file_bytes), '..')]
    ], '') AS content
    FROM supplier_files WHERE file_name GLOB 'pricing_*.csv'),
price_lines AS (
    SELECT file_name, modified_at, unnest(regexp_split_to_array(content, '\r?\n')[2:]) AS line
    FROM price_texts),
price_fields AS (
    SELECT file_name, modified_at, [
        trim(CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE raw END, ' ')
        FOR raw IN regexp_extract_all(line || ',', '{_CSV_FIELD_PATTERN},', 1)] AS f
    FROM price_lines WHERE regexp_full_match(line || ',', '(?:{_CSV_FIELD_PATTERN},){{4}}')),
prices AS (
    SELECT file_name, modified_at, f[1] AS supplier_id, f[2] AS product_id,
        try_cast(f[3] AS DECIMAL(18,2)) AS unit_cost, try_cast(f[4][:10] AS DATE) AS effective_date
    FROM price_fields
    WHERE length(f[1]) BETWEEN 1 AND 50 AND length(f[2]) BETWEEN 1 AND 50
      AND regexp_full_match(f[3], '-?\d{{1,15}}(\.\d+)?')
      AND regexp_full_match(f[4], '\d{{4}}-\d\d-\d\d( \d\d:\d\d:\d\d)?')
      AND try_cast(f[4] AS TIMESTAMP) IS NOT NULL),
prices_in_force AS (
    SELECT * FROM prices WHERE effective_date <= {RUN_TS}::DATE
    QUALIFY row_number() OVER (
        PARTITION BY product_id ORDER BY effective_date DESC, unit_cost, supplier_id) = 1),
calendar AS (
    SELECT d::DATE AS day, strftime(d, '%Y%m%d')::INT AS date_key
    FROM generate_series(DATE '2023-01-01', DATE '2024-12-31', INTERVAL 1 DAY) days(d))"""

SALE_MONTH = "date_trunc('month', transaction_date)::DATE AS sale_month"
