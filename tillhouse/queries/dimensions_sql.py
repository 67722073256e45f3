"""Reference SQL for the date, store and product dimension loads."""

from tillhouse.queries.common_sql import RUN_TS, SHARED_CTES, differs

_STORE_ATTRIBUTES = """store_name, address, city, state, zip_code, country, region, store_format,
    open_date, close_date, is_active, square_footage, manager_name"""
_PRODUCT_TRACKED = "product_name, category, sub_category, brand, unit_price"

BUILD_DATE_DIMENSION = """
WITH years AS (
    SELECT year(extract_date) AS y FROM pos_sales UNION SELECT year(load_date) FROM fact_sales),
days AS (
    SELECT unnest(generate_series(
        make_date(min(y), 1, 1), make_date(max(y), 12, 31), INTERVAL 1 DAY))::DATE AS d
    FROM years),
named AS (
    SELECT d, CASE strftime(d, '%m-%d') WHEN '01-01' THEN 'New Year'
        WHEN '07-04' THEN 'Independence Day' WHEN '12-25' THEN 'Christmas' END AS holiday_name
    FROM days)
SELECT strftime(d, '%Y%m%d')::INT AS date_key, d AS date, dayname(d) AS day_of_week,
    day(d)::INT AS day_of_month, dayofyear(d)::INT AS day_of_year,
    weekofyear(d)::INT AS week_of_year, month(d)::INT AS month, monthname(d) AS month_name,
    quarter(d)::INT AS quarter, year(d)::INT AS year, holiday_name IS NOT NULL AS is_holiday,
    holiday_name, isodow(d) >= 6 AS is_weekend, strftime(d, 'FY%Y-P%m') AS fiscal_period,
    'FY' || year(d) || '-Q' || quarter(d) AS fiscal_quarter, year(d)::INT AS fiscal_year
FROM named
"""

LOAD_STORE_DIMENSION = f"""{SHARED_CTES},
winners AS (
    SELECT * EXCLUDE (update_id, received_at) FROM store_records
    QUALIFY update_id = max(update_id) OVER (PARTITION BY store_id))
SELECT store_id, store_key, {_STORE_ATTRIBUTES}, 'unchanged' AS change_kind
FROM dim_store ANTI JOIN winners USING (store_id)
UNION ALL BY NAME
SELECT store_key, w.*,
    IF({differs("d", "w", _STORE_ATTRIBUTES)}, 'updated', 'unchanged') AS change_kind
FROM dim_store d JOIN winners w USING (store_id)
UNION ALL BY NAME
SELECT *, 'inserted' AS change_kind, (SELECT coalesce(max(store_key), 0) FROM dim_store)
    + row_number() OVER (ORDER BY store_id) AS store_key
FROM winners ANTI JOIN dim_store USING (store_id)
"""

LOAD_PRODUCT_DIMENSION = f"""{SHARED_CTES},
winners AS (
    SELECT * EXCLUDE (update_id, received_at) FROM product_records
    QUALIFY update_id = max(update_id) OVER (PARTITION BY product_id))
SELECT * FROM dim_product WHERE NOT is_current OR product_id NOT IN (SELECT product_id FROM winners)
UNION ALL
SELECT product_key, w.*, start_date, end_date, is_current
FROM dim_product JOIN winners w USING (product_id) WHERE is_current
UNION ALL
SELECT (SELECT coalesce(max(product_key), 0) FROM dim_product)
    + row_number() OVER (ORDER BY product_id), *, {RUN_TS}, NULL, true
FROM winners ANTI JOIN products USING (product_id)
"""

LOAD_PRODUCT_HISTORY = f"""{SHARED_CTES},
states AS (
    SELECT update_id, received_at, product_id, struct_pack({_PRODUCT_TRACKED}) AS state
    FROM product_records
    UNION ALL
    SELECT NULL, NULL, product_id, struct_pack({_PRODUCT_TRACKED}) FROM products),
opened AS (
    SELECT * FROM states
    QUALIFY update_id IS NOT NULL AND state IS DISTINCT FROM lag(state) OVER (
        PARTITION BY product_id ORDER BY received_at NULLS FIRST, update_id))
SELECT update_id, (SELECT coalesce(max(product_key), 0) FROM dim_product)
        + row_number() OVER (ORDER BY product_id, received_at, update_id) AS product_key,
    product_id, unnest(state), received_at AS start_date, lead(received_at) OVER w AS end_date,
    lead(received_at) OVER w IS NULL AS is_current
FROM opened WINDOW w AS (PARTITION BY product_id ORDER BY received_at, update_id)
"""
