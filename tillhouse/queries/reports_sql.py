"""Reference SQL for the business reports."""

from tillhouse.queries.common_sql import SALE_MONTH, SHARED_CTES, totals

_QUANTITY_SUM = "sum(quantity)::BIGINT AS quantity"
_AMOUNT_SUMS = totals("revenue, discount_amount, cost, gross_profit, net_revenue")

SALES_BY_YEAR_REGION_CATEGORY = f"""{SHARED_CTES}
SELECT year(transaction_date)::INT AS sale_year, region, category, count(*) AS transactions,
    {_QUANTITY_SUM}, {_AMOUNT_SUMS}
FROM loadable WHERE place = 1 GROUP BY ALL
"""

LOAD_SALES_SUMMARIES = f"""
SELECT transaction_date::DATE AS sale_day, store_key, store_id, region, count(*) AS facts,
    count(DISTINCT transaction_id) AS transactions, {_QUANTITY_SUM}, {_AMOUNT_SUMS}
FROM fact_sales LEFT JOIN dim_store USING (store_key) GROUP BY ALL
"""

MONTHLY_CATEGORY_SALES = f"""
WITH months AS (
    SELECT {SALE_MONTH}, category, count(*) AS facts, {_QUANTITY_SUM}, {totals("net_revenue")}
    FROM fact_sales LEFT JOIN dim_product USING (product_key) GROUP BY ALL)
SELECT m.*, m.net_revenue::DOUBLE
        / nullif(sum(m.net_revenue) OVER (PARTITION BY m.sale_month), 0)::DOUBLE AS month_share,
    p.net_revenue AS previous_net_revenue,
    (m.net_revenue - p.net_revenue)::DOUBLE / nullif(p.net_revenue, 0)::DOUBLE AS growth
FROM months m LEFT JOIN months p
    ON p.category IS NOT DISTINCT FROM m.category AND p.sale_month + INTERVAL 1 MONTH = m.sale_month
"""

SALES_GEOGRAPHY_SUBTOTALS = f"""
SELECT (grouping(region) + grouping(state) + grouping(store_id))::INT AS subtotal_level,
    region, state, store_id, count(*) AS facts, {_QUANTITY_SUM},
    {totals("revenue, gross_profit, net_revenue")}
FROM fact_sales LEFT JOIN dim_store USING (store_key)
GROUP BY ROLLUP (region, state, store_id) HAVING count(*) > 0
"""

SALES_BY_SEGMENT_AND_TIER = f"""
SELECT customer_id IS NOT NULL AS is_known, segment, loyalty_tier, count(*) AS facts,
    count(DISTINCT customer_id) AS customers, {totals("net_revenue, discount_amount")},
    sum(f.net_revenue)::DOUBLE / count(*) AS avg_net_revenue
FROM fact_sales f LEFT JOIN dim_customer USING (customer_key) GROUP BY ALL
"""

SALES_BY_FISCAL_PERIOD = f"""{SHARED_CTES},
typed AS (
    SELECT date_key,
        printf('FY%d-P%02d', year(day) + (month(day) >= 2)::INT, (month(day) + 10) % 12 + 1)
            AS fiscal_period,
        CASE WHEN strftime(day, '%m-%d') IN ('01-01', '07-04', '12-25') THEN 'holiday'
            WHEN isodow(day) >= 6 THEN 'weekend' ELSE 'weekday' END AS day_type
    FROM calendar)
SELECT fiscal_period, day_type, count(DISTINCT date_key) AS calendar_days,
    count(sales_key) AS facts, {totals("net_revenue")},
    sum(f.net_revenue)::DOUBLE / count(DISTINCT date_key) AS net_revenue_per_day
FROM typed LEFT JOIN fact_sales f USING (date_key) GROUP BY ALL HAVING count(sales_key) > 0
"""

TOP_PRODUCTS_BY_REGION = f"""
WITH sold AS (
    SELECT region, {SALE_MONTH}, product_id, {_QUANTITY_SUM}, {totals("net_revenue")}
    FROM fact_sales JOIN dim_store USING (store_key) JOIN dim_product USING (product_key)
    GROUP BY ALL)
SELECT region, sale_month, row_number() OVER (
        PARTITION BY region, sale_month ORDER BY net_revenue DESC, product_id)::INT AS sales_rank,
    product_id, quantity, net_revenue
FROM sold QUALIFY sales_rank <= 10
"""

ROLLING_STORE_SALES = """
WITH days AS (
    SELECT store_key, unnest(generate_series(
        min(transaction_date)::DATE, max(transaction_date)::DATE, INTERVAL 1 DAY))::DATE AS sale_day
    FROM fact_sales GROUP BY store_key),
daily AS (
    SELECT d.store_key, sale_day, count(sales_key) AS facts,
        coalesce(sum(net_revenue), 0)::DECIMAL(38,2) AS net_revenue
    FROM days d LEFT JOIN fact_sales f
        ON f.store_key = d.store_key AND transaction_date::DATE = sale_day
    GROUP BY ALL)
SELECT *, sum(net_revenue) OVER (w ROWS 6 PRECEDING) AS net_revenue_7d,
    sum(net_revenue) OVER (w ROWS 27 PRECEDING) AS net_revenue_28d,
    sum(net_revenue) OVER (PARTITION BY store_key, last_day(sale_day) ORDER BY sale_day)
        AS net_revenue_mtd
FROM daily WINDOW w AS (PARTITION BY store_key ORDER BY sale_day)
"""

SALES_BY_TIER_AT_SALE_TIME = f"""{SHARED_CTES},
attributed AS (
    SELECT s.*, customer_key IS NOT NULL AS has_version, loyalty_tier AS tier_at_sale
    FROM sales s LEFT JOIN dim_customer d
        ON d.customer_id = s.customer_id AND start_date <= transaction_date
        AND coalesce(end_date, 'infinity'::TIMESTAMP) > transaction_date
    WHERE s.customer_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY start_date DESC, customer_key DESC) = 1)
SELECT {SALE_MONTH}, has_version, tier_at_sale, loyalty_tier AS current_tier,
    count(*) AS transactions, {totals("total_amount")}
FROM attributed LEFT JOIN customers USING (customer_id) GROUP BY ALL
"""

# Exact distinct customer counts, used as the baseline for the sketch estimates.
EXACT_DISTINCT_CUSTOMERS = f"""
SELECT region, sale_month, count(*) AS facts, count(DISTINCT customer_id) AS buyers
FROM (SELECT *, {SALE_MONTH} FROM fact_sales)
JOIN dim_store USING (store_key) JOIN dim_customer USING (customer_key)
GROUP BY CUBE (region, sale_month)
"""

ORDER_FULFILMENT_SUMMARY = f"""{SHARED_CTES},
timed AS (
    SELECT *, CASE WHEN ship_date >= order_date THEN date_diff('second', order_date, ship_date) END
        AS seconds
    FROM last_copies WHERE order_date IS NOT NULL)
SELECT date_trunc('month', order_date)::DATE AS order_month,
    lower(trim(order_status, ' ')) AS order_status, count(*) AS order_count,
    {totals("total_amount")}, count(seconds) AS shipped,
    sum(seconds)::DOUBLE / (count(seconds) * 3600) AS avg_hours_to_ship
FROM timed GROUP BY 1, 2
"""

CUSTOMER_VALUE_ACROSS_CHANNELS = f"""{SHARED_CTES},
in_store AS (
    SELECT customer_id, count(*) AS n, sum(total_amount) AS amount, max(transaction_date) AS latest
    FROM sales GROUP BY ALL),
on_web AS (
    SELECT customer_id, count(*) AS n, sum(total_amount) AS amount, max(order_date) AS latest
    FROM last_copies WHERE order_date IS NOT NULL AND total_amount >= 0 GROUP BY ALL)
SELECT customer_id,
    coalesce(s.n, 0) AS store_sales, coalesce(s.amount, 0)::DECIMAL(38,2) AS store_amount,
    coalesce(w.n, 0) AS web_orders, coalesce(w.amount, 0)::DECIMAL(38,2) AS web_amount,
    greatest(s.latest, w.latest) AS last_purchase
FROM (SELECT DISTINCT customer_id FROM crm_customers)
LEFT JOIN in_store s USING (customer_id) LEFT JOIN on_web w USING (customer_id)
"""
