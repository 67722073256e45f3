"""Reference SQL for the supplier cost and margin queries."""

from tillhouse.queries.common_sql import SALE_MONTH, SHARED_CTES, totals

EFFECTIVE_SUPPLIER_COST = f"""{SHARED_CTES}
SELECT product_id, d.unit_cost AS dimension_cost, supplier_id, p.unit_cost AS supplier_cost,
    effective_date, (p.unit_cost - d.unit_cost)::DECIMAL(18,2) AS cost_change
FROM products d LEFT JOIN prices_in_force p USING (product_id)
"""

SUPPLIER_PRICE_PERIODS = f"""{SHARED_CTES},
daily AS (
    SELECT supplier_id, product_id, effective_date,
        first(unit_cost ORDER BY modified_at DESC, unit_cost) AS unit_cost
    FROM prices GROUP BY ALL),
changes AS (
    SELECT * FROM daily
    QUALIFY unit_cost IS DISTINCT FROM lag(unit_cost) OVER (
        PARTITION BY supplier_id, product_id ORDER BY effective_date))
SELECT supplier_id, product_id, effective_date AS valid_from,
    lead(effective_date) OVER w AS valid_to, unit_cost, lag(unit_cost) OVER w AS previous_cost
FROM changes WINDOW w AS (PARTITION BY supplier_id, product_id ORDER BY effective_date)
"""

MARGIN_AT_SUPPLIER_COST = f"""{SHARED_CTES},
cheapest AS (SELECT product_id, effective_date, min(unit_cost) AS price FROM prices GROUP BY ALL),
costed AS (
    SELECT s.product_id, {SALE_MONTH}, price,
        CASE WHEN price IS NOT NULL THEN quantity * unit_price END AS revenue,
        quantity * price AS supplier_cost, quantity * (unit_price - price) AS margin
    FROM sales s ASOF LEFT JOIN cheapest c
        ON s.product_id = c.product_id AND transaction_date::DATE >= effective_date)
SELECT product_id, sale_month, count(*) AS transactions, count(price) AS priced,
    {totals("revenue, supplier_cost, margin")}
FROM costed GROUP BY ALL
"""

APPLY_SUPPLIER_COSTS = f"""{SHARED_CTES}
SELECT d.* REPLACE (coalesce(p.unit_cost, d.unit_cost) AS unit_cost)
FROM dim_product d
LEFT JOIN prices_in_force p ON p.product_id = d.product_id AND is_current AND p.unit_cost > 0
"""
