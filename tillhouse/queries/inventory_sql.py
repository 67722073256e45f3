"""Reference SQL for the inventory queries."""

from tillhouse.queries.common_sql import RUN_TS, SHARED_CTES

_KEYED_STOCK_CTE = f"""{SHARED_CTES},
keyed AS (
    SELECT stock.*, store_key, region, product_key, category, unit_cost
    FROM stock JOIN dim_store USING (store_id) JOIN products USING (product_id))"""
_QUANTITY_SUMS = """sum(quantity_on_hand)::BIGINT AS quantity_on_hand,
    sum(quantity_on_order)::BIGINT AS quantity_on_order"""

TRANSFORM_INVENTORY_FACTS = f"""{_KEYED_STOCK_CTE}
SELECT date_key, store_key, product_key, quantity_on_hand, quantity_on_order, reorder_point,
    floor(quantity_on_hand::BIGINT * 28 / (
        SELECT sum(quantity) FROM sales s
        WHERE s.store_id = k.store_id AND s.product_id = k.product_id
          AND transaction_date::DATE BETWEEN k.snapshot_date - 27 AND k.snapshot_date
    ))::BIGINT AS days_of_supply,
    (quantity_on_hand * unit_cost)::DECIMAL(18,2) AS inventory_value, snapshot_date
FROM keyed k JOIN calendar ON day = snapshot_date
"""

LOAD_INVENTORY_FACTS = f"""{_KEYED_STOCK_CTE}
SELECT snapshot_date, store_key, count(*) AS facts, {_QUANTITY_SUMS}
FROM keyed WHERE year(snapshot_date) IN (2023, 2024) GROUP BY ALL
"""

INVENTORY_SUMMARY = f"""{_KEYED_STOCK_CTE}
SELECT snapshot_date, region, category, count(*) AS positions, {_QUANTITY_SUMS},
    sum(k.quantity_on_hand * unit_cost)::DECIMAL(38,2) AS inventory_value,
    count(*) FILTER (k.quantity_on_hand <= reorder_point) AS to_reorder
FROM keyed k GROUP BY ALL
"""

REORDER_REPORT = f"""{SHARED_CTES}
SELECT store_id, product_id, quantity_on_hand, quantity_on_order, reorder_point, supplier_id,
    unit_cost
FROM stock LEFT JOIN prices_in_force USING (product_id)
WHERE snapshot_date = {RUN_TS}::DATE AND quantity_on_hand <= reorder_point
"""

STOCKOUT_SPELLS = f"""{SHARED_CTES},
placed AS (
    SELECT *, sum((quantity_on_hand > 0)::INT) OVER w AS spell, lead(snapshot_date) OVER w AS later
    FROM stock WINDOW w AS (PARTITION BY store_id, product_id ORDER BY snapshot_date))
SELECT store_id, product_id, min(snapshot_date) AS first_day, max(snapshot_date) AS last_day,
    count(*) AS snapshots, arg_max_null(later, snapshot_date) AS back_in_stock
FROM placed WHERE quantity_on_hand <= 0 GROUP BY store_id, product_id, spell
"""
