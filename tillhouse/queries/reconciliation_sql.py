"""Reference SQL for the reconciliation jobs and the exact column profile."""

from tillhouse.queries.common_sql import SALE_TIEBREAK_ORDER, SHARED_CTES
from tillhouse.specs import TIMESTAMP_NTZ
from tillhouse.tables import FACT_SALES


def _build_aggregate_sql(discount_column: str, amount_column: str) -> str:
    hash_input = f"""concat_ws('|', transaction_id, quantity, unit_price,
        coalesce({discount_column}::VARCHAR, 'NULL'), {amount_column})"""
    return f"""SELECT transaction_date::DATE AS day, store_id, count(*) AS n, sum({amount_column}) AS amount,
        sum(('0x' || md5({hash_input})[:8])::BIGINT)::DECIMAL(38,0) AS checksum"""


_COMPARISON_CTE = f"""{SHARED_CTES},
staged AS ({_build_aggregate_sql("discount", "total_amount")} FROM sales GROUP BY ALL),
loaded AS (
    {_build_aggregate_sql("discount_percent", "net_revenue")}
    FROM fact_sales LEFT JOIN dim_store USING (store_key) GROUP BY ALL),
compared AS (
    SELECT coalesce(s.day, t.day) AS sale_day, coalesce(s.store_id, t.store_id) AS store_id,
        coalesce(s.n, 0) AS source_rows, coalesce(t.n, 0) AS target_rows,
        coalesce(s.amount, 0)::DECIMAL(38,2) AS source_amount,
        coalesce(t.amount, 0)::DECIMAL(38,2) AS target_amount,
        s.checksum AS source_checksum, t.checksum AS target_checksum
    FROM staged s FULL JOIN loaded t ON s.day = t.day AND s.store_id = t.store_id)"""

RECONCILE_ROW_COUNTS = f"""{_COMPARISON_CTE}
SELECT * EXCLUDE (source_checksum, target_checksum), CASE
    WHEN target_rows = 0 THEN 'source_only' WHEN source_rows = 0 THEN 'target_only'
    WHEN source_rows <> target_rows THEN 'count_differs'
    WHEN source_amount <> target_amount THEN 'amount_differs' ELSE 'match' END AS verdict
FROM compared
"""

RECONCILE_CHECKSUMS = f"""{_COMPARISON_CTE}
SELECT * EXCLUDE (source_amount, target_amount),
    coalesce(source_rows = target_rows AND source_checksum = target_checksum, false) AS is_match
FROM compared
"""

DIFF_REBUILT_FACTS = f"""
WITH seen AS (
    SELECT * FROM pos_sales WHERE extract_date <= (SELECT max(load_date) FROM fact_sales)
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY extract_date DESC, {SALE_TIEBREAK_ORDER}) = 1),
loaded AS (
    SELECT transaction_id, transaction_date, quantity, revenue, discount_amount, net_revenue
    FROM fact_sales),
rebuilt AS (
    SELECT transaction_id, transaction_date, quantity, (quantity * unit_price)::DECIMAL(18,2),
        round(quantity * unit_price::DECIMAL(24,2) * discount * 0.01, 2)::DECIMAL(18,2),
        total_amount
    FROM seen WHERE quantity > 0 AND unit_price > 0),
extra AS (
    SELECT 'old' AS side, * FROM (FROM loaded EXCEPT ALL FROM rebuilt)
    UNION ALL
    SELECT 'new', * FROM (FROM rebuilt EXCEPT ALL FROM loaded))
SELECT *, transaction_id IN (
    SELECT transaction_id FROM loaded INTERSECT SELECT transaction_id FROM rebuilt) AS in_both
FROM (SELECT *, count(*) AS surplus FROM extra GROUP BY ALL)
"""


def _profile(column: str, is_timestamp: bool) -> str:
    cast_template = (
        "strftime({}, '%Y-%m-%d %H:%M:%S')" if is_timestamp else "{}::VARCHAR"
    )
    return f"""
        SELECT '{column}' AS column_name, count(*) AS row_count,
            count(*) - count({column}) AS null_count, count(DISTINCT {column}) AS distinct_count,
            {cast_template.format(f"min({column})")} AS min_value,
            {cast_template.format(f"max({column})")} AS max_value
        FROM fact_sales"""


PROFILE_SALES_FACTS = " UNION ALL ".join(
    _profile(field.name, field.type == TIMESTAMP_NTZ) for field in FACT_SALES.fields
)
