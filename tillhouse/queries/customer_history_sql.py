"""Reference SQL for the customer history queries."""

from tillhouse.queries.common_sql import (
    CUSTOMER_TRACKED_COLUMNS,
    RUN_TS,
    SHARED_CTES,
    differs,
)

_NEXT_KEY = """(SELECT coalesce(max(customer_key), 0) FROM dim_customer)
    + row_number() OVER (ORDER BY customer_id)"""
_VERSION_WINDOW = "PARTITION BY customer_id ORDER BY start_date, customer_key"
_CHANGED_COLUMNS = ", ".join(
    f"CASE WHEN {differs('s', 'd', name)} THEN '{name}' END"
    for name in (
        "email",
        "phone",
        "loyalty_tier",
        "segment",
        "address",
        "city",
        "state",
    )
)
_CLASSIFIED_CTES = f"""{SHARED_CTES},
classified AS (
    SELECT s.*, customer_key, CASE
            WHEN customer_key IS NULL THEN 'new'
            WHEN {differs("s", "d", "email, phone")} THEN 'fixed_changed'
            WHEN {differs("s", "d", "loyalty_tier, segment, address, city, state")}
                THEN 'changing_changed'
            ELSE 'unchanged' END AS change_class,
        CASE WHEN customer_key IS NOT NULL THEN concat_ws(',', {_CHANGED_COLUMNS}) END
            AS changed_columns
    FROM incoming s LEFT JOIN customers d USING (customer_id))"""

LOAD_CUSTOMER_HISTORY = f"""{SHARED_CTES},
closed AS (
    SELECT d.* FROM dim_customer d JOIN incoming s USING (customer_id)
    WHERE is_current AND {differs("d", "s", CUSTOMER_TRACKED_COLUMNS)}),
untouched AS (SELECT * FROM dim_customer ANTI JOIN closed USING (customer_key))
SELECT * FROM untouched
UNION ALL
SELECT * REPLACE ({RUN_TS} AS end_date, false AS is_current, {RUN_TS} AS record_modified_date) FROM closed
UNION ALL
SELECT {_NEXT_KEY}, customer_id, full_name, email, phone, address, city, state, zip_code, country,
    segment, loyalty_tier, loyalty_points, {RUN_TS}, NULL, true, {RUN_TS}, {RUN_TS}
FROM incoming WHERE customer_id NOT IN (SELECT customer_id FROM untouched WHERE is_current)
"""

CHANGES_HIDDEN_BY_NULLS = f"""{SHARED_CTES}
SELECT customer_key, customer_id, start_date FROM dim_customer d JOIN incoming s USING (customer_id)
WHERE is_current AND {differs("d", "s", CUSTOMER_TRACKED_COLUMNS)}
  AND {differs("d", "s", CUSTOMER_TRACKED_COLUMNS, "<>")} IS NOT TRUE
"""

CLASSIFY_CUSTOMER_CHANGES = f"""{_CLASSIFIED_CTES}
SELECT customer_id, customer_key, change_class, changed_columns FROM classified
"""

LOAD_CUSTOMER_HISTORY_CLASSIFIED = f"""{_CLASSIFIED_CTES}
SELECT customer_id, 'expired' AS change_kind, customer_key, full_name, email, phone, address, city,
    state, zip_code, country, segment, loyalty_tier, loyalty_points, start_date,
    {RUN_TS} AS end_date, false AS is_current
FROM dim_customer
WHERE customer_key IN (SELECT customer_key FROM classified WHERE change_class = 'changing_changed')
UNION ALL
SELECT customer_id, 'inserted', {_NEXT_KEY}, full_name, email, phone, address, city,
    state, NULL, NULL, segment, loyalty_tier, NULL, {RUN_TS}, NULL, true
FROM classified WHERE change_class IN ('new', 'changing_changed')
"""

APPLY_CUSTOMER_CHANGES = f"""{SHARED_CTES},
feed AS (
    SELECT customer_id, arg_max(change_type, change_version) = 'D' AS deleted
    FROM crm_changes GROUP BY ALL),
counted AS (
    SELECT f.customer_id, deleted, s.customer_id IS NOT NULL AS sourced,
        count(customer_key) AS current_before,
        count(customer_key) FILTER (
            deleted OR s.customer_id IS NOT NULL AND {differs("d", "s", CUSTOMER_TRACKED_COLUMNS)}
        ) AS rows_closed
    FROM feed f
    LEFT JOIN incoming s ON s.customer_id = f.customer_id
    LEFT JOIN dim_customer d ON d.customer_id = f.customer_id AND is_current
    GROUP BY ALL),
applied AS (
    SELECT *, (sourced AND NOT deleted AND rows_closed = current_before)::BIGINT AS rows_opened
    FROM counted)
SELECT customer_id, CASE WHEN deleted THEN 'deleted' WHEN NOT sourced THEN 'no_source'
        WHEN rows_closed > 0 THEN 'changed' WHEN rows_opened > 0 THEN 'new'
        ELSE 'unchanged' END AS outcome,
    rows_closed, rows_opened, current_before - rows_closed + rows_opened AS current_rows
FROM applied
"""

LATEST_EXPIRED_VERSIONS = """
SELECT customer_key, customer_id, start_date, end_date, loyalty_tier, segment,
    bool_or(is_current) OVER (PARTITION BY customer_id) AS has_current
FROM dim_customer WHERE customer_id IN (SELECT customer_id FROM crm_customers WHERE is_active)
QUALIFY NOT is_current AND end_date = max(end_date) OVER (PARTITION BY customer_id)
"""

CHECK_CUSTOMER_HISTORY = f"""
WITH placed AS (
    SELECT *, max(coalesce(end_date, 'infinity'::TIMESTAMP)) OVER (
            {_VERSION_WINDOW} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach,
        lead(customer_key) OVER ({_VERSION_WINDOW}) IS NULL AS is_last,
        sum(is_current::INT) OVER (PARTITION BY customer_id) AS currents
    FROM dim_customer),
found AS (
    SELECT customer_key, unnest([
        CASE WHEN end_date <= start_date THEN 'empty_period' END,
        CASE WHEN is_current <> (end_date IS NULL) THEN 'flag_mismatch' END,
        CASE WHEN start_date < reach THEN 'overlap' END,
        CASE WHEN start_date > reach THEN 'gap' END,
        CASE WHEN is_current AND currents > 1 THEN 'several_current' END,
        CASE WHEN is_last AND currents = 0 THEN 'no_current' END]) AS problem, customer_id
    FROM placed)
SELECT * FROM found WHERE problem IS NOT NULL
"""

REPAIR_CUSTOMER_HISTORY = f"""
WITH marked AS (
    SELECT *, struct_pack({CUSTOMER_TRACKED_COLUMNS}) IS DISTINCT FROM
        lag(struct_pack({CUSTOMER_TRACKED_COLUMNS})) OVER ({_VERSION_WINDOW}) AS survives
    FROM dim_customer),
runs AS (SELECT *, sum(survives::INT) OVER ({_VERSION_WINDOW}) AS run FROM marked),
survivors AS (
    SELECT customer_id, run, max(customer_key) FILTER (survives) AS surviving_key,
        min(start_date) AS start_date, count(DISTINCT customer_key) - 1 AS merged_rows,
        count(sales_key) AS facts
    FROM runs LEFT JOIN fact_sales USING (customer_key) GROUP BY ALL)
SELECT surviving_key AS customer_key, customer_id, start_date, lead(start_date) OVER w AS end_date,
    lead(start_date) OVER w IS NULL AS is_current, merged_rows, facts
FROM survivors WINDOW w AS (PARTITION BY customer_id ORDER BY run)
"""

LOYALTY_TIER_MOVES = f"""
WITH entries AS (
    SELECT * FROM dim_customer WINDOW w AS ({_VERSION_WINDOW})
    QUALIFY row_number() OVER w = 1 OR loyalty_tier IS DISTINCT FROM lag(loyalty_tier) OVER w),
changes AS (
    SELECT *, lag(loyalty_tier) OVER w AS from_tier, lag(start_date) OVER w AS since
    FROM entries WINDOW w AS ({_VERSION_WINDOW}))
SELECT date_trunc('month', start_date)::DATE AS move_month, from_tier, loyalty_tier AS to_tier,
    count(*) AS moves, count(DISTINCT customer_id) AS customers,
    sum(start_date::DATE - since::DATE)::DOUBLE / count(*) AS avg_days_in_tier
FROM changes WHERE since IS NOT NULL GROUP BY ALL
"""
