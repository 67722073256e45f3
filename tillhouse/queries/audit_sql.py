"""Reference SQL for the audit queries."""

from tillhouse.queries.common_sql import RUN_TS

_END_EVENTS_CTE = """
WITH ends AS (
    SELECT * FROM package_events WHERE status <> 'Running'
    QUALIFY row_number() OVER (
        PARTITION BY package_name, start_time ORDER BY logged_at DESC, event_id DESC) = 1)"""

LOG_EXTRACTS = """
WITH extracts AS (
    SELECT 'pos_sales' AS source_table, source_system, extract_date, count(*) AS row_count,
        max(transaction_date) AS high_water
    FROM pos_sales GROUP BY ALL
    UNION ALL
    SELECT 'stock_levels', 'INVENTORY', extract_date, count(*), max(snapshot_date)::TIMESTAMP
    FROM stock_levels GROUP BY ALL)
SELECT *, lag(row_count) OVER w AS previous_row_count, lead(row_count) OVER w IS NULL AS is_latest,
    'Success' AS extract_status
FROM extracts WINDOW w AS (PARTITION BY source_table, source_system ORDER BY extract_date)
"""

LOG_PACKAGE_EXECUTIONS = f"""{_END_EVENTS_CTE},
starts AS (
    SELECT * FROM package_events WHERE status = 'Running'
    QUALIFY event_id = min(event_id) OVER (PARTITION BY package_name, start_time))
SELECT package_name, start_time, s.event_id AS execution_id, e.logged_at AS end_time,
    coalesce(e.status, 'Running') AS status, e.rows_processed, e.error_message, s.server_name,
    s.user_name
FROM starts s LEFT JOIN ends e USING (package_name, start_time)
"""

PACKAGE_RUN_HISTORY = f"""{_END_EVENTS_CTE},
timed AS (
    SELECT package_name, date_trunc('month', start_time)::DATE AS run_month, status, rows_processed,
        CASE WHEN status = 'Success' AND logged_at >= start_time
            THEN epoch_us(logged_at) - epoch_us(start_time) END AS micros
    FROM (SELECT DISTINCT package_name, start_time FROM package_events)
    LEFT JOIN ends USING (package_name, start_time)),
compared AS (
    SELECT *, median(micros) OVER (PARTITION BY package_name, run_month) AS middle FROM timed)
SELECT package_name, run_month, count(*) AS runs,
    count(*) FILTER (status = 'Success') AS succeeded,
    count(*) FILTER (status <> 'Success') AS failed,
    count(*) FILTER (status IS NULL) AS unfinished,
    sum(rows_processed)::BIGINT AS rows_processed, max(middle) / 1e6 AS median_seconds,
    max(micros) / 1e6 AS max_seconds, count(*) FILTER (micros > 3 * middle) AS slow_runs
FROM compared GROUP BY ALL
"""

SOURCE_FRESHNESS = f"""
WITH delivered AS (
    SELECT 'pos_sales' AS source_table, source_system, extract_date FROM pos_sales
    UNION ALL
    SELECT 'stock_levels', 'INVENTORY', extract_date FROM stock_levels)
SELECT source_table, source_system, max(extract_date) AS last_extract,
    ({RUN_TS}::DATE - max(extract_date)::DATE)::INT AS days_since, count(*) AS rows_extracted,
    {RUN_TS}::DATE - min(extract_date)::DATE + 1 - count(DISTINCT extract_date::DATE) AS missed_nights
FROM delivered WHERE extract_date <= {RUN_TS} GROUP BY ALL
"""
