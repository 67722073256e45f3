"""Reference SQL for the rule-based customer matching queries."""

from tillhouse.queries.common_sql import EMAIL_PATTERN, SHARED_CTES

_EMAIL_KEY = f"""CASE WHEN regexp_full_match(lower(trim(email, ' ')), {EMAIL_PATTERN})
    THEN lower(trim(email, ' ')) END"""

DEDUPE_CUSTOMERS_BY_EMAIL = f"""{SHARED_CTES}
SELECT customer_id, email_key, first_value(customer_id) OVER w AS survivor_id,
    count(*) OVER w AS group_size
FROM (SELECT *, {_EMAIL_KEY} AS email_key FROM latest_records)
WINDOW w AS (
    PARTITION BY email_key, CASE WHEN email_key IS NULL THEN customer_id END
    ORDER BY last_modified_date DESC, customer_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
"""

# DuckDB measures edit distance in bytes, so first map each pair's characters to single bytes.
NEAR_DUPLICATE_CUSTOMERS = f"""{SHARED_CTES},
people AS (
    SELECT customer_id, nullif(trim(zip_code, ' ')[:5], '') AS zip,
        nullif(regexp_extract(address, '[0-9]+'), '') AS house,
        regexp_extract_all(lower(trim(first_name, ' ') || ' ' || trim(last_name, ' ')), '(?s).')
            AS letters
    FROM latest_records WHERE first_name IS NOT NULL AND last_name IS NOT NULL),
neighbours AS (
    SELECT a.customer_id AS customer_id_a, b.customer_id AS customer_id_b,
        a.letters AS x, b.letters AS y, list_distinct(a.letters || b.letters) AS alphabet
    FROM people a JOIN people b USING (zip, house) WHERE a.customer_id < b.customer_id),
measured AS (
    SELECT customer_id_a, customer_id_b, levenshtein(
        array_to_string([chr(list_position(alphabet, c)) FOR c IN x], ''),
        array_to_string([chr(list_position(alphabet, c)) FOR c IN y], ''))::INT AS distance
    FROM neighbours)
SELECT * FROM measured WHERE distance <= 2
"""

CUSTOMER_IDENTITY_GROUPS = f"""
WITH RECURSIVE contacts AS (
    SELECT customer_id, {_EMAIL_KEY} AS contact FROM crm_customers
    UNION
    SELECT customer_id,
        nullif(regexp_extract(regexp_replace(phone, '[^0-9]', '', 'g'), '^1?(.{{10}})$', 1), '')
    FROM crm_customers),
links AS (
    SELECT customer_id AS a, min(customer_id) OVER (PARTITION BY contact) AS b
    FROM contacts WHERE contact IS NOT NULL),
both_ways AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
reached(customer_id, origin) AS (
    SELECT customer_id, customer_id FROM crm_customers
    UNION
    SELECT b, origin FROM reached JOIN both_ways ON a = customer_id WHERE origin < b)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT customer_id, min(origin) AS group_id FROM reached GROUP BY ALL)
"""
