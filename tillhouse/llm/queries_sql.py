"""Straightforward DuckDB implementations of the corpus queries that can be expressed in SQL."""

EXACT_DUPLICATES = r"""
WITH normalised AS (
    SELECT doc_id, length(coalesce(text, '')) AS points,
           regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT doc_id,
       first_value(doc_id) OVER (PARTITION BY content ORDER BY points DESC, doc_id) AS keep_id,
       count(*) OVER (PARTITION BY content) AS group_size,
       doc_id = keep_id AS kept,
       sha256(content) AS text_sha256
FROM normalised
"""

DOCUMENTS_WITHOUT_BOILERPLATE = """
WITH lines AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS position
    FROM (SELECT doc_id, source, string_split(text, chr(10)) AS parts FROM documents)
), trimmed AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS content FROM lines
), judged AS (
    SELECT *, content <> '' AND count(DISTINCT source) OVER (PARTITION BY content)
                  >= CASE WHEN length(content) >= 20 THEN 3 ELSE 10 END AS goes
    FROM trimmed
), rebuilt AS (
    SELECT doc_id, count(*) FILTER (goes) AS removed,
           coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT goes), '') AS text
    FROM judged GROUP BY doc_id
)
SELECT doc_id, source, rebuilt.text, coalesce(removed, 0)::INT AS removed_lines
FROM documents LEFT JOIN rebuilt USING (doc_id)
"""
