"""DuckDB reference SQL defining the expected results of queries that can be expressed in SQL."""

CAPTURE_INDEX = """
WITH payloads AS (
    SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest
    FROM pages),
referred AS (
    SELECT *, if(payload_bytes >= 100, nullif(min(page_id) OVER (PARTITION BY payload_digest), page_id), NULL) AS first
    FROM payloads)
SELECT * EXCLUDE (first), if(first IS NULL, 'response', 'revisit') AS record_type, first AS refers_to FROM referred
"""
