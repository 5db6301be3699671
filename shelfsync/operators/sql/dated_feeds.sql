-- uses: dated_items, classified_items, add_numbers, bib_numbers
-- What each title sends, with the latest reference date at which it still does.
WITH dropped AS (
    SELECT
        tenant_id,
        bib_id,
        CASE WHEN bool_and(is_terminal) THEN TIMESTAMP 'infinity'
            ELSE max(record_status_at) FILTER (is_deleted)
        END AS sent_until
    FROM classified_items
    GROUP BY ALL
    HAVING NOT bool_or(is_active)
)
SELECT
    tenant_id, bib_id, 'ADD' AS operation, feed_number, greatest(new_at, recovered_at) AS sent_until
FROM dated_items JOIN add_numbers USING (bib_id)
UNION ALL
SELECT tenant_id, bib_id, 'DELETE', feed_number, sent_until
FROM dropped JOIN bib_numbers USING (bib_id)
