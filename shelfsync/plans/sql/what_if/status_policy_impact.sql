-- uses: nightly_feeds, add_reasons, classified_items, add_numbers, bib_numbers
WITH items AS (
    SELECT
        *,
        (item_status IN (7, 8, 9, 10, 11, 21)) IS TRUE AS is_out,
        (record_status <> (
            SELECT record_status FROM record_statuses
            WHERE lower(rtrim(record_status_name, ' ')) = 'deleted'
        )) IS TRUE AS is_kept
    FROM classified_items
),
added AS (
    SELECT tenant_id, bib_id FROM add_reasons WHERE is_new
    UNION
    SELECT tenant_id, bib_id
    FROM items JOIN item_history USING (item_id)
    WHERE NOT is_ill
      AND record_status = 1
      AND item_status BETWEEN 1 AND 6
      AND old_item_status IN (7, 8, 9, 10, 11, 21)
      AND changed_at >= TIMESTAMP '2025-03-10'
),
dropped AS (
    SELECT tenant_id, bib_id
    FROM items
    GROUP BY ALL
    HAVING NOT bool_or(is_kept AND NOT is_out)
       AND (bool_and(is_out) OR bool_or(is_deleted AND record_status_at >= TIMESTAMP '2025-03-10'))
),
proposed AS (
    SELECT tenant_id, 'ADD' AS operation, feed_number FROM added JOIN add_numbers USING (bib_id)
    UNION
    SELECT tenant_id, 'DELETE', feed_number FROM dropped JOIN bib_numbers USING (bib_id)
)
SELECT *, 'gained' AS effect FROM (FROM proposed EXCEPT FROM nightly_feeds)
UNION ALL
SELECT *, 'lost' FROM (FROM nightly_feeds EXCEPT FROM proposed)
