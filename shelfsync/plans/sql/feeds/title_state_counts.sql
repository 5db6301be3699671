-- uses: classified_items
SELECT
    tenant_id,
    bib_id,
    count(*) FILTER (is_active) AS active_items,
    count(*) FILTER (is_deleted AND record_status_at >= TIMESTAMP '2025-03-10')
        AS deleted_in_period,
    count(*) FILTER (is_terminal) AS terminal_items,
    count(*) AS total_items,
    CASE
        WHEN terminal_items = total_items THEN 'all_terminal'
        WHEN deleted_in_period > 0 AND active_items = 0 THEN 'deleted_in_period'
    END AS delete_reason
FROM classified_items
GROUP BY tenant_id, bib_id
