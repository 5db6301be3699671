-- uses: classified_items, title_state_counts
SELECT
    tenant_id,
    bib_id,
    CASE
        WHEN bool_and(is_ill IS TRUE) FILTER (is_active) AND bool_or(is_ill IS FALSE)
            THEN 'only_ill'
        WHEN bool_and(is_deleted) THEN 'all_deleted'
        WHEN NOT bool_or(is_active) THEN 'mixed'
    END AS reason,
    count(*) AS item_count,
    max(record_status_at) FILTER (is_deleted) AS last_deleted_at
FROM classified_items JOIN title_state_counts USING (tenant_id, bib_id)
WHERE delete_reason IS NULL
GROUP BY tenant_id, bib_id
HAVING reason IS NOT NULL
