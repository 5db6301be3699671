-- uses: placed_items
-- Eligible items, with the times at which they were new and last recovered, if ever.
WITH ranked AS (
    SELECT
        *,
        rank() OVER (PARTITION BY tenant_id, bib_id ORDER BY first_available_at NULLS LAST) AS place
    FROM placed_items
)
SELECT
    item_id,
    tenant_id,
    bib_id,
    CASE WHEN place = 1 THEN first_available_at END AS new_at,
    (
        SELECT max(changed_at) FROM item_history AS event
        WHERE event.item_id = ranked.item_id
          AND event.old_item_status IN (7, 10, 11)
          AND ranked.item_status BETWEEN 1 AND 6
    ) AS recovered_at
FROM ranked
WHERE NOT is_ill AND record_status = 1
