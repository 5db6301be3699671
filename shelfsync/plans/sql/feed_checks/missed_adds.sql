-- uses: classified_items, add_reasons
WITH items AS (
    SELECT
        *,
        (NOT is_ill AND record_status = 1 AND item_status BETWEEN 1 AND 6) IS TRUE AS is_usable,
        (first_available_at >= TIMESTAMP '2025-03-10') IS TRUE AS is_recent,
        EXISTS (
            FROM item_history AS event
            WHERE event.item_id = classified_items.item_id
              AND old_item_status IN (8, 9, 16, 20, 21)
              AND changed_at >= TIMESTAMP '2025-03-10'
        ) AS came_back
    FROM classified_items ANTI JOIN add_reasons USING (tenant_id, bib_id)
)
SELECT
    tenant_id,
    bib_id,
    bool_or(is_usable AND came_back) AS returned,
    bool_or(is_usable AND is_recent) AND NOT bool_or(is_active AND NOT is_recent) AS replaced
FROM items
GROUP BY ALL
HAVING returned OR replaced
