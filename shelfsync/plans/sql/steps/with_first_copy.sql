-- uses: placed_items
SELECT
    item_id,
    tenant_id,
    bib_id,
    first_available_at,
    min(first_available_at) OVER (PARTITION BY tenant_id, bib_id) AS first_copy_at
FROM placed_items
