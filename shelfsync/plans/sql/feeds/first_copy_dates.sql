-- uses: placed_items
SELECT
    tenant_id,
    bib_id,
    first_copy_at,
    count(*) FILTER (first_available_at = first_copy_at) AS first_copies,
    coalesce(first_copy_at >= TIMESTAMP '2025-03-10', false) AS is_new
FROM (
    SELECT *, min(first_available_at) OVER (PARTITION BY tenant_id, bib_id) AS first_copy_at
    FROM placed_items
)
GROUP BY ALL
