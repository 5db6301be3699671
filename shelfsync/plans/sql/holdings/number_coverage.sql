-- uses: held_copies, bib_sync_numbers
SELECT
    ['material', 'tenant', NULL, 'all'][grouping(tenant_id, material) + 1] AS group_level,
    tenant_id,
    material,
    count(DISTINCT bib_id) AS titles,
    count(DISTINCT bib_id) FILTER (number_count > 0) AS numbered,
    count(DISTINCT bib_id) FILTER (number_count > 1) AS multi_numbered,
    numbered / titles AS coverage
FROM held_copies JOIN bibs USING (bib_id) LEFT JOIN bib_sync_numbers USING (bib_id)
GROUP BY ROLLUP (tenant_id, material)
HAVING titles > 0
