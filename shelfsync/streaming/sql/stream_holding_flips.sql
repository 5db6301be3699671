-- uses: held_copies, merged_items
WITH copies AS (
    SELECT tenant_id, bib_id, true AS is_before FROM held_copies
    UNION ALL
    SELECT tenant_id, bib_id, false
    FROM merged_items SEMI JOIN bibs USING (bib_id)
    WHERE NOT is_ill AND record_status = 1 AND NOT is_terminal
)
SELECT
    tenant_id,
    bib_id,
    if(bool_or(is_before), 'DELETE', 'ADD') AS operation,
    count(*) FILTER (is_before) AS copies_before,
    count(*) FILTER (NOT is_before) AS copies_after
FROM copies
GROUP BY ALL
HAVING copies_before = 0 OR copies_after = 0
