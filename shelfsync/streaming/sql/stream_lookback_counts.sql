WITH events AS (
    SELECT DISTINCT *, changed_at::DATE - unnest([0, 1]) AS period_start
    FROM item_history
    WHERE changed_at IS NOT NULL
)
SELECT
    parent_org_id AS tenant_id,
    period_start,
    count(*) FILTER (new_item_status IN (7, 10, 11)) AS losses,
    count(*) FILTER (
        old_item_status IN (7, 10, 11) AND new_item_status BETWEEN 1 AND 6
    ) AS recoveries
FROM events JOIN organizations ON org_id = branch_id
WHERE parent_org_id IS NOT NULL
GROUP BY ALL
HAVING losses + recoveries > 0
