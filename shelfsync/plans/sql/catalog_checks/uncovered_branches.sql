-- uses: sync_job_list
WITH owners AS (
    SELECT branch_id, count(*) AS item_count, unnest(['ADD', 'DELETE']) AS operation
    FROM item_records
    GROUP BY branch_id
)
SELECT
    branch_id,
    owners.operation,
    CASE
        WHEN org_id IS NULL THEN 'unknown_branch'
        WHEN parent_org_id IS NULL THEN 'no_parent'
        WHEN count(state) > 0 THEN 'job_not_planned'
        ELSE 'not_configured'
    END AS reason,
    item_count
FROM owners
LEFT JOIN organizations ON org_id = branch_id
LEFT JOIN sync_job_list AS job ON job.tenant_id = parent_org_id AND job.operation = owners.operation
GROUP BY branch_id, owners.operation, org_id, parent_org_id, item_count
HAVING count(*) FILTER (state = 'planned') = 0
