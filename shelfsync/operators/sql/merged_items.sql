-- uses: item_changes_merge
-- The tenants' items after the captured changes, classified.
WITH deleted AS (
    SELECT record_status FROM record_statuses
    WHERE lower(rtrim(record_status_name, ' ')) = 'deleted'
)
SELECT
    item.*,
    branch.parent_org_id AS tenant_id,
    coalesce(item_status IN (7, 8, 9, 10, 11, 16, 20, 21), false) AS is_terminal,
    coalesce(record_status = (FROM deleted), false) AS is_deleted,
    coalesce(record_status <> (FROM deleted), false) AND NOT is_terminal AS is_active
FROM item_changes_merge AS item
JOIN organizations AS branch ON branch.org_id = item.branch_id
WHERE branch.parent_org_id IS NOT NULL AND item.bib_id IS NOT NULL
