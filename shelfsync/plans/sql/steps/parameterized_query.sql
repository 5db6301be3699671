SELECT parent_org_id AS for_tenant, item_id, bib_id, item_status_name, title
FROM organizations
JOIN item_records ON branch_id = org_id
LEFT JOIN item_statuses USING (item_status)
LEFT JOIN bibs USING (bib_id)
WHERE parent_org_id IS NOT NULL AND record_status_at >= TIMESTAMP '2025-03-10'
