-- uses: sync_job_list
WITH jobs AS (FROM sync_job_list WHERE state = 'planned' AND operation = 'ADD')
SELECT entry_no, true AS is_header, 'item_id,bib_id,item_status_name,title' AS line FROM jobs
UNION ALL
SELECT entry_no, false, concat(item_id, ',', bib_id, ',', item_status_name, ',', title)
FROM jobs
JOIN organizations ON parent_org_id = tenant_id
JOIN item_records ON branch_id = org_id
LEFT JOIN item_statuses USING (item_status)
LEFT JOIN bibs USING (bib_id)
WHERE record_status_at >= TIMESTAMP '2025-03-10'
