-- uses: sync_job_list
WITH jobs AS (FROM sync_job_list WHERE state = 'planned')
SELECT
    entry_no,
    operation,
    if(operation = 'ADD', 'failed', 'exported') AS outcome,
    0::BIGINT AS line_no,
    if(operation = 'ADD', NULL, 'item_id,bib_id') AS line
FROM jobs
UNION ALL
SELECT
    entry_no,
    operation,
    'exported',
    row_number() OVER (PARTITION BY entry_no ORDER BY record_status_at DESC NULLS LAST, item_id),
    concat(item_id, ',', bib_id)
FROM jobs
JOIN organizations ON parent_org_id = tenant_id
JOIN item_records ON branch_id = org_id
WHERE operation = 'DELETE' AND item_status IN (7, 10, 11)
