SELECT
    parent_org_id AS tenant_id,
    item_status,
    record_status,
    item_status_name,
    record_status_name,
    count(*) AS item_count,
    count(*) / sum(count(*)) OVER (PARTITION BY parent_org_id) AS tenant_share
FROM item_records
LEFT JOIN organizations ON org_id = branch_id
LEFT JOIN item_statuses USING (item_status)
LEFT JOIN record_statuses USING (record_status)
GROUP BY parent_org_id, item_status, record_status, item_status_name, record_status_name
