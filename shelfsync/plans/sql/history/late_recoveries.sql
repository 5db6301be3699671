SELECT DISTINCT
    history_id,
    item_id,
    parent_org_id AS tenant_id,
    loaded_at::DATE + (loaded_at::TIME > TIME '03:00:00')::INTEGER AS first_run_date,
    (first_run_date - changed_at::DATE)::INTEGER AS days_needed
FROM item_history
LEFT JOIN item_records AS item USING (item_id)
LEFT JOIN organizations ON org_id = item.branch_id
WHERE old_item_status IN (7, 10, 11) AND days_needed > 2
