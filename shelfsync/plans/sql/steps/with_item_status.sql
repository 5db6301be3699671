SELECT item_id, item_status, item_status_name
FROM item_records LEFT JOIN item_statuses USING (item_status)
