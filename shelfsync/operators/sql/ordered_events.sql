-- Each usable history event once, numbered within its item.
SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY changed_at, history_id) AS event_no
FROM (SELECT DISTINCT * FROM item_history)
WHERE item_id IS NOT NULL AND changed_at IS NOT NULL AND new_item_status IS NOT NULL
