-- uses: ordered_events
SELECT
    event.history_id,
    event.item_id,
    if(later.history_id IS NULL, 'present', 'gap') AS kind,
    event.new_item_status AS logged_status,
    if(kind = 'present', item.item_status, later.old_item_status) AS found_status,
    logged_status IN (7, 10, 11) AND found_status BETWEEN 1 AND 6 AS hides_recovery
FROM ordered_events AS event
LEFT JOIN ordered_events AS later
    ON later.item_id = event.item_id AND later.event_no = event.event_no + 1
LEFT JOIN item_records AS item ON item.item_id = event.item_id
WHERE logged_status <> found_status
