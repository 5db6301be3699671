-- uses: placed_items
WITH deleted AS (
    SELECT record_status FROM record_statuses
    WHERE lower(rtrim(record_status_name, ' ')) = 'deleted'
)
SELECT
    *,
    coalesce(item_status IN (7, 8, 9, 10, 11, 16, 20, 21), false) AS is_terminal,
    coalesce(record_status = (FROM deleted), false) AS is_deleted,
    coalesce(record_status <> (FROM deleted), false) AND NOT is_terminal AS is_active
FROM placed_items
