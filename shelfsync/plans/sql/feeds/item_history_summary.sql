SELECT
    item_id,
    count(*) AS history_count,
    count(*) FILTER (
        old_item_status IN (7, 10, 11) AND changed_at >= TIMESTAMP '2025-03-10'
    ) > 0 AS recently_lost
FROM item_history
WHERE item_id IS NOT NULL
GROUP BY item_id
