SELECT
    changed_at::DATE AS change_date,
    count(item_id) FILTER (changed_at IS NOT NULL) AS landed_rows,
    count(*) - landed_rows AS quarantined_rows,
    count(DISTINCT item_id) FILTER (changed_at IS NOT NULL) AS item_count
FROM (SELECT DISTINCT * FROM item_history)
GROUP BY change_date
