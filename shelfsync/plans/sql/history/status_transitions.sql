WITH events AS (
    SELECT DISTINCT *, date_trunc('month', changed_at)::DATE AS month_start
    FROM item_history
    WHERE changed_at IS NOT NULL
)
SELECT
    month_start,
    old_item_status,
    new_item_status,
    count(*) AS changes,
    count(DISTINCT item_id) AS item_count,
    count(*) / sum(count(*)) OVER (PARTITION BY month_start, old_item_status) AS share_of_old
FROM events
GROUP BY month_start, old_item_status, new_item_status
