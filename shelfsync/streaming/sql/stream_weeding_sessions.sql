WITH events AS (
    SELECT DISTINCT history_id, branch_id, changed_at
    FROM item_history
    WHERE new_item_status = 11 AND branch_id IS NOT NULL AND changed_at IS NOT NULL
),
starts AS (
    SELECT DISTINCT branch_id, changed_at AS started_at
    FROM events AS event
    WHERE NOT EXISTS (
        FROM events AS earlier
        WHERE earlier.branch_id = event.branch_id
          AND earlier.changed_at < event.changed_at
          AND earlier.changed_at >= event.changed_at - INTERVAL 60 MINUTE
    )
)
SELECT events.branch_id, started_at, max(changed_at) AS ended_at, count(*) AS withdrawals
FROM events ASOF JOIN starts ON starts.branch_id = events.branch_id AND changed_at >= started_at
GROUP BY ALL
