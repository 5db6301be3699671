-- uses: ordered_events
WITH losses AS (
    SELECT *, event_no - row_number() OVER (PARTITION BY item_id ORDER BY event_no) AS run
    FROM ordered_events
    WHERE new_item_status IN (7, 10, 11)
),
episodes AS (
    SELECT
        item_id,
        arg_min(history_id, event_no) AS first_id,
        min(changed_at) AS lost_at,
        arg_min(new_item_status, event_no) AS lost_status,
        max(event_no) + 1 AS event_no
    FROM losses
    GROUP BY item_id, run
)
SELECT
    first_id AS history_id,
    item_id,
    lost_at,
    lost_status,
    changed_at AS ended_at,
    new_item_status AS end_status,
    (new_item_status BETWEEN 1 AND 6) IS TRUE AS recovered
FROM episodes LEFT JOIN ordered_events USING (item_id, event_no)
