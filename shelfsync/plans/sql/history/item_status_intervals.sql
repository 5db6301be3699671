-- uses: ordered_events
WITH runs AS (
    SELECT
        *,
        event_no - row_number() OVER (PARTITION BY item_id, new_item_status ORDER BY event_no)
            AS run
    FROM ordered_events
),
periods AS (
    SELECT item_id, new_item_status, min(event_no) AS first_event, min(changed_at) AS valid_from
    FROM runs
    GROUP BY item_id, new_item_status, run
)
SELECT
    item_id,
    row_number() OVER in_order AS period_no,
    new_item_status AS item_status,
    valid_from,
    lead(valid_from) OVER in_order AS valid_to
FROM periods
WINDOW in_order AS (PARTITION BY item_id ORDER BY first_event)
