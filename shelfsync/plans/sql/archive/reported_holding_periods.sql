-- uses: parsed_lines
WITH days AS (
    SELECT tenant_id, feed_number, run_date, max(operation) AS operation
    FROM parsed_lines
    WHERE feed_number IS NOT NULL
    GROUP BY ALL
),
closings AS (
    SELECT
        *,
        min(run_date) FILTER (operation = 'DELETE')
            OVER (PARTITION BY tenant_id, feed_number ORDER BY run_date DESC) AS shown_until
    FROM days
)
SELECT
    tenant_id,
    feed_number,
    min(run_date) AS shown_from,
    shown_until,
    count(*) OVER (PARTITION BY tenant_id, feed_number) AS period_count
FROM closings
WHERE operation = 'ADD'
GROUP BY tenant_id, feed_number, shown_until
