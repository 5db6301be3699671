-- uses: classified_items
WITH titles AS (
    SELECT
        tenant_id,
        min(first_available_at) AS gained_at,
        greatest(max(record_status_at), gained_at) AS lost_at,
        count(record_status_at) FILTER (is_deleted) = count(*) AS is_lost
    FROM classified_items
    WHERE first_available_at IS NOT NULL
    GROUP BY tenant_id, bib_id
),
events AS (
    SELECT tenant_id, date_trunc('month', gained_at)::DATE AS month_start, 1 AS change FROM titles
    UNION ALL
    SELECT tenant_id, date_trunc('month', lost_at)::DATE, -1 FROM titles WHERE is_lost
)
SELECT
    tenant_id,
    month_start,
    count(*) FILTER (change = 1) AS gained,
    count(*) FILTER (change = -1) AS lost,
    (sum(sum(change)) OVER (PARTITION BY tenant_id ORDER BY month_start))::BIGINT AS titles_at_end
FROM events
GROUP BY tenant_id, month_start
