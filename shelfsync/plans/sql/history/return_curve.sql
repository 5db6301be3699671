-- uses: loss_episodes
WITH observed AS (
    SELECT
        lost_status,
        (least(ended_at::DATE, DATE '2025-03-12') - lost_at::DATE)::INTEGER AS days,
        recovered AND ended_at::DATE <= DATE '2025-03-12' AS is_back
    FROM loss_episodes
    WHERE days >= 0
),
steps AS (
    SELECT
        lost_status,
        step.days,
        count(*) AS still_away,
        count(*) FILTER (is_back AND observed.days = step.days) AS returned
    FROM (SELECT DISTINCT lost_status, days FROM observed WHERE is_back) AS step
    JOIN observed USING (lost_status)
    WHERE observed.days >= step.days
    GROUP BY ALL
)
SELECT
    *,
    1 - product(1 - returned / still_away) OVER (PARTITION BY lost_status ORDER BY days)
        AS share_back
FROM steps
