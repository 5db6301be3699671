-- uses: first_copy_dates
WITH runs AS (
    SELECT tenant_id, run_date FROM feed_archive
    UNION
    SELECT tenant_id, DATE '2025-03-12' FROM feed_archive
),
gaps AS (
    SELECT
        tenant_id,
        run_date AS last_run_date,
        lead(run_date) OVER (PARTITION BY tenant_id ORDER BY run_date) AS next_run_date,
        (next_run_date - run_date - 2)::INTEGER AS uncovered_days
    FROM runs
)
SELECT
    *,
    (
        SELECT count(*) FROM first_copy_dates AS title
        WHERE title.tenant_id = gaps.tenant_id
          AND first_copy_at >= last_run_date
          AND first_copy_at < last_run_date + uncovered_days
    ) AS new_titles
FROM gaps
WHERE uncovered_days > 0
