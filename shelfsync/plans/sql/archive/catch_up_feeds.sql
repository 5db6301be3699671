-- uses: dated_feeds
WITH last_runs AS (SELECT tenant_id, max(run_date) AS run_date FROM feed_archive GROUP BY ALL)
SELECT DISTINCT
    tenant_id, operation, feed_number, least(run_date - 1, DATE '2025-03-10') AS since_date
FROM dated_feeds LEFT JOIN last_runs USING (tenant_id)
WHERE sent_until >= since_date
