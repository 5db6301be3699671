-- uses: nightly_feeds, sent_ledger_upsert
WITH tonight AS (
    SELECT tenant_id, feed_number, max(operation) AS operation FROM nightly_feeds GROUP BY ALL
)
SELECT tonight.*, last_operation AS previous_operation, last_sent_on AS previous_sent_on
FROM tonight LEFT JOIN sent_ledger_upsert USING (tenant_id, feed_number)
WHERE operation IS DISTINCT FROM last_operation
