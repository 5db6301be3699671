-- uses: delete_feed, active_numbers
WITH deleted AS (SELECT feed_number, count(*) AS deleting_tenants FROM delete_feed GROUP BY ALL)
SELECT
    feed_number,
    deleting_tenants,
    count(DISTINCT tenant_id) AS holders,
    min(tenant_id) AS last_tenant_id
FROM deleted LEFT JOIN active_numbers USING (feed_number)
GROUP BY ALL
HAVING holders <= 1
