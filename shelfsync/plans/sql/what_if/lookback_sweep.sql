-- uses: dated_feeds
WITH cases AS (
    SELECT DISTINCT parent_org_id AS tenant_id, unnest([1, 2, 7, 30, 90, 365]) AS lookback_days
    FROM organizations
    WHERE parent_org_id IS NOT NULL
)
SELECT
    cases.tenant_id,
    lookback_days,
    count(DISTINCT feed_number) FILTER (operation = 'ADD') AS add_count,
    count(DISTINCT feed_number) FILTER (operation = 'DELETE') AS delete_count
FROM cases
LEFT JOIN dated_feeds AS feed
    ON feed.tenant_id = cases.tenant_id AND sent_until >= DATE '2025-03-12' - lookback_days
GROUP BY ALL
