-- uses: dated_feeds
SELECT DISTINCT tenant_id, operation, feed_number[8:]::BIGINT AS number, bib_id
FROM dated_feeds
WHERE sent_until >= TIMESTAMP '2025-03-10'
