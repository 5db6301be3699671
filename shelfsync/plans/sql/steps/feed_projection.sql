-- uses: nightly_feeds
SELECT tenant_id, operation, '' AS lsn, feed_number FROM nightly_feeds
