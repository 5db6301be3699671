-- uses: nightly_feeds
SELECT tenant_id, operation, feed_number[8:]::BIGINT AS number FROM nightly_feeds
