-- uses: nightly_feeds
SELECT tenant_id, operation, ',' || feed_number AS line FROM nightly_feeds
