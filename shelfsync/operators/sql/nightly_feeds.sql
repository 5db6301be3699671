-- uses: add_feed, delete_feed
SELECT tenant_id, 'ADD' AS operation, feed_number FROM add_feed
UNION ALL
SELECT tenant_id, 'DELETE', feed_number FROM delete_feed
