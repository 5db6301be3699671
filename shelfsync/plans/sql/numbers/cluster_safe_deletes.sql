-- uses: delete_feed, bib_numbers, duplicate_bib_clusters, classified_items
WITH in_use AS (FROM classified_items JOIN duplicate_bib_clusters USING (bib_id) WHERE is_active)
SELECT DISTINCT tenant_id, feed_number, cluster_id
FROM delete_feed
JOIN bib_numbers USING (feed_number)
JOIN duplicate_bib_clusters USING (bib_id)
ANTI JOIN in_use USING (tenant_id, cluster_id)
WHERE number > 0
