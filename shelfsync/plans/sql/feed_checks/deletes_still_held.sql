-- uses: delete_feed, active_numbers
SELECT
    tenant_id,
    feed_number,
    count(DISTINCT bib_id) AS held_bibs,
    min(bib_id) AS first_held_bib_id,
    count(*) AS active_items
FROM delete_feed JOIN active_numbers USING (tenant_id, feed_number)
GROUP BY ALL
