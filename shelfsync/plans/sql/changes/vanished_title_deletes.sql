-- uses: active_numbers, merged_items, bib_numbers
WITH vanished AS (
    SELECT tenant_id, feed_number, count(DISTINCT bib_id) AS vanished_bibs
    FROM active_numbers ANTI JOIN merged_items USING (tenant_id, bib_id)
    GROUP BY ALL
),
remaining AS (FROM merged_items JOIN bib_numbers USING (bib_id) WHERE is_active)
SELECT tenant_id, feed_number, vanished_bibs, count(item_id) > 0 AS still_held
FROM vanished LEFT JOIN remaining USING (tenant_id, feed_number)
GROUP BY ALL
