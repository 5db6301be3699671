-- uses: bib_numbers, placed_items
WITH split AS (
    SELECT feed_number, tenant_id
    FROM bib_numbers JOIN placed_items USING (bib_id)
    GROUP BY ALL
    HAVING count(DISTINCT bib_id) > 1
)
SELECT
    feed_number,
    count(DISTINCT bib_id) AS bib_count,
    min(bib_id) AS first_bib_id,
    count(item_id) AS item_count,
    (SELECT count(*) FROM split WHERE split.feed_number = bib_numbers.feed_number) AS split_tenants
FROM bib_numbers LEFT JOIN item_records USING (bib_id)
GROUP BY feed_number
HAVING bib_count > 1
