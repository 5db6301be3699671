-- uses: held_copies, add_numbers
SELECT tenant_id, feed_number, count(DISTINCT bib_id) AS bib_count, count(*) AS copy_count
FROM held_copies JOIN add_numbers USING (bib_id)
GROUP BY ALL
