-- uses: classified_items, bib_numbers
-- Each active item under each valid number of its bib.
SELECT tenant_id, feed_number, bib_id, item_id
FROM classified_items JOIN bib_numbers USING (bib_id)
WHERE is_active
