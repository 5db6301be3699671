-- uses: title_state_counts, bib_numbers
SELECT DISTINCT tenant_id, '' AS lsn, feed_number
FROM title_state_counts JOIN bib_numbers USING (bib_id)
WHERE delete_reason IS NOT NULL
