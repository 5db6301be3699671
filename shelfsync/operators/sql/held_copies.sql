-- uses: placed_items
SELECT * FROM placed_items SEMI JOIN bibs USING (bib_id)
WHERE NOT is_ill
  AND record_status = 1
  AND (item_status IS NULL OR item_status NOT IN (7, 8, 9, 10, 11, 16, 20, 21))
