-- uses: placed_items
SELECT item_id, tenant_id, bib_id FROM placed_items JOIN bibs USING (bib_id)
