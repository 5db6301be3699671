-- uses: dated_items
SELECT item_id, tenant_id, bib_id FROM dated_items
