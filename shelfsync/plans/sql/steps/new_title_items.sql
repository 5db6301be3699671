-- uses: add_reasons
SELECT item_id, tenant_id, bib_id FROM add_reasons WHERE is_new
