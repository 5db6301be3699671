-- uses: add_reasons
SELECT DISTINCT tenant_id, bib_id FROM add_reasons
