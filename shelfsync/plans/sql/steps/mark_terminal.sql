-- uses: classified_items
SELECT item_id, tenant_id, bib_id, is_terminal, is_deleted, is_active FROM classified_items
