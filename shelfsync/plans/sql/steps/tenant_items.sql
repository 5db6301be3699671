-- uses: placed_items
SELECT item_id, tenant_id, bib_id, branch_id FROM placed_items
