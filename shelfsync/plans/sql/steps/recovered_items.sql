-- uses: dated_items
SELECT item_id, tenant_id, bib_id, recovered_at AS returned_at
FROM dated_items
WHERE recovered_at >= TIMESTAMP '2025-03-10'
