-- uses: dated_items, add_numbers
SELECT
    item_id,
    tenant_id,
    bib_id,
    coalesce(new_at >= TIMESTAMP '2025-03-10', false) AS is_new,
    coalesce(recovered_at >= TIMESTAMP '2025-03-10', false) AS is_recovered,
    CASE
        WHEN bib_id NOT IN (SELECT bib_id FROM bibs) THEN 'no_bib'
        WHEN feed_number IS NULL THEN 'no_number'
        ELSE 'sent'
    END AS outcome,
    feed_number
FROM dated_items LEFT JOIN add_numbers USING (bib_id)
WHERE is_new OR is_recovered
