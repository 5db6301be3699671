-- uses: add_reasons, parsed_numbers
SELECT DISTINCT tenant_id, '' AS lsn, '(OCoLC)' || min(number) AS feed_number
FROM add_reasons JOIN parsed_numbers USING (bib_id)
WHERE outcome = 'sent' AND number IS NOT NULL AND starts_with(control_number, '(OCoLC)')
GROUP BY tenant_id, bib_id
