-- uses: parsed_numbers
SELECT DISTINCT bib_id, number, '(OCoLC)' || number AS feed_number
FROM parsed_numbers
WHERE bib_id IS NOT NULL AND number IS NOT NULL
