-- uses: bib_numbers
SELECT bib_id, '(OCoLC)' || min(number) AS feed_number
FROM bib_numbers
SEMI JOIN bibs USING (bib_id)
GROUP BY bib_id
