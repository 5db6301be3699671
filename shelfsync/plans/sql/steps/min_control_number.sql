-- uses: bib_numbers
SELECT bib_id, min(number) AS number FROM bib_numbers GROUP BY bib_id
