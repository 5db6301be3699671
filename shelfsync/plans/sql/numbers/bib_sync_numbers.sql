-- uses: bib_numbers
SELECT
    bib_id,
    min(number) AS add_number,
    list(number ORDER BY number)[2:] AS other_numbers,
    count(*) AS number_count
FROM bib_numbers
GROUP BY bib_id
