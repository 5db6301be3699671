-- uses: bib_numbers
WITH survivors AS (
    SELECT bib_id, if(number > 0, min(bib_id) OVER (PARTITION BY number), bib_id) AS survivor_bib_id
    FROM bibs
    LEFT JOIN (SELECT bib_id, min(number) AS number FROM bib_numbers GROUP BY bib_id) USING (bib_id)
), copies AS (
    SELECT survivor_bib_id, count(item_id) AS item_count
    FROM survivors LEFT JOIN item_records USING (bib_id)
    GROUP BY ALL
), numbers AS (
    SELECT survivor_bib_id, count(DISTINCT number) AS number_count
    FROM survivors LEFT JOIN bib_numbers USING (bib_id)
    GROUP BY ALL
)
FROM survivors JOIN copies USING (survivor_bib_id) JOIN numbers USING (survivor_bib_id)
