-- uses: bib_numbers
WITH RECURSIVE positive AS (FROM bib_numbers WHERE number > 0),
reached (bib_id, other_id) AS (
    SELECT bib_id, bib_id FROM positive
    UNION
    SELECT reached.bib_id, far.bib_id
    FROM reached
    JOIN positive AS near ON near.bib_id = reached.other_id
    JOIN positive AS far ON far.number = near.number
)
SELECT
    reached.bib_id,
    min(other_id) AS cluster_id,
    count(DISTINCT other_id) AS cluster_size,
    min(number) AS cluster_number
FROM reached JOIN positive ON positive.bib_id = reached.other_id
GROUP BY reached.bib_id
