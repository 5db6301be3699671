-- uses: held_copies, bib_numbers
WITH titles AS (
    SELECT tenant_id, bib_id, count(*) AS copy_count
    FROM held_copies ANTI JOIN bib_numbers USING (bib_id)
    GROUP BY ALL
)
SELECT
    tenant_id,
    bib_id,
    title,
    CASE
        WHEN bib_id IN (SELECT bib_id FROM control_numbers WHERE control_number ILIKE '(ocolc)%')
            THEN 'bad_suffix'
        WHEN bib_id IN (SELECT bib_id FROM control_numbers WHERE trim(control_number, ' ') <> '')
            THEN 'other_numbers'
        ELSE 'no_number'
    END AS reason,
    copy_count,
    row_number() OVER (PARTITION BY tenant_id ORDER BY copy_count DESC, bib_id) AS priority
FROM titles JOIN bibs USING (bib_id)
