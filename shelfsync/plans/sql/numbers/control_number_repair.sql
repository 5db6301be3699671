-- uses: parsed_numbers, bib_numbers
WITH stripped AS (
    SELECT DISTINCT
        bib_id,
        control_number,
        regexp_extract(
            trim(control_number, ' ' || chr(9) || chr(10) || chr(13) || chr(160)),
            '^(\([Oo][Cc][Oo][Ll][Cc]\) *)?([Oo][Cc][MmNn]|[Oo][Nn])?([0-9]+)\.?$',
            ['prefix', 'marker', 'digits']
        ) AS part
    FROM parsed_numbers
    WHERE bib_id IS NOT NULL AND number IS NULL
)
SELECT
    bib_id,
    control_number,
    '(OCoLC)' || try_cast(part.digits AS BIGINT) AS repaired,
    bib_id NOT IN (SELECT bib_id FROM bib_numbers) AS unlocks_bib
FROM stripped
WHERE concat(part.prefix, part.marker) <> '' AND try_cast(part.digits AS BIGINT) > 0
