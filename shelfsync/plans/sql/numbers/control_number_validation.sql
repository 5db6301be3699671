-- uses: parsed_numbers
SELECT
    bib_id,
    control_number,
    count(*) AS row_count,
    CASE
        WHEN coalesce(trim(control_number, ' '), '') = '' THEN 'blank'
        WHEN NOT regexp_matches(control_number, '^\([Oo][Cc][Oo][Ll][Cc]\)') THEN 'other_prefix'
        WHEN trim(control_number[8:], ' ') = '' THEN 'no_suffix'
        WHEN NOT regexp_full_match(control_number[8:], ' *[+-]?[0-9]+ *') THEN 'not_integer'
        WHEN number IS NULL THEN 'overflow'
        ELSE 'valid'
    END AS verdict,
    number,
    '(OCoLC)' || number AS feed_number
FROM parsed_numbers
GROUP BY bib_id, control_number, number
