-- uses: prefix_like
SELECT * FROM prefix_like
WHERE regexp_full_match(control_number[8:], ' *[+-]?[0-9]+ *')
  AND try_cast(trim(control_number[8:], ' ') AS BIGINT) IS NOT NULL
