-- uses: numeric_suffix
SELECT *, try_cast(trim(control_number[8:], ' ') AS BIGINT) AS number FROM numeric_suffix
