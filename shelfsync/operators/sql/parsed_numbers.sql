-- Every control number with its integer, which is null unless the value is valid.
SELECT
    *,
    CASE WHEN regexp_full_match(control_number, '\([Oo][Cc][Oo][Ll][Cc]\) *[+-]?[0-9]+ *')
        THEN try_cast(trim(control_number[8:], ' ') AS BIGINT)
    END AS number
FROM control_numbers
