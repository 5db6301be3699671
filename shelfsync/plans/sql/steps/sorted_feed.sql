-- uses: delimited_lines
SELECT
    tenant_id,
    operation,
    row_number() OVER (PARTITION BY tenant_id, operation ORDER BY line) AS line_no,
    line
FROM delimited_lines
