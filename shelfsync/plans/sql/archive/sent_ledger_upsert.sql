-- uses: parsed_lines
SELECT
    tenant_id,
    feed_number,
    last(operation ORDER BY run_date, operation) AS last_operation,
    min(run_date) AS first_sent_on,
    max(run_date) AS last_sent_on
FROM parsed_lines
WHERE feed_number IS NOT NULL
GROUP BY ALL
