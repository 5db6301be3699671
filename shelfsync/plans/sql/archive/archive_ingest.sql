-- uses: parsed_lines
SELECT
    tenant_id,
    run_date,
    operation,
    collection_id,
    count(*) AS line_count,
    count(*) - count(feed_number) AS bad_lines,
    count(DISTINCT feed_number) AS distinct_numbers,
    count(feed_number) - count(DISTINCT feed_number) AS repeated_lines
FROM parsed_lines
GROUP BY ALL
