-- uses: current_holdings, placed_items, bib_numbers, parsed_lines
WITH adds AS (
    FROM parsed_lines WHERE operation = 'ADD' AND feed_number IS NOT NULL
), arrivals AS (
    SELECT tenant_id, feed_number, min(first_available_at)::DATE AS arrival
    FROM placed_items
    JOIN (SELECT bib_id, '(OCoLC)' || min(number) AS feed_number FROM bib_numbers GROUP BY bib_id)
        USING (bib_id)
    GROUP BY ALL
), delays AS (
    SELECT
        tenant_id,
        (
            SELECT min(run_date - arrival)::INT FROM adds
            WHERE (adds.tenant_id, adds.feed_number) = (own.tenant_id, own.feed_number)
              AND run_date >= arrival
        ) AS delay_days
    FROM arrivals AS own SEMI JOIN current_holdings USING (tenant_id, feed_number)
    WHERE arrival >= (SELECT min(run_date) FROM adds WHERE adds.tenant_id = own.tenant_id)
      AND arrival < DATE '2025-03-11'
)
SELECT
    tenant_id,
    delay_days,
    count(*) AS holdings,
    CASE WHEN delay_days IS NOT NULL THEN (
        SELECT count(*) FILTER (other.delay_days <= delays.delay_days) / count(*)
        FROM delays AS other WHERE other.tenant_id = delays.tenant_id
    ) END AS share_within
FROM delays
GROUP BY tenant_id, delay_days
