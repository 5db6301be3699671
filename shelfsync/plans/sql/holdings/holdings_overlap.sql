-- uses: current_holdings
WITH held AS (
    SELECT tenant_id, feed_number, count(*) OVER (PARTITION BY tenant_id) AS numbers
    FROM current_holdings
)
SELECT
    a.tenant_id AS tenant_a,
    b.tenant_id AS tenant_b,
    count(*) AS shared_numbers,
    a.numbers AS numbers_a,
    b.numbers AS numbers_b,
    count(*) / (a.numbers + b.numbers - count(*)) AS jaccard
FROM held AS a JOIN held AS b USING (feed_number)
WHERE a.tenant_id < b.tenant_id
GROUP BY a.tenant_id, b.tenant_id, a.numbers, b.numbers
