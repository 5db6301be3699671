-- uses: held_copies, add_numbers
WITH held AS (
    SELECT DISTINCT branch_id, tenant_id, feed_number
    FROM held_copies JOIN add_numbers USING (bib_id)
),
rivals AS (
    SELECT
        own.branch_id,
        own.tenant_id,
        count(*) FILTER (other.tenant_id = own.tenant_id) - 1 AS in_tenant,
        count(*) - 1 AS in_consortium
    FROM held AS own JOIN held AS other USING (feed_number)
    GROUP BY own.branch_id, own.tenant_id, feed_number
)
SELECT
    branch_id,
    tenant_id,
    count(*) AS numbers_held,
    count(*) FILTER (in_tenant = 0) AS only_in_tenant,
    count(*) FILTER (in_consortium = 0) AS only_in_consortium
FROM rivals
GROUP BY ALL
