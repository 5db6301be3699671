-- uses: sync_job_list, dated_feeds
WITH own_jobs AS (
    SELECT operation, tenant_id, file_stem, max(entry_no) AS entry_no
    FROM sync_job_list JOIN library_settings USING (entry_no)
    WHERE tenant_key = '203' AND state IN ('planned', 'overwritten')
    GROUP BY ALL
),
feeds AS (
    SELECT DISTINCT tenant_id, operation, feed_number
    FROM dated_feeds
    WHERE sent_until >= TIMESTAMP '1970-01-01'
)
SELECT
    entry_no,
    operation,
    tenant_id,
    file_stem,
    row_number() OVER (PARTITION BY entry_no, operation ORDER BY feed_number) AS line_no,
    ',' || feed_number AS line
FROM own_jobs JOIN feeds USING (tenant_id, operation)
