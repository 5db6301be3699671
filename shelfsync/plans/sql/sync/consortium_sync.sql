-- uses: sync_job_list, nightly_feeds
SELECT
    entry_no,
    operation,
    tenant_id,
    file_stem,
    row_number() OVER (PARTITION BY entry_no, operation ORDER BY feed_number) AS line_no,
    ',' || feed_number AS line
FROM sync_job_list JOIN nightly_feeds USING (tenant_id, operation)
WHERE state = 'planned'
