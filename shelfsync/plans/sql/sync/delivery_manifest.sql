-- uses: sync_job_list, nightly_feeds
WITH files AS (
    SELECT entry_no, operation, file_stem, count(feed_number) AS record_count
    FROM sync_job_list LEFT JOIN nightly_feeds USING (tenant_id, operation)
    WHERE state = 'planned'
    GROUP BY ALL
)
SELECT
    files.*,
    CASE
        WHEN ('' IN (sftp_username, sftp_password, remote_dir)) IS NOT FALSE THEN 'missing_config'
        WHEN record_count = 0 THEN 'empty'
        ELSE 'ready'
    END AS delivery,
    CASE WHEN delivery = 'ready'
        THEN remote_dir || if(ends_with(remote_dir, '/'), '', '/') || file_stem
    END AS destination_stem
FROM files JOIN library_settings USING (entry_no)
