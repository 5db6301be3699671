-- uses: sync_job_list, consortium_sync
WITH files AS (
    SELECT
        file_stem,
        operation,
        count(line) AS record_count,
        coalesce(string_agg(line || chr(13) || chr(10), '' ORDER BY line_no), '') AS body
    FROM sync_job_list LEFT JOIN consortium_sync USING (entry_no, operation, file_stem)
    WHERE state = 'planned'
    GROUP BY ALL
)
SELECT file_stem, operation, record_count, strlen(body) AS body_bytes, sha256(body) AS body_sha256
FROM files
