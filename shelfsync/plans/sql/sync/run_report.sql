-- uses: sync_job_list, delivery_manifest
SELECT
    entry_no,
    operation,
    tenant_key,
    if(state = 'planned', 'exported', state) AS outcome,
    record_count,
    count(*) OVER (PARTITION BY state) AS jobs_with_outcome,
    bool_and(state <> 'failed') OVER () AS run_ok
FROM sync_job_list
JOIN library_settings USING (entry_no)
LEFT JOIN delivery_manifest USING (entry_no, operation)
