-- uses: sync_job_list, delivery_manifest
SELECT tenant_id, operation, file_stem, record_count
FROM sync_job_list JOIN delivery_manifest USING (entry_no, operation, file_stem)
