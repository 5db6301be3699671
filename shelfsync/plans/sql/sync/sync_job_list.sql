WITH jobs AS (
    SELECT *, 'ADD' AS operation, add_collection_id AS collection_id FROM library_settings
    UNION ALL
    SELECT *, 'DELETE', delete_collection_id FROM library_settings
),
checked AS (
    SELECT
        entry_no,
        operation,
        CASE WHEN regexp_full_match(tenant_key, ' *[+-]?[0-9]+ *')
            THEN try_cast(trim(tenant_key, ' ') AS INTEGER)::BIGINT
        END AS tenant_id,
        collection_id,
        collection_id || '.' || file_prefix || '.20250312' AS stem,
        CASE
            WHEN ('' IN (tenant_key, tenant_name, file_prefix)) IS NOT FALSE THEN 'skipped_settings'
            WHEN coalesce(collection_id, '') = '' THEN 'skipped_collection'
            WHEN tenant_id IS NULL OR strlen(stem) > 200 THEN 'failed'
            WHEN regexp_matches(stem, '[\x00-\x1F/\\:*?"<>|]') THEN 'failed'
        END AS problem
    FROM jobs
)
SELECT
    entry_no,
    operation,
    tenant_id,
    collection_id,
    CASE WHEN problem IS NULL OR problem = 'failed' THEN stem END AS file_stem,
    CASE
        WHEN problem IS NOT NULL THEN problem
        WHEN EXISTS (
            FROM checked AS later
            WHERE later.entry_no > job.entry_no
              AND later.problem IS NULL
              AND later.operation = job.operation
              AND later.stem = job.stem
        ) THEN 'overwritten'
        ELSE 'planned'
    END AS state
FROM checked AS job
