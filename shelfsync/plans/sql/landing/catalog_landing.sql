WITH source AS (
    SELECT 'organizations' AS table_name, count(*) AS source_rows, 0 AS rejected_rows
    FROM organizations
    UNION ALL SELECT 'item_statuses', count(*), 0 FROM item_statuses
    UNION ALL SELECT 'record_statuses', count(*), 0 FROM record_statuses
    UNION ALL SELECT 'bibs', count(*), 0 FROM bibs
    UNION ALL
    SELECT 'control_numbers', count(*), count(*) FILTER (bib_id IS NULL OR control_number IS NULL)
    FROM control_numbers
    UNION ALL
    SELECT 'item_records', count(*), count(*) FILTER (bib_id IS NULL OR branch_id IS NULL)
    FROM item_records
    UNION ALL
    SELECT 'item_history', count(*), count(*) FILTER (item_id IS NULL OR changed_at IS NULL)
    FROM item_history
)
SELECT table_name, source_rows, source_rows - rejected_rows AS landed_rows, rejected_rows
FROM source
