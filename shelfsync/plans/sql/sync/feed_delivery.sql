-- uses: delivery_manifest
-- Holds for a destination that refuses nothing.
SELECT
    entry_no,
    operation,
    destination_stem,
    if(list_contains(string_split(destination_stem, '/'), '..'), 'failed', 'delivered') AS status,
    CASE WHEN status = 'delivered' THEN record_count END AS record_count
FROM delivery_manifest
WHERE delivery = 'ready'
