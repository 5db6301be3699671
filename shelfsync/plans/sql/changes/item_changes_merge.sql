WITH deciding AS (
    FROM item_changes
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT *, NULL::BIGINT AS last_change_id
FROM item_records ANTI JOIN item_changes USING (item_id)
UNION ALL BY NAME
SELECT * EXCLUDE (change_id, change_type, changed_at, loaded_at), change_id AS last_change_id
FROM deciding
WHERE change_type <> 'purge'
