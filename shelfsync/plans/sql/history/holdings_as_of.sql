-- uses: classified_items
WITH next_changes AS (
    SELECT item_id, old_item_status
    FROM item_history
    WHERE changed_at > TIMESTAMP '2025-01-01' AND old_item_status IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY changed_at, history_id) = 1
)
SELECT tenant_id, bib_id, count(*) AS copies_held
FROM classified_items LEFT JOIN next_changes USING (item_id)
WHERE NOT is_ill
  AND first_available_at <= TIMESTAMP '2025-01-01'
  AND (coalesce(old_item_status, item_status) IN (7, 8, 9, 10, 11, 16, 20, 21)) IS NOT TRUE
  AND (record_status = 1 OR is_deleted AND record_status_at > TIMESTAMP '2025-01-01')
GROUP BY ALL
