-- uses: placed_items, add_numbers
SELECT
    tenant_id,
    feed_number,
    min(changed_at) AS first_recovered_at,
    count(DISTINCT history_id) AS recoveries
FROM item_history JOIN placed_items USING (item_id) JOIN add_numbers USING (bib_id)
WHERE old_item_status IN (7, 10, 11)
  AND changed_at >= TIMESTAMP '2025-03-10'
  AND NOT is_ill
  AND record_status = 1
  AND item_status BETWEEN 1 AND 6
GROUP BY ALL
