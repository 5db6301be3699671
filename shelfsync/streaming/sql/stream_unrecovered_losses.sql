SELECT DISTINCT
    history_id,
    item_id,
    new_item_status AS lost_status,
    changed_at AS lost_at,
    changed_at + INTERVAL 30 DAY AS due_at
FROM item_history AS loss
WHERE item_id IS NOT NULL
  AND new_item_status IN (7, 10)
  AND due_at <= TIMESTAMP '2025-03-12 03:00:00'
  AND NOT EXISTS (
      FROM item_history AS answer
      WHERE answer.item_id = loss.item_id
        AND answer.new_item_status BETWEEN 1 AND 6
        AND answer.changed_at BETWEEN loss.changed_at AND loss.changed_at + INTERVAL 30 DAY
  )
