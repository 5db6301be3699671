-- uses: item_history_summary
SELECT item_id, coalesce(history_count, 0) AS history_count, recently_lost IS TRUE AS recently_lost
FROM item_records LEFT JOIN item_history_summary USING (item_id)
