-- uses: merged_items, add_numbers, bib_numbers
WITH items AS (
    SELECT *, min(first_available_at) OVER (PARTITION BY tenant_id, bib_id) AS first_copy_at
    FROM merged_items
),
eligible AS (FROM items WHERE NOT is_ill AND record_status = 1),
added AS (
    SELECT tenant_id, bib_id
    FROM eligible
    WHERE first_available_at = first_copy_at AND first_copy_at >= TIMESTAMP '2025-03-11'
    UNION
    SELECT tenant_id, bib_id
    FROM eligible JOIN item_history USING (item_id)
    WHERE item_status BETWEEN 1 AND 6
      AND old_item_status IN (7, 10, 11)
      AND changed_at >= TIMESTAMP '2025-03-11'
),
dropped AS (
    SELECT tenant_id, bib_id
    FROM items
    GROUP BY ALL
    HAVING bool_and(is_terminal)
        OR NOT bool_or(is_active)
           AND bool_or(is_deleted AND record_status_at >= TIMESTAMP '2025-03-11')
)
SELECT tenant_id, 'ADD' AS operation, feed_number FROM added JOIN add_numbers USING (bib_id)
UNION
SELECT tenant_id, 'DELETE', feed_number FROM dropped JOIN bib_numbers USING (bib_id)
